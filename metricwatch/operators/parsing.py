"""Decode raw queue records into typed samples.

The record's ``value`` is read as UTF-8 JSON with a declared schema; only a
JSON object yields fields, anything else (not JSON, empty, NULL, an array)
gives NULL fields. Key names are case-sensitive and other keys are ignored.
Record coordinates (topic, partition, offset) are carried along so every
sample can be traced back to the record it came from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metricwatch.functions.fields import (
    INTEGRAL_KINDS,
    NUMBER_KINDS,
    epoch_millis_time,
    epoch_seconds_time,
    iso_instant,
    payload_text,
    strict_json,
    variant_kind,
    whole_number_text,
)
from metricwatch.sources.records import matches_topics

COORDINATES = ["topic", "partition", "offset"]


def metric_column_name(metric: str) -> str:
    """Column name for a metric field: ``rx-bytes`` becomes ``rx_bytes``."""
    return "".join(ch if ch.isalnum() or ch == "_" else "_" for ch in metric)


def metric_sample_schema(metric: str) -> T.StructType:
    """Declared schema of a generic metric payload; the metric stays a VARIANT."""
    return T.StructType(
        [
            T.StructField("timestamp", T.LongType()),
            T.StructField(metric, T.VariantType()),
            T.StructField("interface", T.StringType()),
        ]
    )


CPU_SAMPLE_SCHEMA = T.StructType(
    [
        T.StructField("created_at", T.VariantType()),
        T.StructField("usage", T.VariantType()),
        T.StructField("source_computer", T.StringType()),
    ]
)

PLUGIN_ENVELOPE_SCHEMA = T.ArrayType(
    T.StructType(
        [
            T.StructField("values", T.LongType()),
            T.StructField("timestamp", T.LongType()),
            T.StructField("interface", T.StringType()),
            T.StructField("plugin", T.StringType()),
        ]
    )
)


def settle(frame: DataFrame, keep: list[str], fields: list[Column]) -> DataFrame:
    """Compute ``fields`` once per row, behind a generator.

    Predicates on decoded fields (``pkts IS NOT NULL``) are otherwise pushed
    below the projection that decodes them, and the optimizer then decodes
    the JSON once for the filter and again for the output. A one-element
    ``inline`` is a boundary predicates on its outputs do not cross, so each
    payload is decoded exactly once.
    """
    return frame.select(*keep, F.inline(F.array(F.struct(*fields))))


def parse_metric_samples(records: DataFrame, metric: str = "pkts",
                         prefix: str | None = "ifpkts", keep: list[str] | None = None) -> DataFrame:
    """Generic metric samples: ``topic, partition, offset, event_time, <metric>, interface``.

    ``event_time`` comes from the integer epoch milliseconds in ``timestamp``
    (NULL when missing, quoted or out of range). The metric is read leniently
    as a whole number (see :func:`whole_number_text`); its column name is
    the field name with non-word characters replaced by ``_``. ``keep`` names
    further record columns (such as the append ``timestamp``) to carry along.
    """
    carried = [*COORDINATES, *(keep or [])]
    if prefix is not None:
        records = records.where(matches_topics(prefix))
    data = strict_json(F.col("value"), metric_sample_schema(metric))
    decoded = records.select(*carried, data.alias("d"))
    metric_field = F.col("d").getField(metric)
    typed = decoded.select(
        *carried,
        F.col("d.timestamp").alias("_millis"),
        F.when(~variant_kind(metric_field).isin("DOUBLE", "FLOAT"),
               F.try_variant_get(metric_field, "$", "string")).alias("_literal"),
        F.col("d.interface").alias("_interface"),
    )
    return settle(
        typed,
        carried,
        [
            epoch_millis_time(F.col("_millis")).alias("event_time"),
            whole_number_text(F.col("_literal")).alias(metric_column_name(metric)),
            F.col("_interface").alias("interface"),
        ],
    )


def parse_cpu_samples(records: DataFrame, prefix: str | None = "hostcpu") -> DataFrame:
    """CPU samples: ``topic, partition, offset, created_at, usage, source_computer``.

    ``created_at`` is a JSON number of epoch seconds or an ISO-8601 string;
    ``usage`` must be a JSON integer within 32 bits (62.5 and "62" give NULL).
    """
    if prefix is not None:
        records = records.where(matches_topics(prefix))
    data = strict_json(F.col("value"), CPU_SAMPLE_SCHEMA)
    decoded = records.select(*COORDINATES, data.alias("d"))
    typed = decoded.select(
        *COORDINATES,
        variant_kind(F.col("d.created_at")).alias("_time_kind"),
        F.try_variant_get(F.col("d.created_at"), "$", "decimal(38,9)").alias("_seconds"),
        F.try_variant_get(F.col("d.created_at"), "$", "string").alias("_time_text"),
        variant_kind(F.col("d.usage")).alias("_usage_kind"),
        F.try_variant_get(F.col("d.usage"), "$", "int").alias("_usage"),
        F.col("d.source_computer").alias("_source"),
    )
    numeric_time = F.col("_time_kind").isin(*NUMBER_KINDS) | F.col("_time_kind").startswith("DECIMAL")
    return settle(
        typed,
        COORDINATES,
        [
            F.when(numeric_time, epoch_seconds_time(F.col("_seconds")))
            .when(F.col("_time_kind") == "STRING", iso_instant(F.col("_time_text")))
            .alias("created_at"),
            F.when(F.col("_usage_kind").isin(*INTEGRAL_KINDS), F.col("_usage")).alias("usage"),
            F.col("_source").alias("source_computer"),
        ],
    )


def parse_plugin_samples(records: DataFrame, topic: str | None = "input") -> DataFrame:
    """One row per sample of a plugin envelope (a JSON array of host samples).

    A bare object counts as a one-element array; empty arrays and invalid
    payloads give no rows. ``pos`` is the sample's 0-based position.
    """
    if topic is not None:
        records = records.where(F.col("topic") == topic)
    value = F.col("value")
    is_array = payload_text(value).rlike(r"^\s*\[")
    samples = F.when(is_array, strict_json(value, PLUGIN_ENVELOPE_SCHEMA)).otherwise(
        F.array_compact(F.array(strict_json(value, PLUGIN_ENVELOPE_SCHEMA.elementType)))
    )
    exploded = records.select(*COORDINATES, F.posexplode(samples).alias("pos", "s"))
    return exploded.select(
        *COORDINATES,
        F.col("pos").cast("int").alias("pos"),
        epoch_millis_time(F.col("s.timestamp")).alias("event_time"),
        F.col("s.interface").alias("interface"),
        F.col("s.plugin").alias("plugin"),
        F.col("s.values").alias("values"),
    )


def _quarantine_reason(value: Column, metric_value: Column) -> Column:
    # Read as text, an object may repeat a key.
    whole = strict_json(value, T.StringType())
    return (
        F.when(value.isNull(), F.lit("null_payload"))
        .when(F.length(value) == 0, F.lit("empty"))
        .when(whole.isNull() & ~payload_text(value).rlike(r"^\s*null\s*$"), F.lit("not_json"))
        .when(~payload_text(value).rlike(r"^\s*\{"), F.lit("not_object"))
        .when(metric_value.isNull(), F.lit("no_metric"))
    )


def quarantine(records: DataFrame, metric: str = "pkts",
               prefix: str | None = "ifpkts") -> DataFrame:
    """Records that give no scorable metric, with the first reason that applies.

    Reasons: ``null_payload``, ``empty``, ``not_json``, ``not_object``,
    ``no_metric``. Records with a usable metric are never quarantined, even
    with a NULL time or source, so quarantine and detector input partition
    the records.
    """
    if prefix is not None:
        records = records.where(matches_topics(prefix))
    data = strict_json(F.col("value"), metric_sample_schema(metric))
    metric_field = data.getField(metric)
    typed = records.select(
        *COORDINATES,
        "value",
        F.when(~variant_kind(metric_field).isin("DOUBLE", "FLOAT"),
               F.try_variant_get(metric_field, "$", "string")).alias("_literal"),
    )
    settled = settle(typed, [*COORDINATES, "value"],
                     [whole_number_text(F.col("_literal")).alias("_metric")])
    bad = settled.where(F.col("_metric").isNull())
    return bad.select(
        *COORDINATES,
        _quarantine_reason(F.col("value"), F.col("_metric")).alias("reason"),
        payload_text(F.col("value")).alias("payload"),
    )
