"""Alert messages: compact JSON with the sample's time, metric and source."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from metricwatch.functions.times import utc_iso_millis


def alert_message(time_col: str, metric_col: str, source_col: str,
                  metric_key: str | None = None, time_key: str | None = None) -> Column:
    """JSON text ``{"<time>": "...Z", "<metric>": n, "<source>": "..."}``.

    Keys keep this order; NULL fields are omitted; the time is rendered in UTC
    with milliseconds. ``metric_key`` renames the metric's key, for metrics
    whose field name is not a valid column name (``rx-bytes``).
    """
    return F.to_json(
        F.struct(
            utc_iso_millis(F.col(time_col)).alias(time_key or time_col),
            F.col(metric_col).alias(metric_key or metric_col),
            F.col(source_col).alias(source_col),
        )
    )
