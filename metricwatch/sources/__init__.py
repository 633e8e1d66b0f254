"""Sources: record tables, record streams (files or Kafka) and baseline tables."""

from metricwatch.sources.baselines import (
    read_baseline_csv,
    read_host_baselines,
    read_interface_baselines,
)
from metricwatch.sources.records import (
    RECORD_COLUMNS,
    RECORD_SCHEMA,
    check_prefix,
    file_stream,
    kafka_options,
    kafka_stream,
    matches_topics,
    read_records,
    subscribe,
)

__all__ = [
    "RECORD_COLUMNS",
    "RECORD_SCHEMA",
    "check_prefix",
    "file_stream",
    "kafka_options",
    "kafka_stream",
    "matches_topics",
    "read_baseline_csv",
    "read_host_baselines",
    "read_interface_baselines",
    "read_records",
    "subscribe",
]
