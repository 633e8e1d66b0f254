"""Column expressions (no UDFs) used by the operators: JSON fields, times, alerts."""

from metricwatch.functions.fields import (
    epoch_millis_time,
    epoch_seconds_time,
    iso_instant,
    payload_text,
    variant_kind,
)
from metricwatch.functions.times import utc_date, utc_iso_millis, window_bounds
from metricwatch.functions.alerts import alert_message

__all__ = [
    "alert_message",
    "epoch_millis_time",
    "epoch_seconds_time",
    "iso_instant",
    "payload_text",
    "utc_date",
    "utc_iso_millis",
    "variant_kind",
    "window_bounds",
]
