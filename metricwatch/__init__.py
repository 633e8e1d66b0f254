"""metricwatch: robust outlier detection on metric streams with PySpark.

Raw queue records (topic, partition, offset, timestamp, key, value) are decoded
into typed samples, scored against the median and the median absolute
deviation (MAD) of their baseline, and the outliers are published as JSON
alert messages. Every step is a DataFrame -> DataFrame function, so the same
code runs on batch tables and inside Structured Streaming micro-batches.
"""

from metricwatch.settings import (
    ALERT_TOPIC,
    CPU_THRESHOLD,
    GENERIC_THRESHOLD,
    MAD_SCALE,
)

__all__ = ["ALERT_TOPIC", "CPU_THRESHOLD", "GENERIC_THRESHOLD", "MAD_SCALE"]
