"""Constants shared by the detectors and helpers for session-level settings."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Factor that turns the MAD into a consistent estimate of the standard
# deviation of normally distributed data (1 / Phi^-1(3/4)).
MAD_SCALE = 1.4826

# Modified z-score at or above which the generic detector raises an alert.
GENERIC_THRESHOLD = 3.12

# Modified z-score at or above which the CPU detector raises an alert.
CPU_THRESHOLD = 3.2

# Topic that receives alert messages.
ALERT_TOPIC = "alert"

# Watermark delays of the two detectors and of the windowed jobs.
GENERIC_LATENESS = "5 minutes"
CPU_LATENESS = "20 seconds"
WINDOW_LATENESS = "10 minutes"


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``; jobs that need durable
    intermediate state (streaming checkpoints, baseline state, replay files)
    write below it so that a lost executor never takes state with it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder on shared storage"
        )
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/metricwatch/{purpose}-{uuid.uuid4().hex[:12]}"


def histogram_store(spark: SparkSession) -> str | None:
    """A fresh folder for a stored value histogram, or None without a checkpoint root.

    Jobs that rank values store their histogram there (cutting the lineage
    and letting a size check pick the ranking plan); without a shared
    checkpoint folder they keep a lazy plan instead.
    """
    if not spark.conf.get("spark.checkpoint.dir", None):
        return None
    return fresh_folder(spark, "histogram")
