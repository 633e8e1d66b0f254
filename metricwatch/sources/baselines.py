"""Hand-edited tables of expected levels per source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

HOST_LEVEL_COLUMNS = ["name", "cpu", "ram", "disk"]

NARROW_CSV_SCHEMA = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("base", T.IntegerType())]
)

WIDE_CSV_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType() if c == "name" else T.IntegerType())
     for c in HOST_LEVEL_COLUMNS]
)

# Every field is quoted and inner quotes are doubled, so a name may hold any character.
CSV_QUOTING = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_interface_baselines(spark: SparkSession, path: str) -> DataFrame:
    """Edits of the per-interface expected level: ``name, base, edited_at``."""
    return spark.read.parquet(path).select("name", "base", "edited_at")


def read_host_baselines(spark: SparkSession, path: str) -> DataFrame:
    """The wide per-host table, taken by position as ``name, cpu, ram, disk``."""
    frame = spark.read.parquet(path)
    return frame.select(
        *[F.col(f"`{src}`").alias(dst) for src, dst in zip(frame.columns, HOST_LEVEL_COLUMNS)]
    )


def read_baseline_csv(spark: SparkSession, path: str, wide: bool = False) -> DataFrame:
    """A headed CSV of expected levels, read by position with an explicit schema.

    The header is skipped rather than trusted, so padded or trailing-comma
    headers do not create spurious columns. Quoted names may span lines.
    """
    schema = WIDE_CSV_SCHEMA if wide else NARROW_CSV_SCHEMA
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", True)
        .options(multiLine=True, **CSV_QUOTING)
        .csv(path)
        .where(F.col("name").isNotNull())
    )


def write_baseline_csv(levels: DataFrame, path: str) -> None:
    """Write ``name, base`` as headed comma-separated files that :func:`read_baseline_csv` reads."""
    levels.select("name", "base").write.options(header=True, quoteAll=True, **CSV_QUOTING).csv(path)
