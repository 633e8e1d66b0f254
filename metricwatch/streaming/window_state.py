"""Streaming k-MAD detector on sliding windows, with stored open-window state.

Each micro-batch (``foreachBatch``):

1. reads the state of the previous batch: the (row, window) pairs of the
   windows still open, and the greatest event time seen so far;
2. drops the batch's pairs whose window ended at or before the watermark in
   force (greatest earlier event time minus the lateness);
3. advances the watermark with the batch's own event times and closes every
   window that now ends at or before it;
4. scores the closed windows with the exact median/MAD machinery (stored,
   size-checked histograms; hot sources are split) and writes their
   outliers, once, to the sink;
5. writes the pairs of the windows still open as the next state version.

State is bounded by the open windows and kept as Parquet next to the
checkpoint, versioned by batch: a retried or replayed batch reads the same
version and rewrites the same outputs, and a missing version is an error. :meth:`WindowOutlierDetector.flush`
closes the remaining windows once a finite input has been read to its end.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from metricwatch.operators.windows import in_windows, outliers_in_windows
from metricwatch.settings import fresh_folder
from metricwatch.sinks.files import committed, write_once


@dataclass
class WindowOutlierDetector:
    """Sliding-window k-MAD detector for a stream of raw records.

    ``parse`` turns records into typed samples; ``columns`` are the sample
    columns kept with each outlier; ``sink`` receives ``write(df, batch_id)``.
    """

    parse: Callable[[DataFrame], DataFrame]
    time: str
    value: str
    keys: Sequence[str]
    columns: Sequence[str]
    state_dir: str
    sink: object
    size: str = "2 minutes"
    slide: str | None = "1 minute"
    lateness: dt.timedelta = dt.timedelta(minutes=10)
    k: float = 3.0

    def _path(self, part: str, batch_id: int) -> str:
        return f"{self.state_dir}/{part}/batch_id={batch_id}"

    def _pairs_schema(self, samples: DataFrame) -> T.StructType:
        fields = [samples.schema[c] for c in self.columns]
        return T.StructType(
            [*fields, T.StructField("window_start", T.TimestampType()),
             T.StructField("window_end", T.TimestampType())]
        )

    def _previous(self, spark: SparkSession, batch_id: int, schema: T.StructType):
        if batch_id <= 0:
            return spark.createDataFrame([], schema), None
        flushed = self._path("flushed", batch_id - 1)
        if committed(spark, flushed):
            return spark.createDataFrame([], schema), spark.read.parquet(flushed).first()["latest"]
        pairs = spark.read.schema(schema).parquet(self._path("open", batch_id - 1))
        return pairs, spark.read.parquet(self._path("clock", batch_id - 1)).first()["latest"]

    def _valid(self, records: DataFrame) -> DataFrame:
        samples = self.parse(records).where(F.col(self.time).isNotNull() & F.col(self.value).isNotNull())
        for key in self.keys:
            samples = samples.where(F.col(key).isNotNull())
        return samples.select(*self.columns)

    def _outliers(self, spark: SparkSession, closing: DataFrame) -> DataFrame:
        found = outliers_in_windows(closing, self.value, self.keys, self.k,
                                    store=fresh_folder(spark, "window-histogram"))
        return found.select("window_start", "window_end", *self.keys,
                            *[c for c in self.columns if c not in self.keys], "median", "mad")

    def process(self, records: DataFrame, batch_id: int) -> None:
        samples = self._valid(records).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._process(records.sparkSession, samples, batch_id)
        finally:
            samples.unpersist()

    def _process(self, spark: SparkSession, samples: DataFrame, batch_id: int) -> None:
        schema = self._pairs_schema(samples)
        previous, latest = self._previous(spark, batch_id, schema)

        pairs = in_windows(samples, self.time, self.size, self.slide)
        if latest is not None:
            watermark = latest - self.lateness
            pairs = pairs.where(F.col("window_end") > F.lit(watermark))

        newest = samples.agg(F.max(self.time)).first()[0]
        if newest is not None:
            latest = newest if latest is None else max(latest, newest)
        open_pairs = previous.unionByName(pairs.select(*schema.names))

        if latest is None:
            remaining, closing = open_pairs, None
        else:
            closes = F.col("window_end") <= F.lit(latest - self.lateness)
            remaining, closing = open_pairs.where(~closes), open_pairs.where(closes)

        write_once(remaining, self._path("open", batch_id))
        write_once(spark.createDataFrame([(latest,)], "latest timestamp").coalesce(1),
                   self._path("clock", batch_id))
        if closing is not None:
            self.sink.write(self._outliers(spark, closing), batch_id)

    def flush(self, spark: SparkSession) -> None:
        """Close every window still open after the last batch.

        For a finite input read to its end (a replay). The outliers of those
        windows are written under a negative batch number, which no batch
        takes. Should more data follow, the closed windows stay closed: the
        clock moves on, and rows for them are late.
        """
        try:
            clocks = spark.read.parquet(f"{self.state_dir}/clock")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return
        last, latest = clocks.agg(F.max("batch_id"), F.max_by("latest", "batch_id")).first()
        if latest is None or committed(spark, self._path("flushed", last)):
            return
        remaining = spark.read.parquet(self._path("open", last))
        self.sink.write(self._outliers(spark, remaining), -1 - last)
        end = remaining.agg(F.max("window_end")).first()[0]
        if end is not None:
            latest = max(latest, end + self.lateness)
        write_once(spark.createDataFrame([(latest,)], "latest timestamp").coalesce(1), self._path("flushed", last))


def start_window_detector(stream: DataFrame, detector: WindowOutlierDetector, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Start the window detector on a stream of raw records (checkpointed)."""
    return (
        stream.writeStream.foreachBatch(detector.process)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
