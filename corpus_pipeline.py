"""From raw documents to training tokens, stage by stage.

Toxic documents go first, then all but one of each group of near duplicates.
Benchmark passages are cut from what is left and personal data replaced
before the texts are encoded. Every stage reads what the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.llm.benchmark_overlap import without_benchmark
from metricwatch.llm.near_duplicates import without_near_duplicates
from metricwatch.llm.pieces import encode_pieces
from metricwatch.llm.queries import piece_model, surrogate_key
from metricwatch.llm.storage import stored
from metricwatch.llm.surrogates import replace_personal_data
from metricwatch.llm.toxicity import fit_toxicity, without_toxic


def _recounted(docs: DataFrame, like: DataFrame) -> DataFrame:
    """The columns of ``like``, with the text's length counted anew."""
    kind = like.schema["n_chars"].dataType
    return docs.withColumn("n_chars", F.length("text").cast(kind)).select(*like.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones does not find toxic."""
    return without_toxic(docs, fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def cut_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages; those that mostly consist of them go."""
    return _recounted(without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")), docs)


def replace_personal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with surrogates in place of personal data."""
    return _recounted(replace_personal_data(docs, surrogate_key(spark)), docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document."""
    return encode_pieces(docs, piece_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", cut_benchmark),
    ("personal data", replace_personal),
    ("SentencePiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, storing each stage's result for the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
