"""Corpus jobs over a folder of Parquet tables, each taking ``(spark, folder)``.

Documents are in ``documents`` (``doc_id``, ``text``, ``lang``), marks for some
of them in ``labels`` (``doc_id``, ``quality``, ``toxic``), web pages in
``pages``, test items in ``benchmark`` and vectors in ``embeddings``. To
measure a classifier on rows it has not seen, each holds out a fixed part of
the labelled rows, chosen by a check sum of the id.
"""

from __future__ import annotations

import os
import secrets
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricwatch.llm.benchmark_overlap import benchmark_overlap, hit_words
from metricwatch.llm.collocations import collocations
from metricwatch.llm.language import fit_languages, with_language
from metricwatch.llm.main_text import extract_main_text
from metricwatch.llm.mixing import mix_sources
from metricwatch.llm.near_duplicates import near_duplicate_groups
from metricwatch.llm.neighbours import nearest_neighbours
from metricwatch.llm.pieces import encode_pieces
from metricwatch.llm.quality import fit_quality, with_quality
from metricwatch.llm.repeated_passages import without_repeated_passages
from metricwatch.llm.surrogates import replace_personal_data
from metricwatch.llm.toxicity import fit_toxicity, with_toxicity

# Session setting with the key that surrogates are drawn with.
KEY_SETTING = "spark.metricwatch.surrogateKey"

# File name of the SentencePiece model in the tokenizer folder.
PIECE_MODEL = "piece_bpe_32k.model"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out(folds: int, fold: int) -> Column:
    """Whether a row is in the held-out fold."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def surrogate_key(spark: SparkSession) -> bytes:
    """The key set for the session, or a new one that nobody keeps."""
    return (spark.conf.get(KEY_SETTING, None) or secrets.token_hex(16)).encode()[:64]


def piece_model(folder: str | None = None) -> bytes:
    """Bytes of the SentencePiece model in ``folder``, by default that named by TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL).read_bytes()


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, on shingles of four words."""
    return near_duplicate_groups(_table(spark, folder, "documents"), size=4)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; ``predicted`` is 1 from a score of 0.3 on."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    scored = with_quality(docs, fit_quality(docs, labels.where(~_held_out(5, 0))))
    return scored.select("doc_id", _held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that an earlier one has."""
    return without_repeated_passages(_table(spark, folder, "documents"), with_text=False)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Five nearest vectors for each fiftieth one."""
    return nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    found = benchmark_overlap(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        hit_words().cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_ranges") > 0).alias("contaminated"),
    )


def surrogate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with surrogates for the personal data in it."""
    replaced = replace_personal_data(_table(spark, folder, "documents"), surrogate_key(spark))
    return replaced.select("doc_id", "n_replaced", "text")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document."""
    docs = _table(spark, folder, "documents")
    labelled = with_language(docs, fit_languages(docs.where(~_held_out(4, 2))), with_spans=False)
    return labelled.select("doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; ``predicted`` is 1 from a score of 0.5 on."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    scored = with_toxicity(docs, fit_toxicity(docs, labels.where(~_held_out(5, 0))))
    return scored.select("doc_id", _held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(_table(spark, folder, "pages"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document."""
    return encode_pieces(_table(spark, folder, "documents"), piece_model())


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mix takes each document, with shares of 1, 2 and 3 in turn for the sources by name.

    Documents marked as good are drawn four times as readily as those marked as bad.
    """
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    shares = docs.select("source").distinct().select("source", ((place - 1) % 3 + 1).alias("share"))
    weights = labels.select("doc_id", F.when(F.col("quality") == 1, 2.0).when(F.col("quality") == 0, 0.5).alias("weight"))
    return mix_sources(docs, shares, weights)


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The most surprising phrases of each language."""
    return collocations(_table(spark, folder, "documents"))
