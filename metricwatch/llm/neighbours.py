"""Nearest neighbours by cosine over an index of cells, none of them missed.

The index divides the vectors into cells around centres, which are fitted on a
bounded sample. The sample also tells how close a query's neighbours are at
least. A query is compared with all vectors of each cell that could hold a
closer one, by the angles between query, centre and the cell's outermost
vector: few cells where vectors form groups, all of them where they do not.

Within the search, vectors are unit vectors; the results are scored on the
original vectors. Both are in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricwatch.llm.storage import stored

# Bytes of vectors in the sample, in a part of a cell, and of queries that meet a part at once.
SAMPLE_BYTES = 8 << 20
PART_BYTES = 16 << 20
QUERY_BYTES = 32 << 20

# Passes that move the centres to the middle of their cells.
PASSES = 8

# Products of a query and a vector that are looked at together.
PRODUCTS = 1 << 21

# Candidates kept besides those asked for: the scores of the last ones may differ by rounding.
SPARE = 8

# Allowance for rounding in cosines, and the decimals up to which they count as equal.
SLACK = 1e-7
DECIMALS = 13


class Cells(NamedTuple):
    """Centres of the cells, the angle to each one's outermost vector, and each one's parts.

    The parts of cell ``i`` are ``first[i]`` to ``first[i + 1] - 1``; an empty cell has none.
    """

    centres: np.ndarray
    reach: np.ndarray
    first: np.ndarray


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of a binary column of doubles as a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            vectors = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
            vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([v.tobytes() for v in vectors], pa.binary())], ["id", "vector"])


def _centres(sample: np.ndarray, count: int) -> np.ndarray:
    """Centres of ``count`` cells, or somewhat fewer, by spherical k-means."""
    centres = sample[np.random.default_rng(1).permutation(len(sample))[:count]]
    for _ in range(PASSES):
        cell = np.argmax(sample @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, cell, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > SLACK, sums / np.maximum(length, SLACK), centres)
    return centres


def _in_cells(centres: np.ndarray):
    """Give each vector the cell of the closest centre, and the angle to it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = _matrix(batch.column(1)) @ centres.T
                angle = np.arccos(np.clip(near.max(axis=1), -1, 1))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near.argmax(axis=1)), pa.array(angle)], ["id", "vector", "cell", "angle"])

    return run


def _routed(cells: Cells, ids: np.ndarray, sample: np.ndarray, most: int):
    """Send each query to all parts that can hold one of its ``most`` nearest, with the least closeness of those."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 256):
                batch = whole.slice(start, 256)
                vectors = _matrix(batch.column(1))
                least = np.full(len(vectors), -2.0)
                if len(sample) > most:
                    near = vectors @ sample.T
                    near[batch.column(0).to_numpy()[:, None] == ids] = -2
                    least = np.partition(near, -most, axis=1)[:, -most] - SLACK
                angle = np.arccos(np.clip(vectors @ cells.centres.T, -1, 1))
                closest = np.cos(np.maximum(angle - cells.reach, 0)) + SLACK
                query, cell = np.nonzero((closest >= least[:, None]) & (np.diff(cells.first) > 0))
                parts = np.diff(cells.first)[cell]
                query, begin = np.repeat(query, parts), np.repeat(cells.first[cell], parts)
                part = begin + np.arange(len(begin)) - np.repeat(np.cumsum(parts) - parts, parts)
                for low in range(0, len(part), 8192):
                    at = pa.array(query[low : low + 8192])
                    columns = [pa.array(part[low : low + 8192]), batch.column(0).take(at), batch.column(1).take(at), pa.array(least).take(at)]
                    yield pa.RecordBatch.from_arrays(columns, ["part", "id", "vector", "least"])

    return run


def _compared(most: int):
    """The ``most`` vectors of a part that are closest to each query sent there, ties to the smaller id."""

    def work(table: pa.Table) -> pa.Table:
        asks = table.column("least").is_valid()
        queries, members = table.filter(asks), table.filter(table.column("least").is_null())
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(queries) and len(members):
            ids, vectors = members.column("id").to_numpy(), _matrix(members.column("vector"))
            step = max(1, PRODUCTS // len(ids))
            for start in range(0, len(queries), step):
                some = queries.slice(start, step)
                own, least = some.column("id").to_numpy(), some.column("least").to_numpy()
                near = _matrix(some.column("vector")) @ vectors.T
                query, member = np.nonzero(near >= least[:, None])
                a, b, closeness = own[query], ids[member], np.round(near[query, member], DECIMALS)
                order = np.lexsort((b, -closeness, query))
                order = order[a[order] != b[order]]
                rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
                order = order[rank < most]
                found.append((a[order], b[order], closeness[order]))
        return pa.table(dict(zip(("a", "b", "closeness"), map(np.concatenate, zip(*found)))))

    return work


def closest_nodes(nodes: DataFrame, queries: DataFrame, most: int) -> DataFrame:
    """The ``most`` closest other nodes of each query, and some spare ones, as ``a`` and ``b``.

    ``nodes`` has a unique ``id`` and a ``vector``, the doubles of a unit vector;
    ``queries`` are some of its rows.
    """
    count, asked, width = nodes.count(), queries.count(), nodes.agg(F.max(F.length("vector"))).first()[0] or 8
    every = -(-count * width // SAMPLE_BYTES) or 1
    rows = nodes.where(F.pmod(F.xxhash64("id"), F.lit(every)) == 0).toArrow()
    ids, sample = rows.column("id").to_numpy(), _matrix(rows.column("vector")).reshape(len(rows), width // 8)
    wanted = min(-(-count * width // PART_BYTES), len(sample) // 8) or 1
    centres = _centres(sample, wanted) if len(sample) else np.zeros((1, width // 8))

    members = stored(nodes.mapInArrow(_in_cells(centres), "id long, vector binary, cell long, angle double"), "cells")
    reach, parts = np.zeros(len(centres)), np.zeros(len(centres), np.int64)
    for cell, angle, size in members.groupBy("cell").agg(F.max("angle"), F.count("*")).collect():
        reach[cell], parts[cell] = angle, -(-size * width // PART_BYTES)
    cells = Cells(centres, reach, np.concatenate([[0], np.cumsum(parts)]))

    # Where queries are very many, they meet each part in several turns.
    turns = -(-asked * width // QUERY_BYTES) or 1
    layout = members.sparkSession.createDataFrame(list(zip(range(len(parts)), cells.first.tolist(), parts.tolist())), "cell long, first long, parts long")
    part = F.col("first") + F.pmod(F.xxhash64("id"), F.col("parts"))
    turn = F.explode(F.sequence(F.lit(0), F.lit(turns - 1)))
    held = members.join(F.broadcast(layout), "cell").select(part.alias("part"), turn.alias("turn"), "id", "vector", F.lit(None).cast("double").alias("least"))
    sent = queries.mapInArrow(_routed(cells, ids, sample, most), "part long, id long, vector binary, least double")
    sent = sent.select("part", F.pmod(F.xxhash64("id"), F.lit(turns)).cast("int").alias("turn"), "id", "vector", "least")
    near = held.union(sent).groupBy("part", "turn").applyInArrow(_compared(most + SPARE), "a long, b long, closeness double")
    order = Window.partitionBy("a").orderBy(F.desc("closeness"), "b")
    return near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most + SPARE).select("a", "b")


def _cosine(left: str, right: str) -> Column:
    def dot(x: str, y: str) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda a, b: a * b), F.lit(0.0), lambda total, product: total + product)

    return dot(left, right) / (F.sqrt(dot(left, left)) * F.sqrt(dot(right, right)))


def nearest_neighbours(embeddings: DataFrame, is_query: Column, most: int = 5) -> DataFrame:
    """The ``most`` nearest other rows of each query row by cosine.

    ``embeddings`` has a unique ``vec_id`` and an array ``embedding``; other
    columns are ignored. Rows for which ``is_query`` holds are looked up among
    all rows. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``,
    nearest first and ties to the smaller id; fewer rows where there are fewer
    candidates. Vectors that are null, empty, all zero, or hold a null or
    non-finite component take no part.

    Equal vectors are one node of the search. Only the ``most + 1`` smallest
    ids of a node can appear in a result, so no other copies are carried along.
    """
    values = embeddings.select(
        F.col("vec_id").cast("long"), F.transform("embedding", lambda x: x.cast("double")).alias("embedding"), is_query.alias("asks")
    )
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    # A power of two changes no digit, but keeps the squares of tiny and huge components within range.
    power = F.floor(F.log2(F.array_max(F.transform("embedding", F.abs)))).cast("double")
    scale = F.pow(F.lit(2.0), F.greatest(F.least(-power, F.lit(1000.0)), F.lit(-1000.0)))
    values = stored(values.where(sound & F.exists("embedding", lambda x: x != 0)).withColumn("scale", scale), "vectors")
    values = values.withColumn("embedding", F.transform("embedding", lambda x: x * F.col("scale")))
    heads = values.groupBy("embedding").agg(F.min("vec_id").alias("id"))
    heads = stored(heads, "heads")
    nodes = stored(heads.select("id", "embedding").mapInArrow(_unit_vectors, "id long, vector binary"), "nodes")
    first = Window.partitionBy("embedding").orderBy("vec_id")
    copies = values.withColumn("place", F.row_number().over(first)).where(F.col("place") <= most + 1)
    copies = stored(copies.join(heads, "embedding").select("id", "vec_id"), "copies")
    asking = stored(values.where("asks").join(heads, "embedding").select("id", F.col("vec_id").alias("query_id")), "queries")

    queries = stored(nodes.join(asking.select("id").distinct(), "id").select("id", "vector"), "asked")
    found = stored(closest_nodes(nodes, queries, most), "found").union(queries.select("id", "id"))

    pairs = found.join(heads.select(F.col("id").alias("a"), F.col("embedding").alias("x")), "a").join(
        heads.select(F.col("id").alias("b"), F.col("embedding").alias("y")), "b"
    )
    scored = pairs.select("a", F.col("b").alias("id"), _cosine("x", "y").alias("score")).join(copies, "id")
    nearest = Window.partitionBy("a").orderBy(F.desc("score"), "vec_id")
    scored = scored.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= most + 1)
    answers = asking.withColumnRenamed("id", "a").join(scored.select("a", "vec_id", "score"), "a").where("vec_id != query_id")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return answers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")
