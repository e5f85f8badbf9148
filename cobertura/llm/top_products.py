"""Exact search for the largest inner products, with vectors grouped by length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cobertura.llm.tables import stored
from cobertura.sources.tables import read_table

BUCKET_VECTORS = 4096
QUERY_BLOCK = 512
#: From this local cosine threshold on, single coordinates rule out most vectors of a bucket.
COORDINATE_THRESHOLD = 0.8
FOCUS_COORDINATES = 4

_BLOCK = "dims int, longest double, ids binary, vectors binary"


def usable_vectors(vectors: DataFrame, to_whole: float) -> DataFrame:
    """Rows (vec_id, dims, length, vector) with components floor(``to_whole`` * x)."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * to_whole).cast("double"))
    return (vectors.filter(F.col("vec_id").isNotNull() & usable & (F.size("embedding") > 0))
            .select(F.col("vec_id").cast("long"), F.size("embedding").alias("dims"), whole.alias("vector"))
            .withColumn("length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))))


def _blocks(size: int):
    """Stack rows of equal dimension, as they come, into blocks of up to ``size`` vectors."""

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch.column("dims").to_numpy()
            cuts = np.flatnonzero(np.diff(dims)) + 1
            for run in np.split(np.arange(len(dims)), cuts):
                for a in range(0, len(run), size):
                    part = batch.slice(run[a], min(size, len(run) - a))
                    matrix = part.column("vector").flatten().to_numpy().reshape(part.num_rows, -1)
                    yield pa.RecordBatch.from_pydict({
                        "dims": pa.array([matrix.shape[1]], pa.int32()),
                        "longest": pa.array([part.column("length").to_numpy().max()], pa.float64()),
                        "ids": pa.array([part.column("vec_id").to_numpy().astype("<i8").tobytes()], pa.binary()),
                        "vectors": pa.array([matrix.astype("<f8").tobytes()], pa.binary())})

    return block


def _products(queries: np.ndarray, vectors: np.ndarray, longest: float) -> np.ndarray:
    """Exact products of whole-number vectors whose lengths multiply to ``longest`` at most."""
    if longest < 1 << 24:
        return (queries.astype(np.float32) @ vectors.astype(np.float32).T).astype(np.int64)
    if longest < 1 << 53:
        return (queries @ vectors.T).astype(np.int64)
    exact = np.vectorize(int, otypes=[object])
    return (exact(queries) @ exact(vectors).T).astype(np.int64)


def search_bucket(queries: np.ndarray, query_ids: np.ndarray, floor: np.ndarray, vectors: np.ndarray,
                  ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query the up to ``k`` best vectors of a bucket that score at least its ``floor``.

    ``floor / (|q| * longest)`` is the cosine that a vector of this bucket needs. Over 1,
    the bucket is skipped. Near 1, the query's largest coordinates bound those of any
    such vector. Otherwise only vectors of sufficient length are multiplied.
    """
    lengths = np.sqrt((vectors ** 2).sum(axis=1))
    own = np.sqrt((queries ** 2).sum(axis=1))
    longest = lengths.max()
    with np.errstate(divide="ignore", invalid="ignore"):
        cosine = np.where(floor > 0, floor / (own * longest), 0)
        needed = np.where(floor > 0, floor / own, 0) * (1 - 1e-9)
    by_length = np.flatnonzero(cosine < COORDINATE_THRESHOLD)
    candidates: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    if len(by_length):
        long_enough = np.flatnonzero(lengths >= needed[by_length].min())
        scores = _products(queries[by_length], vectors[long_enough], own.max() * longest)
        candidates.update((q, (long_enough, s)) for q, s in zip(by_length.tolist(), scores, strict=True))
    for q in np.flatnonzero((cosine >= COORDINATE_THRESHOLD) & (cosine <= 1 + 1e-9)).tolist():
        unit, t = queries[q] / own[q], min(1.0, cosine[q])
        left = np.flatnonzero(lengths >= needed[q])
        for i in np.argsort(-np.abs(unit))[:FOCUS_COORDINATES]:
            reach = np.sqrt((1 - t * t) * max(0.0, 1 - unit[i] ** 2)) + 1e-9
            left = left[np.abs(vectors[left, i] / lengths[left] - t * unit[i]) <= reach + (1 - t) * abs(unit[i])]
        candidates[q] = left, _products(queries[q:q + 1], vectors[left], own.max() * longest)[0]
    for q, (rows, scores) in candidates.items():
        good = (scores >= floor[q]) & (ids[rows] != query_ids[q])
        rows, scores = rows[good], scores[good]
        if len(rows) > k:
            least = np.partition(scores, -k)[-k]
            rows, scores = rows[scores >= least], scores[scores >= least]
            best = np.lexsort((ids[rows], -scores))[:k]
            rows, scores = rows[best], scores[best]
        yield q, ids[rows], scores


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, ids = np.frombuffer(row["query_ids"], "<i8"), np.frombuffer(row["ids"], "<i8")
                queries = np.frombuffer(row["queries"], "<f8").reshape(len(query_ids), -1)
                vectors = np.frombuffer(row["vectors"], "<f8").reshape(len(ids), -1)
                floor = np.frombuffer(row["floors"], "<f8") if row["floors"] else np.full(len(query_ids), -np.inf)
                found = list(search_bucket(queries, query_ids, floor, vectors, ids, k))
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array(np.full(sum(len(f[1]) for f in found), row["block"]), pa.int64()),
                    "place": pa.array(np.concatenate([[0][:0], *[np.full(len(f[1]), f[0]) for f in found]]).astype(np.int32)),
                    "query_id": pa.array(np.concatenate([ids[:0], *[np.full(len(f[1]), query_ids[f[0]]) for f in found]])),
                    "vec_id": pa.array(np.concatenate([ids[:0], *[f[1] for f in found]])),
                    "score": pa.array(np.concatenate([ids[:0], *[f[2] for f in found]]))})

    return search


def _floors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each query's k-th best score so far, by place in its block; none is minus infinity."""
    for batch in batches:
        for row in batch.to_pylist():
            floors = np.full(len(row["query_ids"]) // 8, -np.inf)
            for found in row["known"] or []:
                floors[found["place"]] = found["score"]
            yield pa.RecordBatch.from_pydict({"block": pa.array([row["block"]], pa.int64()),
                                              "floors": pa.array([floors.tobytes()], pa.binary())})


def largest_products(vectors: DataFrame, is_query: Column, k: int, to_whole: float = 64.0) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query row.

    ``vectors`` has vec_id and embedding; rows where ``is_query`` holds are the queries,
    and every row with another vec_id is a candidate. Components become
    floor(``to_whole`` * x), so products are whole numbers and exact. Candidates are
    sorted by length into buckets. Each query first searches the bucket of the longest
    vectors, and its k-th best score there is the floor for all other buckets, where it
    decides what can be skipped. Blocks of queries meet buckets by bucket number.

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id, and
    all candidates are returned if there are fewer than k. Rows without a vec_id, and
    vectors that are null, empty, or hold a null or non-finite component take no part.
    Vectors meet those of their own dimension only. Repeated rows count each, but never
    for a query with their own vec_id.
    """
    usable = usable_vectors(vectors, to_whole)
    in_order = [F.col("dims"), F.col("length").desc(), F.col("vec_id")]
    buckets = usable.repartitionByRange(*in_order).sortWithinPartitions(*in_order).mapInArrow(_blocks(BUCKET_VECTORS), _BLOCK)
    numbered = stored(buckets.withColumn("written", F.monotonically_increasing_id()), "vector-buckets")
    place = Window.partitionBy("dims").orderBy(F.col("longest").desc(), "written")
    numbers = numbered.select("written", (F.row_number().over(place) - 1).alias("bucket"))
    numbered = stored(numbered.join(numbers, "written"), "vector-buckets").select("dims", "bucket", "ids", "vectors")
    queries = stored(usable.filter(is_query).sort("dims", "vec_id").mapInArrow(_blocks(QUERY_BLOCK), _BLOCK).select(
        F.monotonically_increasing_id().alias("block"), "dims", F.col("ids").alias("query_ids"),
        F.col("vectors").alias("queries")), "query-blocks")
    found_columns = "block long, place int, query_id long, vec_id long, score long"

    first = (queries.join(numbered.filter("bucket = 0"), "dims")
             .withColumn("floors", F.lit(None).cast("binary")).mapInArrow(_search(k), found_columns))
    first = stored(first, "first-products")
    known = (first.groupBy("block", "place").agg(F.count("*").alias("n"), F.min("score").alias("score"))
             .filter(F.col("n") >= k).groupBy("block").agg(F.collect_list(F.struct("place", "score")).alias("known")))
    floors = queries.select("block", "query_ids").join(known, "block", "left").mapInArrow(
        _floors, "block long, floors binary")
    last = numbered.groupBy("dims").agg(F.max("bucket").alias("last"))
    others = (queries.join(floors, "block").join(last, "dims").filter("last > 0")
              .withColumn("bucket", F.explode(F.sequence(F.lit(1), "last")))
              .join(numbered, ["dims", "bucket"]).mapInArrow(_search(k), found_columns))
    best = Window.partitionBy("query_id", "block", "place").orderBy(F.col("score").desc(), "vec_id")
    return (first.union(others).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def corpus_largest_products(spark: SparkSession, root: str) -> DataFrame:
    """The 20 largest products for every vector whose vec_id is divisible by 20."""
    return largest_products(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, 20)
