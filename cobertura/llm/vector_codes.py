"""Vectors as short codes: one codebook entry for each part of a vector, learned with exact whole numbers."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobertura.llm.tables import stored
from cobertura.sources.tables import read_table

PARTS = 16
ENTRIES = 64
ROUNDS = 2
TO_WHOLE = 256.0
#: Larger whole components could make squared distances that no long holds.
LARGEST_WHOLE = 1 << 26
#: Below this size, products of whole numbers are exact as doubles.
_EXACT_AS_DOUBLE = 1 << 20


@dataclass
class CodedVectors:
    """``codes`` has vec_id, the kept columns, code (one byte a part) and error, the squared
    distance to the entries; ``codebooks`` is an array (part, entry, position)."""

    codes: DataFrame
    codebooks: np.ndarray


def squared_distances(vectors: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distance of every vector to every entry, all whole numbers."""
    largest = max(np.abs(vectors).max(initial=0), np.abs(entries).max(initial=0))
    kind = np.float64 if largest < _EXACT_AS_DOUBLE else np.int64
    products = (vectors.astype(kind) @ entries.astype(kind).T).astype(np.int64)
    return (vectors ** 2).sum(axis=1)[:, None] - 2 * products + (entries ** 2).sum(axis=1)[None, :]


def nearest_entries(vectors: np.ndarray, entries: np.ndarray, moved: np.ndarray | None = None,
                    assigned: np.ndarray | None = None, distance: np.ndarray | None = None):
    """Index of and squared distance to the nearest entry; ties go to the lower index.

    ``assigned`` and ``distance`` are the results for the entries as they were before
    those marked in ``moved`` changed. A vector whose entry didn't move keeps its exact
    distance, which every other unmoved entry already lost against, so it is compared
    with the moved entries only. All others are compared with every entry.
    """
    if assigned is None:
        assigned, distance = np.zeros(len(vectors), np.int64), np.zeros(len(vectors), np.int64)
        moved = np.ones(len(entries), bool)
    else:
        assigned, distance = assigned.astype(np.int64), distance.copy()
    settled = ~moved[assigned]
    rest, active = np.flatnonzero(~settled), np.flatnonzero(moved)
    if len(rest):
        found = squared_distances(vectors[rest], entries)
        assigned[rest] = found.argmin(axis=1)
        distance[rest] = found.min(axis=1)
    settled = np.flatnonzero(settled)
    if len(settled) and len(active):
        found = squared_distances(vectors[settled], entries[active])
        entry, least = active[found.argmin(axis=1)], found.min(axis=1)
        closer = (least < distance[settled]) | ((least == distance[settled]) & (entry < assigned[settled]))
        assigned[settled[closer]], distance[settled[closer]] = entry[closer], least[closer]
    return assigned, distance


def _matrix(column: pa.Array, kind: str, rows: int) -> np.ndarray:
    """Rows of equal byte length as a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(rows, -1)


def _binary(matrix: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def _assign(codebooks: np.ndarray, moved: np.ndarray | None):
    """Adds code, distances and error to rows with a whole vector, or renews them after ``moved`` entries changed.

    The first pass gets vectors as lists. It fills them with zeros to whole parts and
    hands them on as bytes.
    """
    n_parts, _, width = codebooks.shape
    results = ("whole", "code", "distances", "error")

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.num_rows
            if not rows:
                continue
            if moved is None:
                whole = batch.column("whole").flatten().to_numpy().reshape(rows, -1)
                whole = np.pad(whole, ((0, 0), (0, n_parts * width - whole.shape[1]))).astype("<i8")
                known = [()] * n_parts
            else:
                whole = _matrix(batch.column("whole"), "<i8", rows)
                before = _matrix(batch.column("code"), np.uint8, rows)
                distances = _matrix(batch.column("distances"), "<i8", rows)
                known = [(moved[p], before[:, p], distances[:, p]) for p in range(n_parts)]
            parts = whole.reshape(rows, n_parts, width)
            found = [nearest_entries(parts[:, p], codebooks[p], *known[p]) for p in range(n_parts)]
            distance = np.stack([f[1] for f in found], axis=1).astype("<i8")
            kept = {name: batch.column(name) for name in batch.schema.names if name not in results}
            yield pa.RecordBatch.from_pydict(kept | {
                "whole": _binary(whole),
                "code": _binary(np.stack([f[0] for f in found], axis=1).astype(np.uint8)),
                "distances": _binary(distance),
                "error": pa.array(distance.sum(axis=1), pa.int64())})

    return assign


def _sums(shape: tuple[int, int, int]):
    """Each task's sums and counts of the vectors assigned to every entry."""
    n_parts, n_entries, width = shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_parts * n_entries, width + 1), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            whole = _matrix(batch.column("whole"), "<i8", batch.num_rows).reshape(-1, n_parts, width)
            code = _matrix(batch.column("code"), np.uint8, batch.num_rows)
            for p in range(n_parts):
                np.add.at(total[:, :width], p * n_entries + code[:, p].astype(np.int64), whole[:, p])
                total[p * n_entries:(p + 1) * n_entries, width] += np.bincount(code[:, p], minlength=n_entries)
        used = np.flatnonzero(total[:, width])
        yield pa.RecordBatch.from_pydict({
            "slot": pa.array(np.repeat(used, width + 1), pa.int64()),
            "position": pa.array(np.tile(np.arange(width + 1), len(used)), pa.int64()),
            "total": pa.array(total[used].ravel(), pa.int64())})

    return add_up


def _moved_codebooks(coded: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Every entry replaced by the componentwise floored mean of its vectors; unused ones stay.

    What comes to the driver has the size of the codebooks.
    """
    n_parts, n_entries, width = codebooks.shape
    totals = (coded.select("whole", "code").mapInArrow(_sums(codebooks.shape), "slot long, position long, total long")
              .groupBy("slot", "position").agg(F.sum("total").alias("total")).collect())
    sums = np.zeros((n_parts * n_entries, width + 1), np.int64)
    for row in totals:
        sums[row["slot"], row["position"]] = row["total"]
    used, renewed = sums[:, width] > 0, codebooks.reshape(-1, width).copy()
    renewed[used] = sums[used, :width] // sums[used, width:]
    return renewed.reshape(codebooks.shape)


def _whole_vectors(vectors: DataFrame, keep: tuple[str, ...], to_whole: float) -> DataFrame:
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * to_whole))
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double") * to_whole) < LARGEST_WHOLE))
    return vectors.filter(usable & (F.size("embedding") > 0)).select(F.col("vec_id").cast("long"), *keep, whole.alias("whole"))


def encode_vectors(vectors: DataFrame, keep: tuple[str, ...] = (), n_parts: int = PARTS, n_entries: int = ENTRIES,
                   rounds: int = ROUNDS, to_whole: float = TO_WHOLE) -> CodedVectors:
    """Give each part of every vector the number of its nearest codebook entry.

    ``vectors`` has vec_id and embedding; columns named in ``keep`` are carried along.
    Components become floor(``to_whole`` * x), and vectors are cut into ``n_parts`` equal
    parts. The first ``n_entries`` vectors by vec_id start the codebooks. Each round
    assigns all parts and moves every entry to the floored mean of its parts; a last pass
    assigns them again. After the first pass, parts whose entry stayed where it was are
    only compared with entries that moved.

    Every pass is written to the shared folder and read by the next one. Only sums per
    entry are shuffled.

    Vectors that are null, empty, or hold a null, non-finite or huge component (262,144 and
    more at the default scale) take no part, nor do those of another length than the first.
    Repeated rows count each. A length that ``n_parts`` doesn't divide is filled with
    zeros. An empty table gives no codes and codebooks without entries.
    """
    if not 0 < n_entries <= 256:
        raise ValueError("a code has one byte a part, so codebooks hold 1 to 256 entries")
    whole = _whole_vectors(vectors, keep, to_whole)
    in_order = [F.col("vec_id").asc_nulls_last(), F.col("whole")]
    first = whole.orderBy(*in_order).select(F.size("whole")).first()
    length = first[0] if first else n_parts
    whole = whole.filter(F.size("whole") == length)
    start = [row["whole"] for row in whole.orderBy(*in_order).select("whole").limit(n_entries).collect()]
    width = -(-length // n_parts)
    padded = np.zeros((len(start), n_parts * width), np.int64)
    if start:
        padded[:, :length] = start
    codebooks, moved = padded.reshape(-1, n_parts, width).swapaxes(0, 1).copy(), None

    schema = whole.select("vec_id", *keep).schema
    schema.add("whole", "binary").add("code", "binary").add("distances", "binary").add("error", "long")
    coded = whole
    for _ in range(rounds):
        coded = stored(coded.mapInArrow(_assign(codebooks, moved), schema), "vector-codes")
        renewed = _moved_codebooks(coded, codebooks)
        codebooks, moved = renewed, (renewed != codebooks).any(axis=2)
    coded = coded.mapInArrow(_assign(codebooks, moved), schema)
    return CodedVectors(stored(coded.drop("whole", "distances"), "vector-codes"), codebooks)


def decode_vectors(code: bytes, codebooks: np.ndarray, to_whole: float = TO_WHOLE) -> np.ndarray:
    """The vector that a code stands for: the middle of each component's interval."""
    return (np.concatenate([codebooks[p, entry] for p, entry in enumerate(code)]) + 0.5) / to_whole


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components by part, entry and position, as comma-joined decimals."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def corpus_vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes of all embeddings, with the error of each vector and of all vectors of its label."""
    coded = encode_vectors(read_table(spark, root, "embeddings"), keep=("label",))
    by_label = coded.codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(codebooks_digest(coded.codebooks)).alias("codebooks_sha256"))
