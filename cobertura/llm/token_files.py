"""Token-id files: length-limited canonical Huffman codes in blocks that decode alone."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cobertura.llm.subwords import encoder, text_chunks, vocabulary_path
from cobertura.llm.tables import shared_folder, stored
from cobertura.sources.tables import read_table

END_OF_DOCUMENT = 1
MAX_CODE_BITS = 18
#: Decoding starts anew at every so many ids, all starts of a block side by side.
CHECKPOINT_IDS = 256

#: A block ends with the document that brings it to so many documents or ids.
BLOCK_DOCUMENTS = 1000
BLOCK_IDS = 500_000

BLOCK_SCHEMA = ("part int, first_id long, doc_ids array<long>, lengths array<int>, "
                "checkpoints array<long>, payload binary")


def code_lengths(counts: np.ndarray, max_bits: int = MAX_CODE_BITS) -> np.ndarray:
    """Bits of each symbol's code: the shortest prefix code with codes up to ``max_bits``.

    Package-merge: symbols and pairs of the level below are merged by weight, level by
    level; a symbol's code is as long as the number of levels that select it. Symbols
    that never occur get length 0.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) <= 1:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} symbols need codes of more than {max_bits} bits")
    by_weight = used[np.argsort(counts[used], kind="stable")]
    weights = counts[by_weight].astype(np.float64)
    levels, packages = [], np.zeros(0)
    for _ in range(max_bits):
        merged = np.concatenate([weights, packages])
        order = np.argsort(merged, kind="stable")
        levels.append(order < len(weights))
        merged = merged[order]
        packages = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    selected = 2 * len(used) - 2
    for is_symbol in reversed(levels):
        symbols = int(is_symbol[:selected].sum())
        lengths[by_weight[:symbols]] += 1
        selected = 2 * (selected - symbols)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of (length, symbol), each the next after the one before."""
    codes = np.zeros(len(lengths), np.int64)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    if len(order):
        top = int(lengths.max())
        spans = 1 << (top - lengths[order])
        codes[order] = (np.cumsum(spans) - spans) >> (top - lengths[order])
    return codes


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Symbol and code length for every value of the next ``bits`` bits."""
    bits = max(1, int(lengths.max(initial=1)))
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    spans = 1 << (bits - lengths[order])
    symbols = np.zeros(1 << bits, np.uint32)
    sizes = np.ones(1 << bits, np.int64)
    symbols[:spans.sum()] = np.repeat(order, spans)
    sizes[:spans.sum()] = np.repeat(lengths[order], spans)
    return symbols, sizes, bits


def encode_block(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The ids as one bit stream, and the bit offset of every ``CHECKPOINT_IDS``-th id."""
    sizes = lengths[ids]
    ends = np.cumsum(sizes)
    starts = ends - sizes
    word, shift = starts >> 5, 64 - (starts & 31) - sizes
    placed = codes[ids] << shift
    n_words = (int(ends[-1]) >> 5) + 2 if len(ids) else 0
    # No two codes share a bit, so sums of the halves are exact and set just their bits.
    high = np.bincount(word, placed >> 32 & 0xFFFFFFFF, n_words)
    low = np.bincount(word + 1, placed & 0xFFFFFFFF, n_words)
    return (high + low).astype(">u4").tobytes(), starts[::CHECKPOINT_IDS]


def decode_block(payload: bytes, checkpoints: np.ndarray, n_ids: int, table) -> np.ndarray:
    """The ids of a block: one table look-up per id, at all checkpoints side by side."""
    symbols, sizes, bits = table
    words = np.frombuffer(payload, ">u4").astype(np.int64)
    words = words[:-1] << 32 | words[1:] if len(words) else words
    out = np.zeros((CHECKPOINT_IDS, len(checkpoints)), np.uint32)
    at = np.array(checkpoints, np.int64)
    in_last = n_ids - CHECKPOINT_IDS * (len(at) - 1)
    for step in range(min(CHECKPOINT_IDS, n_ids)):
        if step == in_last:
            at = at[:-1]
        window = words[at >> 5] >> (64 - bits - (at & 31)) & (1 << bits) - 1
        out[step, :len(at)] = symbols[window]
        at += sizes[window]
    return out.T.reshape(-1)[:n_ids]


def encoded_documents(docs: DataFrame, path: str, end_id: int) -> DataFrame:
    """Rows (doc_id, input_order, ids) of ``docs`` (doc_id, text), encoded once and stored.

    The ids are compressed unsigned integers, so that they are cheap to sort by doc_id.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack, order = zstandard.ZstdCompressor(level=1).compress, TaskContext.get().partitionId() << 40
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in text_chunks(texts):
                ids, sizes = encoder(path).encode(texts[a:b])
                ends = np.cumsum(sizes)
                own = [pack(np.append(ids[e - n:e], np.uint32(end_id)).astype("<u4").view("<u2").reshape(-1, 2).T.tobytes())
                       for e, n in zip(ends, sizes, strict=True)]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id")[a:b],
                    "input_order": pa.array(np.arange(order, order + b - a)), "ids": pa.array(own, pa.binary())})
                order += b - a

    return stored(docs.mapInArrow(encode, "doc_id long, input_order long, ids binary"), "encoded-documents")


def _unpacked(column: pa.Array) -> Iterator[np.ndarray]:
    unpack = zstandard.ZstdDecompressor().decompress
    for value in column:
        # Low halves of all ids come first, then the high ones.
        yield np.ascontiguousarray(np.frombuffer(unpack(value.as_py()), "<u2").reshape(2, -1).T).view("<u4").ravel()


def count_ids(encoded: DataFrame) -> np.ndarray:
    """How often each id occurs in the corpus; at most one row per id reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                ids = np.concatenate(list(_unpacked(batch.column("ids")[start:start + 500])))
                found = np.bincount(ids, minlength=len(total))
                found[:len(total)] += total
                total = found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"id": pa.array(ids, pa.int64()), "n": pa.array(total[ids], pa.int64())})

    rows = encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max((r.id for r in rows), default=0) + 1, np.int64)
    for row in rows:
        counts[row.id] = row.n
    return counts


def _block(part: int, first: int, keys: list, texts: list[np.ndarray], codes: np.ndarray,
           lengths: np.ndarray) -> pa.RecordBatch:
    payload, checkpoints = encode_block(np.concatenate(texts), codes, lengths)
    return pa.RecordBatch.from_pydict({
        "part": pa.array([part], pa.int32()), "first_id": pa.array([first], pa.int64()),
        "doc_ids": pa.array([keys], pa.list_(pa.int64())),
        "lengths": pa.array([[len(ids) for ids in texts]], pa.list_(pa.int32())),
        "checkpoints": pa.array([checkpoints], pa.list_(pa.int64())), "payload": pa.array([payload], pa.binary())})


def write_token_files(docs: DataFrame, folder: str, vocabulary: str | None = None,
                      end_id: int = END_OF_DOCUMENT) -> None:
    """Write the ids of ``docs`` (doc_id, text) to ``folder`` in ascending doc_id order.

    ``folder/blocks`` holds the files: each row is a block that decodes without any
    other, with the doc_ids and id counts of its documents, the compressed ids, and the
    bit offset of every 256th id. ``folder/code`` holds the bits of each id's code,
    which is all that a reader needs to rebuild the canonical code.

    A null or empty text is a document of the end id alone. Null doc_ids come first,
    and rows with equal doc_ids are all kept, in the order of the input.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    encoded = encoded_documents(docs, vocabulary_path(vocabulary), end_id)
    lengths = code_lengths(count_ids(encoded))
    codes = canonical_codes(lengths)
    spark = docs.sparkSession
    spark.createDataFrame([(lengths.tolist(),)], "lengths array<int>").coalesce(1).write.parquet(f"{folder}/code")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first = TaskContext.get().partitionId(), 0
        for batch in batches:
            waiting, keys, held = [], [], 0
            for key, ids in zip(batch.column("doc_id").to_pylist(), _unpacked(batch.column("ids")), strict=True):
                waiting.append(ids)
                keys.append(key)
                held += len(ids)
                if held >= BLOCK_IDS or len(waiting) >= BLOCK_DOCUMENTS:
                    yield _block(part, first, keys, waiting, codes, lengths)
                    first += held
                    waiting, keys, held = [], [], 0
            if waiting:
                yield _block(part, first, keys, waiting, codes, lengths)
                first += held

    in_order = ["doc_id", "input_order"]
    (encoded.repartitionByRange(*in_order).sortWithinPartitions(*in_order).mapInArrow(encode, BLOCK_SCHEMA)
     .write.option("compression", "uncompressed").parquet(f"{folder}/blocks"))


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = False) -> DataFrame:
    """Documents of a folder written by ``write_token_files``.

    One row per document: doc_id, start (ids of all documents before it), n_tokens,
    ids_crc32, and with ``with_ids`` the ids. An empty folder gives no rows.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{folder}/blocks")
    lengths = np.array(spark.read.parquet(f"{folder}/code").first().lengths, np.int64)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = decoding_table(lengths)
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.array(row["lengths"], np.int64)
                ids = decode_block(row["payload"], row["checkpoints"], int(sizes.sum()), table).astype("<u4")
                ends = np.cumsum(sizes)
                own = [ids[e - n:e] for e, n in zip(ends, sizes, strict=True)]
                columns = {
                    "part": pa.array(np.full(len(sizes), row["part"]), pa.int32()),
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": pa.array(row["first_id"] + ends - sizes, pa.int64()),
                    "n_tokens": pa.array(sizes, pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(x.tobytes()) for x in own], pa.int64()),
                }
                if with_ids:
                    columns["ids"] = pa.array([x.astype(np.int32) for x in own], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_pydict(columns)

    schema = "part int, doc_id long, start long, n_tokens long, ids_crc32 long" + (", ids array<int>" if with_ids else "")
    ids_in_block = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)
    parts = blocks.groupBy("part").agg(F.sum(ids_in_block).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per written file.
    offsets = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return (blocks.mapInArrow(decode, schema).join(F.broadcast(offsets), "part")
            .withColumn("start", F.col("start") + F.col("before")).drop("part", "before"))


def token_file_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write the whole corpus as token-id files and list its documents as read back."""
    folder = shared_folder(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), folder)
    return read_token_files(spark, folder)
