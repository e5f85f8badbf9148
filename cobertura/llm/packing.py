"""Packing documents into fixed-length training sequences with little padding."""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobertura.llm.subwords import encoder, size_chunks, vocabulary_path
from cobertura.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_OF_TEXT = 2
# Pieces wait for better partners while less than this many sequences of tokens are pending.
_PENDING_SEQUENCES = 64
_CHUNK_BYTES = 1_000_000


def closest_fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The multiset of ``counts`` (length to how many) whose sum is closest below ``capacity``.

    Subset sums are the set bits of one integer; each length is offered in groups of
    1, 2, 4, ... copies. The chosen number of copies per length is found by walking
    the groups backwards from the best sum.
    """
    reachable, within, steps = 1, (1 << capacity + 1) - 1, []
    for length in sorted((n for n in counts if n <= capacity), reverse=True):
        left, group = min(counts[length], capacity // length), 1
        while left:
            take = min(group, left)
            steps.append((length, take, reachable))
            reachable |= reachable << take * length & within
            left, group = left - take, group * 2
        if reachable >> capacity:
            break
    total, chosen = reachable.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + take
            total -= length * take
    return chosen


class PiecePool:
    """Pieces of documents that wait for a sequence, by length."""

    def __init__(self) -> None:
        self.pieces: dict[int, list] = {}
        self.counts: dict[int, int] = {}
        self.total = 0
        self._longest: list[int] = []

    def add(self, length: int, piece) -> None:
        if not self.counts.get(length):
            heapq.heappush(self._longest, -length)
        self.pieces.setdefault(length, []).append(piece)
        self.counts[length] = self.counts.get(length, 0) + 1
        self.total += length

    def take(self, length: int):
        self.total -= length
        self.counts[length] -= 1
        if not self.counts[length]:
            del self.counts[length]
        return self.pieces[length].pop()

    def longest(self) -> int:
        while -self._longest[0] not in self.counts:
            heapq.heappop(self._longest)
        return -self._longest[0]

    def next_sequence(self, capacity: int) -> list:
        """Take the longest piece and the best fill beside it; cut one piece to close a gap."""
        if self.total <= capacity:
            return [self.take(n) for n in sorted(self.counts, reverse=True) for _ in range(self.counts[n])]
        room, taken = capacity, []
        if self.longest() <= room:
            room -= self.longest()
            taken.append(self.take(self.longest()))
        for length, copies in closest_fill(self.counts, room).items():
            taken += [self.take(length) for _ in range(copies)]
            room -= length * copies
        if room:
            length = min(self.counts)
            row, start, ids = self.take(length)
            taken.append((row, start, ids[:room]))
            self.add(length - room, (row, start + room, ids[room:]))
        return taken


def _sequences(pool: PiecePool, capacity: int, keep: int) -> Iterator[list]:
    """Full sequences while over ``keep`` tokens wait; at the end powers of two, unpadded."""
    while pool.total > keep:
        yield pool.next_sequence(min(capacity, 1 << pool.total.bit_length() - 1))


def _packer(path: str, capacity: int, end_id: int, with_ids: bool):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        pool, doc_ids, totals, n_sequences = PiecePool(), {}, {}, 0
        n_docs = 0

        def rows(sequences) -> pa.RecordBatch:
            nonlocal n_sequences
            found = {k: [] for k in ("row", "start", "length", "crc", "sequence", "offset", "ids")}
            for sequence in sequences:
                offset = 0
                for row, start, ids in sequence:
                    found["row"].append(row)
                    found["start"].append(start)
                    found["length"].append(len(ids))
                    found["crc"].append(zlib.crc32(ids.astype("<u4").tobytes()))
                    found["sequence"].append(first + n_sequences)
                    found["offset"].append(offset)
                    if with_ids:
                        found["ids"].append(ids.astype(np.int32))
                    offset += len(ids)
                n_sequences += 1
            columns = {
                "doc_id": pa.array([doc_ids[r] for r in found["row"]], pa.int64()),
                "start": pa.array(found["start"], pa.int64()),
                "length": pa.array(found["length"], pa.int64()),
                "ids_crc32": pa.array(found["crc"], pa.int64()),
                "doc_tokens": pa.array([totals[r] for r in found["row"]], pa.int64()),
                "sequence_id": pa.array(found["sequence"], pa.int64()),
                "offset": pa.array(found["offset"], pa.int64()),
            }
            if with_ids:
                columns["ids"] = pa.array(found["ids"], pa.list_(pa.int32()))
            return pa.RecordBatch.from_pydict(columns)

        for batch in batches:
            texts, keys = batch.column("text"), batch.column("doc_id").to_pylist()
            for a, b in size_chunks(pc.binary_length(texts).to_pylist(), _CHUNK_BYTES):
                ids, lengths = encoder(path).encode(texts[a:b].to_pylist())
                ends, full = np.cumsum(lengths), []
                for i in range(b - a):
                    row = n_docs = n_docs + 1
                    own = np.append(ids[ends[i] - lengths[i]:ends[i]], np.uint32(end_id))
                    doc_ids[row], totals[row] = keys[a + i], len(own)
                    cut = len(own) - len(own) % capacity
                    full += [[(row, s, own[s:s + capacity])] for s in range(0, cut, capacity)]
                    if cut < len(own):
                        pool.add(len(own) - cut, (row, cut, own[cut:].copy()))
                yield rows(full)
                yield rows(_sequences(pool, capacity, _PENDING_SEQUENCES * capacity))
                waiting = {piece[0] for n in pool.counts for piece in pool.pieces[n]}
                doc_ids = {r: doc_ids[r] for r in waiting}
                totals = {r: totals[r] for r in waiting}
        yield rows(_sequences(pool, capacity, 0))
        batch = texts = None  # a Python process that waits for its next task needn't hold the last batch
        pa.default_memory_pool().release_unused()

    return pack


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = SEQUENCE_TOKENS,
                   end_id: int = END_OF_TEXT, with_ids: bool = False) -> DataFrame:
    """Place every token of ``docs`` (doc_id, text) in a sequence of at most ``capacity``.

    Each document is encoded and closed with ``end_id``. Whole windows of a long
    document become sequences of their own; the rest of it waits in a pool. For each
    sequence the longest waiting piece is taken, and a bitset subset-sum search finds
    the waiting lengths that fill what is left most closely. A gap that no set of
    pieces can close is closed by cutting one piece. The last tokens of a task form
    sequences whose lengths are powers of two, so that nothing needs padding.

    Every task packs what it reads, so there is no shuffle, and memory holds one batch
    and the waiting pieces. Returns one row per piece: doc_id, start (tokens of the
    document before it), length, ids_crc32, doc_tokens, sequence_id, offset in the
    sequence, and with ``with_ids`` the ids themselves.

    A null or empty text is a document of the end id alone. Rows that repeat are packed
    each on its own; a null doc_id stays null. Other columns are ignored, and an empty
    table gives no rows.
    """
    schema = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
              "sequence_id long, offset long") + (", ids array<int>" if with_ids else "")
    pack = _packer(vocabulary_path(vocabulary), capacity, end_id, with_ids)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, schema)


def sequences(pieces: DataFrame) -> DataFrame:
    """Training rows (sequence_id, input_ids) from pieces that carry their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(F.flatten(parts["ids"]).alias("input_ids"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document of the corpus packed into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, root, "documents"))
