"""Near-duplicate documents by SimHash fingerprints and a binary-trie self-join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobertura.llm.components import connected_components
from cobertura.llm.tables import stored
from cobertura.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_DIFFERING_BITS = 2
HASH_SEED = 42
#: A trie with more fingerprints than this is split before it goes to a task.
TRIE_FINGERPRINTS = 20_000
_ROWS_PER_TASK = 50_000
_ALL_BITS = (1 << 64) - 1


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text: a bit is set if over half the shingle hashes set it."""
    import xxhash

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.append(0, ends[:-1])
    last = min(shingle_words, len(words)) - 1
    hashes = np.array([digest(line[s:e], HASH_SEED) for s, e in
                       zip(starts.tolist(), (ends[last:] - 1).tolist(), strict=False)], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[i:i + 65536].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Rows (doc_id, fingerprint) of ``docs`` (doc_id, text); the fingerprint as a signed long."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column("doc_id"), "fingerprint": pa.array(found.view(np.int64), pa.int64())})

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(of, "doc_id long, fingerprint long")


def _reordered(keys: np.ndarray, mask: int) -> np.ndarray:
    """The keys with the bits of ``mask`` moved to the top."""
    bits = sorted(range(64), key=lambda bit: (mask >> bit & 1, bit))
    out = np.zeros(len(keys), np.uint64)
    for to, bit in enumerate(bits):
        out |= (keys >> np.uint64(bit) & np.uint64(1)) << np.uint64(to)
    return out


def trie_pairs(keys: np.ndarray, shared_bits: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sorted distinct 64-bit keys that share their top bits and differ in few others.

    The sorted keys are a binary trie whose nodes are ranges. Pairs of nodes go down it
    together, all pairs of a level at once; a step to different children costs one of
    ``max_bits`` differing bits, and pairs that can't afford it are dropped.
    """
    top = keys >> np.uint64(64 - shared_bits) if shared_bits else np.zeros(len(keys), np.uint64)
    lo = np.flatnonzero(np.append(True, top[1:] != top[:-1])[:len(keys)])
    hi = np.append(lo[1:], len(keys))
    a0, a1, b0, b1, cost = lo, hi, lo, hi, np.zeros(len(lo), np.int64)
    left, right = [], []
    for bit in range(63 - shared_bits, -1, -1):
        same, alone = a0 == b0, (a1 - a0 == 1) & (b1 - b0 == 1)
        leaf = alone & ~same  # one key on either side: compare their remaining bits at once
        rest = (keys[a0[leaf]] ^ keys[b0[leaf]]) & np.uint64((2 << bit) - 1)
        near = cost[leaf] + np.bitwise_count(rest) <= max_bits
        left.append(a0[leaf][near])
        right.append(b0[leaf][near])
        a0, a1, b0, b1, cost, same = (x[~alone] for x in (a0, a1, b0, b1, cost, same))
        if not len(a0):
            break
        ones = np.append(0, np.cumsum(keys >> np.uint64(bit) & np.uint64(1)).astype(np.int64))
        am, bm = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        steps = [(a0, am, b0, bm, cost, None), (am, a1, bm, b1, cost, None),
                 (a0, am, bm, b1, cost + 1, None), (am, a1, b0, bm, cost + 1, ~same)]
        kept = []
        for p0, p1, q0, q1, c, allowed in steps:
            ok = (p1 > p0) & (q1 > q0) & (c <= max_bits)
            kept.append([x[ok if allowed is None else ok & allowed] for x in (p0, p1, q0, q1, c)])
        a0, a1, b0, b1, cost = (np.concatenate(x) for x in zip(*kept, strict=True))
    else:
        leaf = a0 != b0
        left.append(a0[leaf])
        right.append(b0[leaf])
    return np.concatenate([*left, lo[:0]]), np.concatenate([*right, lo[:0]])


def _roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest index reachable from each of ``n`` nodes over the given pairs."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        for end in (root[left], root[right], left, right):
            np.minimum.at(new, end, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _links(max_bits: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [pa.Table.from_batches([b]) for b in batches]
        if not tables:
            return
        table = pa.concat_tables(tables)
        masks = table["mask"].to_numpy()
        keys = table["fingerprint"].to_numpy().view(np.uint64)
        for mask in np.unique(masks):
            own, bits = np.unique(keys[masks == mask]), int(mask) & _ALL_BITS
            moved = _reordered(own, bits)
            order = np.argsort(moved)
            left, right = trie_pairs(moved[order], bits.bit_count(), max_bits)
            root = _roots(len(own), left, right)
            linked = np.flatnonzero(root != np.arange(len(own)))
            own = own[order].view(np.int64)
            yield pa.RecordBatch.from_pydict({"a": pa.array(own[linked]), "b": pa.array(own[root[linked]])})

    return links


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _finer_masks(mask: int, parts: int) -> list[int]:
    """``mask`` with one of ``parts`` equal shares of its unset bits added, for each share."""
    free = [bit for bit in range(64) if not mask >> bit & 1]
    cuts = [len(free) * i // parts for i in range(parts + 1)]
    return [mask | sum(1 << bit for bit in free[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_DIFFERING_BITS,
                      trie_size: int = TRIE_FINGERPRINTS) -> DataFrame:
    """Links (a, b) that connect distinct ``fingerprint`` values up to ``max_bits`` apart.

    Two fingerprints with at most k differing bits agree on at least one of any k + 1
    shares of their bits. So each fingerprint joins k + 1 tries, each of fingerprints
    that agree on one share. A trie too large for a task is split again by the same
    argument on its other bits, until it fits. A task joins its tries with themselves
    and returns, for each set of fingerprints it finds connected, links to one of them.
    """
    waiting, ready, masks = distinct.select("fingerprint", F.lit(0).cast("long").alias("mask")), None, [0]
    while True:
        finer = {mask: _finer_masks(mask, max_bits + 1) for mask in masks}
        shares = F.create_map(*[x for mask, new in finer.items() for x in (
            F.lit(_signed(mask)).cast("long"), F.array(*[F.lit(_signed(m)).cast("long") for m in new]))])
        waiting = (waiting.select("fingerprint", F.explode(shares[F.col("mask")]).alias("mask"))
                   .withColumn("prefix", F.col("fingerprint").bitwiseAND(F.col("mask"))))
        # With under 5 bits left a trie has 16 fingerprints at most.
        large = stored(waiting.groupBy("mask", "prefix").count()
                       .filter((F.col("count") > trie_size) & (F.bit_count("mask") < 60))
                       .select("mask", "prefix"), "large-tries")
        split = not large.isEmpty()
        small = waiting.join(large, ["mask", "prefix"], "left_anti").select(*waiting.columns) if split else waiting
        ready = small if ready is None else ready.union(small)
        if not split:
            break
        waiting = stored(waiting.join(large, ["mask", "prefix"], "left_semi").select("fingerprint", "mask"), "split-tries")
        masks = [m for new in finer.values() for m in new if m.bit_count() < 60]
    tasks = max(1, -(-distinct.count() * (max_bits + 1) // _ROWS_PER_TASK), distinct.sparkSession.sparkContext.defaultParallelism)
    return ready.repartition(tasks, "mask", "prefix").mapInArrow(_links(max_bits), "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          max_bits: int = MAX_DIFFERING_BITS) -> DataFrame:
    """The fingerprint and group of every row of ``docs`` (doc_id, text).

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits, and
    a group is what links connect. Returns doc_id, fingerprint (16 hex digits) and
    component_id, the smallest doc_id of the group. Texts without words (null, empty)
    have fingerprint zero and are linked like others. Repeated rows are one node and
    each keep their row; a null doc_id is never a component_id unless its group has no
    other. Other columns are ignored, and an empty table gives no rows.
    """
    found = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(distinct, max_bits))
    nodes = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    groups = nodes.groupBy("root").agg(F.min("first").alias("component_id"))
    members = nodes.join(groups, "root").select("fingerprint", "component_id")
    return found.join(members, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def corpus_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole corpus."""
    return near_duplicate_groups(read_table(spark, root, "documents"))
