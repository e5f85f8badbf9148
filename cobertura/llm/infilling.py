"""Texts rearranged for infilling: a model reads the prefix and suffix and then writes the middle."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cobertura.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARKERS = (PREFIX, SUFFIX, MIDDLE)
SEED = 1
#: Of 100 texts, so many are rearranged, and of 100 rearranged ones so many start with the suffix.
REARRANGED_PERCENT = 90
SUFFIX_FIRST_PERCENT = 20

#: A chunk ends where the hash of its last so many bytes is low: every 1024 bytes on average.
WINDOW = 16
_LOW_HASH = np.uint32(1 << 22)
#: Text without such a place is cut after so many bytes.
LONGEST_CHUNK = 16_384
_HASH_BLOCK = 1 << 20
_FACTOR = 0x9E3779B1
_BYTE_VALUES = np.random.default_rng(0).integers(0, 1 << 32, 256, np.uint32)
#: Bytes of chunks that a task remembers before it starts anew.
_CACHED_BYTES = 64 << 20


def _starts_character(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) != 0x80


def chunk_ends(text: bytes) -> list[int]:
    """Where the chunks of a text end. Equal passages get equal chunks wherever they stand.

    The hash of a window is a sum of byte values times powers of one factor, so windows
    of 2, 4, 8 and 16 bytes are each put together from two of half their size.
    """
    data, found = np.frombuffer(text, np.uint8), []
    for a in range(0, len(data), _HASH_BLOCK):
        first = max(0, a - WINDOW + 1)
        rolling = _BYTE_VALUES[data[first:a + _HASH_BLOCK]]
        for step in (1, 2, 4, 8):
            rolling[step:] += rolling[:-step] * np.uint32(pow(_FACTOR, step, 1 << 32))
        low = np.flatnonzero(rolling < _LOW_HASH) + first + 1
        found += low[low > a].tolist()
    ends, last = [], 0
    for end in [*found, len(text)]:
        while end < len(text) and text[end] & 0xC0 == 0x80:
            end += 1
        while end - last > LONGEST_CHUNK:
            cut = last + LONGEST_CHUNK
            while text[cut] & 0xC0 == 0x80:
                cut -= 1
            last = cut if cut > last else last + LONGEST_CHUNK
            ends.append(last)
        if end - last >= WINDOW or end == len(text) > last:
            ends.append(end)
            last = end
    return ends


class ChunkSummaries:
    """What is known of chunks already seen: their characters, and whether a marker is inside.

    The chunk itself is the key, so a summary is never that of other text with an equal
    hash. Memory is bounded: once the chunks held exceed a limit, all are forgotten.
    """

    def __init__(self) -> None:
        self._known: dict[bytes, tuple[int, bool]] = {}
        self._bytes = 0

    def of(self, chunk: bytes) -> tuple[int, bool]:
        known = self._known.get(chunk)
        if known is None:
            if self._bytes > _CACHED_BYTES:
                self._known, self._bytes = {}, 0
            characters = len(chunk) if chunk.isascii() else int(_starts_character(np.frombuffer(chunk, np.uint8)).sum())
            known = self._known[chunk] = characters, any(marker in chunk for marker in MARKERS)
            self._bytes += len(chunk)
        return known


class ChunkedText:
    """A text as a row of chunks, in which characters are found by the chunks' counts."""

    def __init__(self, text: bytes, summaries: ChunkSummaries) -> None:
        self.text, self.ends = text, chunk_ends(text)
        self.counts, self.has_marker, start = [0], False, 0
        for end in self.ends:
            characters, marker = summaries.of(text[start:end])
            # A marker may also lie across the border of two chunks.
            across = text[max(0, start - 2):start + 2] if start else b""
            self.has_marker = self.has_marker or marker or any(m in across for m in MARKERS)
            self.counts.append(self.counts[-1] + characters)
            start = end

    @property
    def characters(self) -> int:
        return self.counts[-1]

    def byte_of(self, character: int) -> int:
        """The byte at which a character starts; the text's length for the one after the last."""
        if character >= self.characters:
            return len(self.text)
        i = int(np.searchsorted(self.counts, character, side="right")) - 1
        start, left = self.ends[i - 1] if i else 0, character - self.counts[i]
        if self.counts[i + 1] - self.counts[i] == self.ends[i] - start:
            return start + left
        chunk = np.frombuffer(self.text, np.uint8, self.ends[i] - start, start)
        return start + int(np.flatnonzero(_starts_character(chunk))[left])


def _choices(seed: int, doc_id: int | None) -> list[int]:
    """Four numbers below 2**32 that depend on the seed and the document's id alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]


def rearranged(text: bytes, choices: list[int], summaries: ChunkSummaries):
    """(characters, form, prefix characters, middle characters, output) of one text."""
    chunked = ChunkedText(text, summaries)
    n = chunked.characters
    if not text or chunked.has_marker or choices[2] % 100 >= REARRANGED_PERCENT:
        return n, "plain", None, None, text
    first, second = sorted((choices[0] % (n + 1), choices[1] % (n + 1)))
    a, b = chunked.byte_of(first), chunked.byte_of(second)
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if choices[3] % 100 < SUFFIX_FIRST_PERCENT:
        return n, "spm", first, second - first, b"".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))
    return n, "psm", first, second - first, b"".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))


def _rearranger(seed: int):
    names = ("n", "form", "prefix_chars", "middle_chars", "output")
    kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary())

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries = ChunkSummaries()
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            rows = [rearranged(text.as_py() or b"", _choices(seed, doc_id), summaries)
                    for doc_id, text in zip(ids, batch.column("text"), strict=True)]
            columns = {name: pa.array([row[i] for row in rows], kind)
                       for i, (name, kind) in enumerate(zip(names, kinds, strict=True))}
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id")} | columns)

    return rearrange


def infilling_texts(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """Each text cut at two places and put together for infilling, or left as it is.

    The places and the form depend on ``seed`` and doc_id alone. Form ``psm`` is
    ``<P>``prefix``<S>``suffix``<M>``middle, ``spm`` is ``<S>``suffix``<P>``prefix``<M>``middle,
    and ``plain`` the text itself. Texts that are empty or hold a marker stay plain, so
    :func:`restored_text` always finds the text again.

    To find characters in UTF-8 text, it is cut into chunks where its content says so.
    Characters are counted once per distinct chunk and task; a passage that many
    documents share is only looked up. Every task works on what it reads, without a shuffle.

    Returns one row per input row: doc_id, n (characters), form, prefix_chars and
    middle_chars (null if plain) and output. A null text is an empty one, a null doc_id
    counts as an id without digits, repeated rows give repeated results, other columns
    are ignored, and an empty table gives no rows.
    """
    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary"
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text"))
    return texts.mapInArrow(_rearranger(seed), schema).withColumn("output", F.col("output").cast("string"))


def restored_text(output: Column, form: Column) -> Column:
    """The text from which an output of :func:`infilling_texts` was made."""

    def part(marker: bytes, following: bytes | None) -> Column:
        after = F.split_part(output, F.lit(marker.decode()), F.lit(2))
        return F.split_part(after, F.lit(following.decode()), F.lit(1)) if following else after

    middle = part(MIDDLE, None)
    return (F.when(form == "psm", F.concat(part(PREFIX, SUFFIX), middle, part(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(part(PREFIX, MIDDLE), middle, part(SUFFIX, PREFIX)))
            .otherwise(output))


def corpus_infilling(spark: SparkSession, root: str) -> DataFrame:
    """Form, cuts and digests of every document's infilling text, and of the text restored from it."""
    texts = infilling_texts(read_table(spark, root, "documents"))
    return texts.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
