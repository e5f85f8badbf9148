"""Quality rules: repetition within a document and lines that many documents of a host share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cobertura.llm.components import groups_by_key
from cobertura.llm.tables import stored
from cobertura.sources.tables import read_table

WHITE_SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
#: A line is common if it is in over this share of a host's different texts, and in over this many.
COMMON_LINE_SHARE = 0.05
COMMON_LINE_DOCUMENTS = 20
#: A document is depleted if common lines leave less than this share of its words.
MIN_LEFT_SHARE = 0.2
# Odd multipliers that tell the places in a window apart.
_PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                    0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64)

#: Near copies are found by so many keys of a text, made from runs of so many words.
COPY_KEYS = 4
COPY_RUN_WORDS = 3
_HASHINGS = np.random.default_rng(17).integers(0, 1 << 63, COPY_KEYS * 32, np.uint64) * np.uint64(2) + np.uint64(1)


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a run of five words that the text holds twice or more."""
    n_windows = len(words) - WINDOW_WORDS + 1
    if n_windows < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n_windows, np.uint64)
    for place, factor in enumerate(_PLACES):
        windows += (hashes[place:place + n_windows] ^ hashes[place:place + n_windows] >> np.uint64(31)) * factor
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    twice = np.zeros(n_windows, bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(twice)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW_WORDS, -1)
    return int((np.cumsum(edges) > 0).sum())


def _line_key(words: list[bytes]) -> int:
    """A key of a line's lower-cased words."""
    import xxhash

    return xxhash.xxh64_intdigest(b" ".join(words)) - (1 << 63)


def copy_keys(words: list[bytes]) -> list[int]:
    """Keys of a text, of which near copies are likely to share one.

    Each key stands for 32 minima of differently hashed runs of three words. Two texts with
    a share s of their runs in common have a given key in common with probability s ** 32:
    often if few words differ, and practically never if they share half of their text.
    """
    import xxhash

    if not words:
        return []
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    n_runs = max(1, len(words) - COPY_RUN_WORDS + 1)
    runs = np.zeros(n_runs, np.uint64)
    for place, factor in enumerate(_PLACES[:min(COPY_RUN_WORDS, len(words))]):
        runs += (hashes[place:place + n_runs] ^ hashes[place:place + n_runs] >> np.uint64(31)) * factor
    runs ^= runs >> np.uint64(29)
    least = np.full(_HASHINGS.size, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, n_runs, 512):
        np.minimum(least, (runs[i:i + 512, None] * _HASHINGS).min(axis=0), out=least)
    return [xxhash.xxh64_intdigest(part.tobytes(), place) - (1 << 63) for place, part in enumerate(least.reshape(COPY_KEYS, -1))]


def _measures(text: str | None) -> dict:
    """The figures of one text, keys of its content and near copies, and the words of each of its lines."""
    data = (text or "").encode("utf-8", "replace")
    words, lowered = data.split(), data.lower().split()
    full = [line for line in data.split(b"\n") if line.strip(WHITE_SPACE)]
    lines: dict[int, int] = {}
    for line in full:
        own = line.lower().split()
        key = _line_key(own)
        lines[key] = lines.get(key, 0) + len(own)
    return {
        "content": _line_key(lowered),
        "copy_keys": copy_keys(lowered),
        "n_words": len(words),
        "word_chars": len(text or "") - (len(data) - len(data.translate(None, WHITE_SPACE))),
        "n_symbols": len(data) - len(data.translate(None, SYMBOLS)),
        "n_dup_lines": len(full) - len(set(full)),
        "n_repeat_words": repeated_words(words),
        "lines": [{"line": k, "words": n} for k, n in lines.items()],
    }


_FIGURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _measured(texts: Column) -> Column:
    """The measures of each text as a struct."""
    numbers = ("content", *_FIGURES)
    line_type = pa.list_(pa.struct([("line", pa.int64()), ("words", pa.int64())]))

    @F.arrow_udf(f"struct<{', '.join(f'{k}: bigint' for k in numbers)}, copy_keys: array<bigint>, lines: array<struct<line: bigint, words: bigint>>>")
    def measure(texts: pa.Array) -> pa.Array:
        found = [_measures(text.as_py()) for text in texts]
        return pa.StructArray.from_arrays(
            [*(pa.array([x[k] for x in found], pa.int64()) for k in numbers),
             pa.array([x["copy_keys"] for x in found], pa.list_(pa.int64())), pa.array([x["lines"] for x in found], line_type)],
            [*numbers, "copy_keys", "lines"])

    return measure(texts)


def _without_lines(texts: Column, lines: Column) -> Column:
    """Each text without the lines whose keys are listed; null for a null text."""

    @F.arrow_udf("string")
    def remove(texts: pa.Array, lines: pa.Array) -> pa.Array:
        found = []
        for text, keys in zip(texts, lines, strict=True):
            if text.is_valid:
                gone = set(keys.as_py() or ())
                found.append("\n".join(line for line in text.as_py().split("\n")
                                       if _line_key(line.encode("utf-8", "replace").lower().split()) not in gone))
            else:
                found.append(None)
        return pa.array(found, pa.string())

    return remove(texts, lines)


def judge_documents(docs: DataFrame, host: str = "source", common_share: float = COMMON_LINE_SHARE,
                    common_documents: int = COMMON_LINE_DOCUMENTS, min_left: float = MIN_LEFT_SHARE) -> DataFrame:
    """Every row of ``docs`` as a ``document`` struct, with its figures, verdict and clean text.

    See ``apply_quality_rules`` for the rules and columns.
    """
    measured = stored(docs.select(
        F.monotonically_increasing_id().alias("row"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"),
        F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
        _measured(F.col("text").cast("string")).alias("measures")).select("row", "document", "host", "measures.*"), "text-measures")
    lines = measured.select("row", "host", "content", F.inline("lines"))
    copies = groups_by_key(measured.select(F.col("content").alias("node"), F.explode("copy_keys").alias("key")))

    def groups(rows: DataFrame) -> DataFrame:
        """``rows`` with a group of near copies in place of their content, each once."""
        return (rows.distinct().join(copies, F.col("content") == F.col("node"), "left")
                .withColumn("group", F.coalesce("root", "content")).drop("content", "node", "root").distinct())

    hosts = groups(measured.select("host", "content")).groupBy("host").agg(F.count("*").alias("texts"))
    common = (groups(lines.select("host", "line", "content")).groupBy("host", "line").agg(F.count("*").alias("found"))
              .filter(F.col("found") > common_documents)
              .join(hosts, "host").filter(F.col("found") > common_share * F.col("texts")).select("host", "line"))
    # Stored, so that its size is known and texts needn't be moved to join a short table.
    removed = stored(lines.join(common, ["host", "line"]).groupBy("row").agg(
        F.sum("words").alias("n_common_words"), F.collect_list("line").alias("common")), "common-lines")
    left = F.col("n_words") - F.col("n_common_words")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    text = F.col("document.text").cast("string")
    return (measured.select("row", "document", *_FIGURES).join(removed, "row", "left")
            .withColumn("n_common_words", F.coalesce("n_common_words", F.lit(0)))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (left >= MIN_WORDS) & (left >= min_left * F.col("n_words")))
            .withColumn("cleaned", _without_lines(F.when(F.col("kept") & F.col("common").isNotNull(), text), F.col("common")))
            .select("document", *_FIGURES, "n_common_words", "base_failed", "kept",
                    F.when(F.col("kept"), F.coalesce("cleaned", text)).alias("text")))


def apply_quality_rules(docs: DataFrame, host: str = "source", common_share: float = COMMON_LINE_SHARE,
                        common_documents: int = COMMON_LINE_DOCUMENTS,
                        min_left: float = MIN_LEFT_SHARE) -> DataFrame:
    """Judge every row of ``docs`` (doc_id, text and the column that ``host`` names).

    A document fails at once with under 10 words, or with over 20 % of them in runs of
    five words that it repeats. Then lines are compared across documents: lower-cased,
    with single spaces, each is counted once per host and group of near copies, so
    that copies of a document, changed or not, don't turn its own lines into boilerplate.
    Lines in over ``common_share`` of the host's groups, and in over ``common_documents``
    of them, are removed; a document left with under 10 words, or under ``min_left`` of them, is
    rejected.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, n_common_words (in removed lines), kept, and text: what is left of a kept
    document, null for others. A null text has no words and fails; rows without a host
    form a host; repeated rows are each judged. Other columns are ignored, and an empty
    table gives no rows.
    """
    used = docs.select("doc_id", "text", *({host} - {"doc_id", "text"}))
    return judge_documents(used, host, common_share, common_documents, min_left).select(
        F.col("document.doc_id").cast("long").alias("doc_id"), *_FIGURES, "n_common_words", "base_failed", "kept", "text")


def remove_poor_text(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the quality rules, their text without common lines."""
    return judge_documents(docs).filter("kept").select(
        *[F.col("text") if c == "text" else F.col(f"document.`{c}`") for c in docs.columns])


def corpus_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality verdicts on the whole corpus and its clean texts, sources taken as hosts."""
    return apply_quality_rules(read_table(spark, root, "documents"))
