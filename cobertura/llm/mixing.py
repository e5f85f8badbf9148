"""Mixing a corpus to target shares of sources, languages and topics by raking."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cobertura.llm.tables import stored
from cobertura.sources.tables import read_table

TOPICS = 16
#: Words in over this share of the documents are too common to name a topic.
COMMON_WORD_SHARE = 0.1
TOPIC_WORD_LETTERS = 5
#: Raking stops when no language or topic is off its target by more than this share, or after so many rounds.
TOLERANCE = 1e-4
ROUNDS = 60
#: Up to so many sources, their weights go to all tasks, so that documents of a very large source stay spread out.
BROADCAST_SOURCES = 100_000
#: Targets are the natural shares to this power: below 1, large categories shrink.
TEMPER = 0.85
#: Rare cells with so much of the weighted tokens at most may exceed probability one.
ALWAYS_TAKEN_SHARE = 0.02
OTHER = "other"
# A task hands on its word counts when it holds more of them than this.
_MAX_COUNTED_WORDS = 500_000
_DIMENSIONS = ("source", "lang", "topic")


def _words(text: str | None) -> list[bytes]:
    return (text or "").lower().encode().split()


def _count_texts_with_word(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of a language hold each longer word, summed within the task."""
    counts: defaultdict[str | None, Counter] = defaultdict(Counter)

    def rows() -> pa.RecordBatch:
        found = [(lang, word, n) for lang, words in counts.items() for key, n in words.items()
                 if len(word := key.decode()) >= TOPIC_WORD_LETTERS and word.isalpha()]
        counts.clear()
        columns = zip(*found, strict=True) if found else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()), strict=True)],
                                          ["lang", "word", "n"])

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
            counts[lang].update(set(_words(text.as_py())))
        if sum(map(len, counts.values())) > _MAX_COUNTED_WORDS:
            yield rows()
    yield rows()


def topic_words(docs: DataFrame, topics: int = TOPICS) -> list[str]:
    """The words that name topics: the most widespread longer words that aren't in every text.

    Languages take turns, so that each has topics of its own.
    """
    texts = docs.select(F.col("lang").cast("string"), F.col("text").cast("string"))
    counts = (texts.mapInArrow(_count_texts_with_word, "lang string, word string, n long")
              .groupBy("lang", "word").agg(F.sum("n").alias("n")))
    sizes = texts.groupBy("lang").agg(F.count("*").alias("texts"))
    named = (counts.join(sizes, counts["lang"].eqNullSafe(sizes["lang"]))
             .filter(F.col("n") <= COMMON_WORD_SHARE * F.col("texts")).select(counts["lang"], "word", "n"))
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    first = named.withColumn("turn", turn).filter(F.col("turn") <= topics)
    best = first.groupBy("word").agg(F.min("turn").alias("turn"), F.max("n").alias("n"))
    return [row.word for row in best.orderBy("turn", F.desc("n"), "word").limit(topics).collect()]


def _topic_and_size(names: list[str]):
    """A function of texts: the topic word that each uses most (the first by name among
    equals, or ``other``), and its number of words."""
    topics = {name.encode(): name for name in names}

    @F.arrow_udf("struct<topic:string,n_tokens:bigint>")
    def describe(texts: pa.Array) -> pa.Array:
        found, sizes = [], []
        for text in texts:
            words = _words(text.as_py())
            used = Counter(filter(topics.__contains__, words))
            found.append(topics[min(used, key=lambda w: (-used[w], w))] if used else OTHER)
            sizes.append(len(words))
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(sizes, pa.int64())], ["topic", "n_tokens"])

    return describe


def rake(tokens: np.ndarray, targets: list[np.ndarray], tolerance: float = 1e-9, rounds: int = 1000) -> np.ndarray:
    """Weights per cell of a table that bring its marginal shares to the targets.

    Iterative proportional fitting: each dimension in turn is scaled to its target until
    all hold. Categories without tokens are left out of their target.
    """
    total, weights = tokens.sum(), np.ones_like(tokens, np.float64)
    if not total:
        return weights
    for _ in range(rounds):
        gap = 0.0
        for axis, target in enumerate(targets):
            others = tuple(i for i in range(tokens.ndim) if i != axis)
            now = (tokens * weights).sum(axis=others) / total
            goal = np.where(now > 0, target, 0)
            factor = np.divide(goal / goal.sum(), now, out=np.ones_like(now), where=now > 0)
            gap = max(gap, np.abs(factor - 1).max())
            weights *= factor.reshape([-1 if i == axis else 1 for i in range(tokens.ndim)])
        if gap < tolerance:
            break
    return weights


def _fit_sources(inner: np.ndarray):
    """One step of raking over any number of sources, for weights ``inner`` by language and topic.

    Every source is scaled to its goal. Returns each task's weighted tokens by language and topic.
    """
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(inner.size)
        for batch in batches:
            for goal, places, tokens in zip(*(batch.column(c) for c in ("goal", "places", "tokens")), strict=True):
                places = places.values.to_numpy()
                weighted = tokens.values.to_numpy() * inner.ravel()[places]
                if weighted.sum() > 0:
                    np.add.at(total, places, weighted * (goal.as_py() / weighted.sum()))
        yield pa.RecordBatch.from_pydict({"place": pa.array(np.arange(inner.size), pa.int64()), "tokens": pa.array(total)})

    return fit


def _rake_sources(by_source: DataFrame, goals: list[np.ndarray]) -> np.ndarray:
    """Weights by language and topic with which all marginals meet their goals, once sources are scaled to theirs.

    Sources stay in tasks. The driver gets one number per language and topic each round.
    """
    inner = np.ones([len(goal) for goal in goals])
    for _ in range(ROUNDS):
        found = by_source.mapInArrow(_fit_sources(inner), "place long, tokens double").groupBy("place").agg(
            F.sum("tokens").alias("tokens")).collect()
        table = np.zeros(inner.size)
        for row in found:
            table[row.place] = row.tokens
        step = rake(table.reshape(inner.shape), goals)
        inner *= step
        if np.abs(step[table.reshape(inner.shape) > 0] - 1).max(initial=0) < TOLERANCE:
            break
    return inner


def _full_weight(cells: DataFrame) -> float:
    """The weight from which on documents are always taken, which few weighted tokens exceed.

    Cells are counted by the logarithm of their weight, so their number doesn't matter.
    """
    mass = F.col("tokens") * F.col("weight")
    steps = cells.filter(mass > 0).groupBy(F.floor(F.log("weight") * 64).alias("step")).agg(
        F.max("weight").alias("weight"), F.sum(mass).alias("mass")).orderBy(F.desc("step")).collect()
    above = np.cumsum([row.mass for row in steps])
    return steps[int(np.searchsorted(above, ALWAYS_TAKEN_SHARE * above[-1], "right"))].weight if steps else 1.0


def mix_documents(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None,
                  temper: float = TEMPER, seed: int = 0) -> DataFrame:
    """Sample ``docs`` (text, source, lang) so that its tokens follow target shares.

    ``targets`` gives shares by dimension (source, lang, topic) and category; categories
    that it doesn't name are treated as one, of which nothing is wanted. A dimension
    without targets gets its natural shares to the power of ``temper``. Every source
    keeps its own share, however many there are: sources are raked in tasks, and only
    totals by language and topic come to the driver. A document's probability is its
    cell's weight over the largest common weight: only cells with up to 2 % of the
    weighted tokens have larger ones, and are always taken.

    Returns every row as a ``document`` struct with source, lang and topic as categories,
    n_tokens, weight, probability and sampled. Null sources and languages are the
    category ``none``, texts without words have no tokens but are sampled like others,
    and repeated rows share their fate. An empty table gives no rows.
    """
    targets = targets or {}
    describe = _topic_and_size(topic_words(docs))
    raw = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("none")).alias(c) for c in ("source", "lang")],
        describe(F.col("text").cast("string")).alias("content")).select("document", "source", "lang", "content.*")
    raw = raw.withColumns({d: F.when(F.col(d).isin(list(targets[d])), F.col(d)).otherwise(OTHER) for d in targets})
    cells = stored(raw.groupBy(*_DIMENSIONS).agg(F.sum("n_tokens").cast("double").alias("tokens")), "mixing-cells")
    if cells.isEmpty():
        return raw.withColumns({"weight": F.lit(1.0), "probability": F.lit(1.0), "sampled": F.lit(True)})

    names, goals = {}, []
    for dimension in ("lang", "topic"):
        sums = {row[dimension]: row.tokens for row in cells.groupBy(dimension).agg(F.sum("tokens").alias("tokens")).collect()}
        names[dimension] = {name: i for i, name in enumerate(sorted(sums))}
        wanted = targets.get(dimension) or {name: n ** temper for name, n in sums.items()}
        goals.append(np.array([wanted.get(name, 0.0) for name in sorted(sums)]))
    pairs = [(lang, topic, i * len(names["topic"]) + j) for lang, i in names["lang"].items() for topic, j in names["topic"].items()]
    places = docs.sparkSession.createDataFrame(pairs, "lang string, topic string, place long")
    sizes = cells.groupBy("source").agg(F.sum("tokens").alias("size"))
    if "source" in targets:
        wanted = docs.sparkSession.createDataFrame([(k, float(v)) for k, v in targets["source"].items()], "source string, goal double")
        sizes = sizes.join(wanted, "source", "left").select("source", F.coalesce("goal", F.lit(0.0)).alias("goal"))
    else:
        sizes = sizes.select("source", F.pow("size", F.lit(temper)).alias("goal"))
    in_order = F.array_sort(F.collect_list(F.struct("place", "tokens")))
    by_source = stored(cells.filter("tokens > 0").join(places, ["lang", "topic"]).groupBy("source").agg(
        in_order["place"].alias("places"), in_order["tokens"].alias("tokens")).join(sizes, "source"), "mixing-sources")

    inner = _rake_sources(by_source, goals).ravel()
    weights = F.broadcast(docs.sparkSession.createDataFrame(
        [(*pair[:2], float(inner[pair[2]])) for pair in pairs], "lang string, topic string, inner double"))
    weighted = cells.join(weights, ["lang", "topic"]).groupBy("source").agg(
        F.sum(F.col("tokens") * F.col("inner")).alias("raw")).join(sizes, "source")
    scale = stored(weighted.select("source", F.when(F.col("raw") > 0, F.col("goal") / F.col("raw")).alias("scale")),
                   "mixing-scales")
    scale_of_cell = F.col("scale") * F.col("inner")
    table = cells.join(weights, ["lang", "topic"]).join(scale, "source").select("tokens", scale_of_cell.alias("weight"))
    most = _full_weight(table)
    average = table.agg(F.sum(F.col("tokens") * F.col("weight")) / F.sum("tokens")).first()[0] or 1.0
    chance = F.pmod(F.xxhash64(F.lit(seed), "document.text", *(["document.doc_id"] if "doc_id" in docs.columns else [])),
                    F.lit(1 << 52)) / float(1 << 52)
    if scale.count() <= BROADCAST_SOURCES:
        scale = F.broadcast(scale)
    # Sources without any word have no scale and get the average weight.
    weight = F.coalesce(scale_of_cell, F.lit(average))
    return (raw.join(weights, ["lang", "topic"]).join(scale, "source")
            .withColumn("weight", weight / average)
            .withColumn("probability", F.least(F.lit(1.0), weight / most))
            .select("document", *_DIMENSIONS, "n_tokens", "weight", "probability", (chance < F.col("probability")).alias("sampled")))


def corpus_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Mixing weights, probabilities and the sample of the whole corpus."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "source", "lang")
    return mix_documents(docs).select("document.doc_id", *_DIMENSIONS, "n_tokens", "weight", "probability", "sampled")
