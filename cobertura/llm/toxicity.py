"""Toxicity of texts from a linear softmax over averaged sub-word vectors, learned from labelled documents."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cobertura.sources.tables import read_table

#: At most so many labelled documents of each kind are learned from.
TOXIC_EXAMPLES = 1_500
CLEAN_EXAMPLES = 4_500

BUCKETS = 1 << 18
DIMENSIONS = 4
GRAM_LENGTHS = (3, 4, 5)
#: Training takes so many steps, over all examples again and again.
STEPS = 480
BATCH_DOCUMENTS = 64
TOXIC_SHARE = 0.4
LEARNING_RATE = 2.0
BIAS_RATE = 2.0
#: Every average counts so many neutral sub-words more, which holds back judgement on a few words.
NEUTRAL_SUBWORDS = 60
_CACHED_WORDS = 500_000
_SCORED_TOGETHER = 256
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_EDGES = ".,;:!?()[]{}\"'`#$%&*|<>-_"


def distinct_words(text: str | None) -> list[str]:
    """The different lower-case words of a text, without punctuation at their edges, sorted."""
    return sorted({word for raw in set((text or "").lower().split()) if (word := raw.strip(_EDGES))})


def subword_places(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Table places of every word's sub-words, one word after another, and their number per word.

    Sub-words are the whole word and its character n-grams, with ``<`` and ``>`` as its
    borders. All words are hashed at once, as one row of characters.
    """
    characters = np.frombuffer("".join(f"<{word}>" for word in words).encode("utf-32-le", "surrogatepass"), "<u4")
    lengths = np.array([len(word) + 2 for word in words], np.int64)
    word_of = np.repeat(np.arange(len(words)), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(word_of))
    places = [np.array([zlib.crc32(word.encode("utf-8", "surrogatepass")) % BUCKETS for word in words], np.int64)]
    owners = [np.arange(len(words))]
    rolling = characters.astype(np.uint64)
    for n in range(2, max(GRAM_LENGTHS) + 1):
        rolling = rolling[:-1] * _FACTOR + characters[n - 1:]
        if n in GRAM_LENGTHS:
            inside = np.flatnonzero(left[:len(rolling)] >= n)
            places.append((rolling[inside] * _FACTOR >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64))
            owners.append(word_of[inside])
    owner = np.concatenate(owners)
    return np.concatenate(places)[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))


class _Vocabulary:
    """Distinct words with their sub-word places, one after another in one array."""

    def __init__(self, documents: list[list[str]]) -> None:
        index: dict[str, int] = {}
        self.documents = [np.array([index.setdefault(w, len(index)) for w in words], np.int64) for words in documents]
        self.places, self.sizes = subword_places(list(index))
        self.starts = np.cumsum(self.sizes) - self.sizes

    def subwords(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the sub-words of ``words``, and where those of each word start."""
        sizes = self.sizes[words]
        starts = np.cumsum(sizes) - sizes
        return self.places[np.repeat(self.starts[words] - starts, sizes) + np.arange(sizes.sum())], starts


def train_weights(documents: list[list[str]], toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Weight of each sub-word place and a bias, for the log odds that a text is toxic.

    ``documents`` holds each text's distinct words. A text is the average of its
    sub-words' vectors, and a softmax over two classes reads it. Vectors and softmax
    learn together by gradient descent, with steps that shrink for sub-words often
    updated. Toxic texts get ``TOXIC_SHARE`` of all weight, however rare they are. Since everything after the vectors is
    linear, the result is one weight per place: its vector times the difference of the
    classes. Without examples of both classes all weights are zero.
    """
    filled = np.array([bool(words) for words in documents], bool)
    documents = [words for words in documents if words]
    label = np.asarray(toxic, np.int64)[filled]
    share = label.mean() if len(label) else 0.0
    if not 0 < share < 1:
        return np.zeros(BUCKETS, np.float32), float(np.log((share + 1e-3) / (1 - share + 1e-3)))
    words, rng = _Vocabulary(documents), np.random.default_rng(0)
    vectors = ((rng.random((BUCKETS, DIMENSIONS)) - 0.5) * 0.02).astype(np.float32)
    softmax = np.tile([-1.0, 1.0], (DIMENSIONS, 1)) / np.sqrt(DIMENSIONS)
    bias, seen = np.zeros(2), np.full(BUCKETS, 1e-10)
    weight = np.where(label == 1, TOXIC_SHARE / share, (1 - TOXIC_SHARE) / (1 - share))
    for _ in range(-(-STEPS // -(-len(label) // BATCH_DOCUMENTS))):
        order = rng.permutation(len(label))
        for chosen in np.split(order, range(BATCH_DOCUMENTS, len(order), BATCH_DOCUMENTS)):
            sizes = np.array([len(words.documents[i]) for i in chosen])
            used, place = np.unique(np.concatenate([words.documents[i] for i in chosen]), return_inverse=True)
            subwords, starts = words.subwords(used)
            firsts = np.cumsum(sizes) - sizes
            counts = np.add.reduceat(words.sizes[used][place], firsts) + NEUTRAL_SUBWORDS
            sums = np.add.reduceat(vectors[subwords], starts)
            average = np.add.reduceat(sums[place], firsts) / counts[:, None]

            odds = average @ softmax + bias
            chance = np.exp(odds - odds.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            chance[np.arange(len(chosen)), label[chosen]] -= 1
            slope = chance * weight[chosen][:, None]

            by_word = np.repeat(slope @ softmax.T / counts[:, None], sizes, axis=0)
            by_word = np.stack([np.bincount(place, column, len(used)) for column in by_word.T], axis=1)
            spread = np.repeat(by_word, words.sizes[used], axis=0)
            gradient = np.stack([np.bincount(subwords, column, BUCKETS) for column in spread.T], axis=1)
            seen += (gradient ** 2).mean(axis=1)
            softmax -= 0.01 * average.T @ slope / len(chosen)
            bias -= BIAS_RATE * slope.mean(axis=0)
            vectors -= (LEARNING_RATE * gradient / np.sqrt(seen)[:, None]).astype(np.float32)
    return (vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), float(bias[1] - bias[0])


@dataclass
class ToxicityModel:
    """Sub-word weights and a bias; about one megabyte, whatever it was learned from."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str | None], known: dict[str, tuple[float, int]]) -> np.ndarray:
        """Chance of each text that it is toxic. ``known`` keeps the sums of words already seen."""
        documents = [distinct_words(text) for text in texts]
        new = list({word for words in documents for word in words if word not in known})
        if new:
            places, sizes = subword_places(new)
            sums = np.add.reduceat(self.weights[places].astype(np.float64), np.cumsum(sizes) - sizes)
            known.update(zip(new, zip(sums.tolist(), sizes.tolist()), strict=True))
        average = np.zeros(len(texts))
        for i, words in enumerate(documents):
            found = [known[word] for word in words]
            average[i] = sum(f[0] for f in found) / (sum(f[1] for f in found) + NEUTRAL_SUBWORDS)
        return 1 / (1 + np.exp(-np.clip(average + self.bias, -700, 700)))


def _examples_to_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "toxic": batch.column("toxic"),
            "words": pa.array([distinct_words(t.as_py()) for t in batch.column("text")], pa.list_(pa.string()))})


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    examples = sorted(((row["doc_id"], row["toxic"], row["words"]) for batch in batches for row in batch.to_pylist()),
                      key=lambda e: (e[0], e[2]))
    weights, bias = train_weights([e[2] for e in examples], np.array([e[1] for e in examples], np.int64))
    yield pa.RecordBatch.from_pydict({"weights": pa.array([weights.astype("<f4").tobytes()], pa.binary()),
                                      "bias": pa.array([bias], pa.float64())})


def learn_toxicity(docs: DataFrame, labels: DataFrame, toxic_examples: int = TOXIC_EXAMPLES,
                   clean_examples: int = CLEAN_EXAMPLES) -> ToxicityModel:
    """Learn from the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic 0 or 1) marks.

    Only a bounded sample is learned from: of each kind the ``toxic_examples`` or
    ``clean_examples`` documents whose ids have the lowest hashes. Ids are chosen before
    texts are read. One task gets the sample's distinct words and trains; the same sample
    always gives the same model.

    Rows without an id or label are ignored, and an id that any row calls toxic is toxic.
    A null text has no words.
    """
    marked = (labels.filter("doc_id is not null and toxic in (0, 1)")
              .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").cast("int").alias("toxic")))
    in_order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = (marked.filter("toxic = 1").orderBy(*in_order).limit(toxic_examples)
              .union(marked.filter("toxic = 0").orderBy(*in_order).limit(clean_examples)))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    words = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", "text").mapInArrow(
        _examples_to_words, "doc_id long, toxic int, words array<string>")
    model = words.repartition(1).mapInArrow(_train, "weights binary, bias double").first()
    return ToxicityModel(np.frombuffer(model["weights"], "<f4"), model["bias"])


def _scorer(model: ToxicityModel):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[float, int]] = {}
        for batch in batches:
            for a in range(0, batch.num_rows, _SCORED_TOGETHER):
                part = batch.slice(a, _SCORED_TOGETHER)
                if len(known) > _CACHED_WORDS:
                    known.clear()
                scores = model.scores(part.column("text").to_pylist(), known)
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "score": pa.array(scores)})

    return score


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The chance that each text of ``docs`` (doc_id, text) is toxic: doc_id and score.

    Reads the whole text, and nothing else of the row. A word that was never seen, such as
    a misspelling, is judged by the character n-grams that it shares with known ones.
    There is one result per row, also for repeated rows and null ids; null and empty texts
    get the score of no words at all.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _scorer(model), "doc_id long, score double")


def is_held_out(doc_id: Column) -> Column:
    """A fifth of all documents, chosen by a checksum of their ids, from which nothing is learned."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def corpus_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents that are not held out."""
    docs = read_table(spark, root, "documents")
    model = learn_toxicity(docs, read_table(spark, root, "labels").filter(~is_held_out(F.col("doc_id"))))
    return toxicity_scores(docs, model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
