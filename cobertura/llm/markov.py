"""A hidden Markov language model, trained over partitions and exact on whole texts."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cobertura.llm.subwords import size_chunks
from cobertura.llm.tables import stored
from cobertura.sources.tables import read_table

STATES = 8
#: Words share a class by their last letters; the end of a text is a class of its own.
WORD_CLASSES = 4096
ENDING_LETTERS = 3
END = WORD_CLASSES
ROUNDS = 3
#: Share of a count that each seen word gives up to words never seen.
DISCOUNT = 0.5
_TRAINING_RUN = 64
_SCORING_RUN = 2048
_BLOCK_BYTES = 4_000_000
_BLOCKS_PER_FILE = 8
#: An answer holds a word's index in its block above so many bits, and its count below.
_COUNT_BITS = 40


@dataclass
class Model:
    """Start, transition and class probabilities of the latent states."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray

    @classmethod
    def initial(cls, class_counts: np.ndarray, states: int) -> Model:
        """States that rarely change, each with its own slight preference for classes."""
        lean = np.random.default_rng(7).uniform(0.5, 1.5, (states, len(class_counts)))
        moves = np.full((states, states), 0.1 / max(1, states - 1)) + np.eye(states) * (0.9 - 0.1 / max(1, states - 1))
        return cls.from_counts(np.ones(states), moves * 1e6, lean * class_counts)

    @classmethod
    def from_counts(cls, start: np.ndarray, moves: np.ndarray, emits: np.ndarray) -> Model:
        """Probabilities from expected counts, smoothed so that nothing is impossible."""
        common = emits.sum(axis=0) + 0.1
        emits = emits + common / common.sum()
        start, moves = start + 0.01, moves + 0.01
        return cls(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=1, keepdims=True))


def _runs(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the runs of up to ``size`` tokens that consecutive texts are cut into."""
    pieces = -(-lengths // size)
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = np.repeat(firsts, pieces) + place * size
    return starts, np.minimum(size, np.repeat(firsts + lengths, pieces) - starts)


def expected_counts(model: Model, classes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """Expected starts, moves and emissions of the texts, by scaled forward and backward passes."""
    states = len(model.start)
    emits, moves = model.emits.T.astype(np.float32).copy(), model.moves.astype(np.float32)
    start_sum, move_sum = np.zeros(states), np.zeros((states, states))
    emit_sum = np.zeros((len(emits), states))
    starts, sizes = _runs(lengths, _TRAINING_RUN)
    order = np.argsort(-sizes, kind="stable")
    for part in np.array_split(order, max(1, len(order) // 8192)):
        at, size = starts[part], sizes[part]
        if not len(part):
            continue
        active = [int((size > step).sum()) for step in range(int(size[0]))]
        symbols = [classes[at[:n] + step] for step, n in enumerate(active)]
        forward, scales = [], []
        now = np.tile(model.start.astype(np.float32), (len(part), 1))
        for step, n in enumerate(active):
            now = (now if step == 0 else now[:n] @ moves) * emits[symbols[step]]
            scale = now.sum(axis=1, keepdims=True)
            now /= scale
            forward.append(now)
            scales.append(scale)
        after = np.ones((active[-1], states), np.float32)
        for step in range(len(active) - 1, -1, -1):
            n = active[step]
            if len(after) < n:  # runs that end here
                after = np.concatenate([after, np.ones((n - len(after), states), np.float32)])
            weights = forward[step] * after
            weights /= weights.sum(axis=1, keepdims=True)
            for state in range(states):
                emit_sum[:, state] += np.bincount(symbols[step], weights[:, state], len(emits))
            if step:
                ahead = after * emits[symbols[step]] / scales[step]
                move_sum += (forward[step - 1][:n].T @ ahead) * moves
                after = ahead @ moves.T
            else:
                start_sum += weights.sum(axis=0)
    return start_sum, move_sum, emit_sum.T


def log_likelihoods(model: Model, classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The exact natural log-likelihood of each text's classes, by the scaled forward pass.

    Texts are cut into runs that are passed over side by side. A run that continues a
    text is passed once from each state, which gives the matrix that carries the states
    over it; the runs of a text are then multiplied in order.
    """
    states = len(model.start)
    emits = np.ascontiguousarray(model.emits.T)
    starts, sizes = _runs(lengths, _SCORING_RUN)
    text = np.repeat(np.arange(len(lengths)), -(-lengths // _SCORING_RUN))
    opens = np.append(True, text[1:] != text[:-1])[:len(text)]
    lanes = np.repeat(np.arange(len(starts)), np.where(opens, 1, states))
    state = np.arange(len(lanes)) - np.searchsorted(lanes, lanes)
    now = np.where(opens[lanes][:, None], model.start, model.moves[state])
    order = np.argsort(-sizes[lanes], kind="stable")
    now, at, size = now[order], starts[lanes][order], sizes[lanes][order]
    total, final = np.zeros(len(lanes)), np.zeros((len(lanes), states))
    for step in range(int(size[0]) if len(size) else 0):
        n = int(np.searchsorted(-size, -step))
        if n < len(now):
            final[n:len(now)] = now[n:]
        now = (now[:n] if step == 0 else now[:n] @ model.moves) * emits[classes[at[:n] + step]]
        scale = now.sum(axis=1)
        now /= scale[:, None]
        total[:n] += np.log(scale)
    final[:len(now)] = now
    back = np.argsort(order)
    total, final = total[back], final[back]
    lane_of_run = np.searchsorted(lanes, np.arange(len(starts)))
    out = np.zeros(len(lengths))
    out[text[opens]] = total[lane_of_run[opens]]
    reached = {}
    for run in np.flatnonzero(~opens).tolist():
        first = lane_of_run[run]
        before = reached.get(text[run])
        if before is None:
            before = final[lane_of_run[run - 1]]
        logs = total[first:first + states]
        weights = before * np.exp(logs - logs.max())
        out[text[run]] += logs.max() + np.log(weights.sum())
        reached = {text[run]: weights @ final[first:first + states] / weights.sum()}
    return out


def _word_class(word: bytes) -> int:
    return zlib.crc32(word[-2 * ENDING_LETTERS:].decode("utf-8", "ignore")[-ENDING_LETTERS:].encode()) % WORD_CLASSES


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents in blocks that number their own distinct words."""
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        texts, learn = batch.column("text"), batch.column("learn").to_numpy(zero_copy_only=False)
        for a, b in size_chunks(pc.binary_length(texts).to_pylist(), _BLOCK_BYTES):
            words: list[bytes] = []
            ends = np.zeros(b - a + 1, np.int64)
            for i, text in enumerate(texts[a:b].to_pylist()):
                words += (text or "").encode("utf-8", "replace").lower().split()
                ends[i + 1] = len(words)
            lengths, index = np.diff(ends), dict.fromkeys(words)
            index = dict(zip(index, range(len(index)), strict=True))
            flat = np.fromiter(map(index.__getitem__, words), np.int32, len(words))
            counts = np.bincount(flat[np.repeat(learn[a:b], lengths)], minlength=len(index))
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([block], pa.int64()),
                "doc_ids": pa.array([batch.column("doc_id")[a:b].to_pylist()], pa.list_(pa.int64())),
                "learn": pa.array([learn[a:b].tolist()], pa.list_(pa.bool_())),
                "lengths": pa.array([lengths], pa.list_(pa.int64())),
                "tokens": pa.array([flat.astype("<i4").tobytes()], pa.binary()),
                "words": pa.array([list(index)], pa.list_(pa.binary())),
                "classes": pa.array([[_word_class(w) for w in index]], pa.list_(pa.int32())),
                "counts": pa.array([counts], pa.list_(pa.int64()))})
            block += 1


_BLOCK_SCHEMA = ("block long, doc_ids array<long>, learn array<boolean>, lengths array<long>, tokens binary, "
                 "words array<binary>, classes array<int>, counts array<long>")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Blocks one at a time, their lists as arrays."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {}
            for name in batch.schema.names:
                value = batch.column(name)[i]
                if not pa.types.is_list(value.type):
                    row[name] = value.as_py()
                elif value.values is None:
                    row[name] = None
                elif name == "doc_ids":
                    row[name] = value.values
                else:
                    row[name] = value.values.to_numpy(zero_copy_only=False)
            yield row


def _with_ends(classes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.insert(classes, np.cumsum(lengths), END), lengths + 1


def train(blocks: DataFrame, class_counts: np.ndarray, states: int, rounds: int) -> Model:
    """Baum-Welch over all learning texts; each round sums expected counts by class in Spark."""
    model = Model.initial(class_counts, states)
    columns = [f"s{i}" for i in range(states)]

    def counted(current: Model):
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            start, moves, emits = 0, 0, 0
            for row in _rows(batches):
                learn, lengths = row["learn"].astype(bool), row["lengths"]
                classes = row["classes"][np.frombuffer(row["tokens"], "<i4")]
                classes, lengths = _with_ends(classes[np.repeat(learn, lengths)], lengths[learn])
                found = expected_counts(current, classes, lengths)
                start, moves, emits = start + found[0], moves + found[1], emits + found[2]
            if np.ndim(start):
                table = np.concatenate([emits, np.reshape(start, (-1, 1)), moves.T], axis=1)
                yield pa.RecordBatch.from_pydict({"item": pa.array(np.arange(table.shape[1])),
                                                  **{c: pa.array(table[i]) for i, c in enumerate(columns)}})
        return count

    texts = blocks.select("learn", "lengths", "tokens", "classes")
    for _ in range(rounds):
        rows = (texts.mapInArrow(counted(model), "item long, " + ", ".join(f"{c} double" for c in columns))
                .groupBy("item").agg(*[F.sum(c).alias(c) for c in columns]).orderBy("item").toPandas())
        if rows.empty:
            break
        table = rows[columns].to_numpy().T
        n = len(class_counts)
        model = Model.from_counts(table[:, n], table[:, n + 1:].T, table[:, :n])
    return model


def score_texts(docs: DataFrame, learn: Column, states: int = STATES, rounds: int = ROUNDS) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) by a model learned where ``learn`` holds.

    Tokens are lower-cased words and one end per text. The latent states emit word
    classes (words with the same ending) and each class emits its words by their share
    of the class in the learning texts; seen words give up part of their count to the
    unseen words of their class. So the states' tables have a fixed size, while word
    counts cover all learning texts and stay in Spark: each block of documents is joined
    with the counts of its own words.

    Returns doc_id, learned, n_tokens, n_known (tokens seen in learning), train_tokens,
    base_score (log10 probability with add-one word frequencies) and score (log10
    probability under the model). A null or empty text is a single end. Rows are scored
    each on its own, repeated ones alike; where ``learn`` is null the row isn't learned
    from. Other columns are ignored, and an empty table gives no rows.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                       F.coalesce(learn, F.lit(False)).alias("learn"))
    blocks = stored(rows.mapInArrow(_blocks, _BLOCK_SCHEMA), "word-blocks", _BLOCKS_PER_FILE)
    words = blocks.select("block", F.posexplode(F.arrays_zip("words", "classes", "counts")).alias("index", "word")).select(
        "block", "index", "word.words", "word.classes", "word.counts")
    totals = stored(words.filter("counts > 0").groupBy("words").agg(F.sum("counts").alias("n"), F.first("classes").alias("class")), "word-counts")
    by_class = totals.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("types")).collect()
    ends = blocks.agg(F.sum(F.size(F.filter("learn", lambda x: x)))).first()[0] or 0
    tokens, types = np.zeros(WORD_CLASSES + 1), np.zeros(WORD_CLASSES + 1)
    for row in by_class:
        tokens[row["class"]], types[row["class"]] = row.n, row.types
    tokens[END], types[END] = ends, min(ends, 1)
    model = train(blocks, tokens, states, rounds)
    n_all, n_types = int(tokens.sum()), int(types.sum())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unseen = np.where(tokens > 0, DISCOUNT * types / np.maximum(tokens, 1), 1)
        for row in _rows(batches):
            lengths, at, classes = row["lengths"], np.frombuffer(row["tokens"], "<i4"), row["classes"]
            seen = row["counts"].copy()
            if row["known"] is not None:
                seen[row["known"] >> _COUNT_BITS] = row["known"] & (1 << _COUNT_BITS) - 1
            share = np.where(seen > 0, (seen - DISCOUNT) / np.maximum(tokens[classes], 1), unseen[classes])
            text, n = np.repeat(np.arange(len(lengths)), lengths), len(lengths)
            base, within, known_words = (np.bincount(text, x[at], n) for x in (
                np.log10((seen + 1) / (n_all + n_types + 1)), np.log10(share), (seen > 0).astype(np.float64)))
            likelihood = log_likelihoods(model, *_with_ends(classes[at], lengths)) / np.log(10)
            yield pa.RecordBatch.from_pydict({
                "doc_id": row["doc_ids"], "learned": pa.array(row["learn"], pa.bool_()), "n_tokens": pa.array(lengths + 1),
                "n_known": pa.array(np.rint(known_words).astype(np.int64) + (ends > 0)),
                "train_tokens": pa.array(np.full(n, n_all)),
                "base_score": pa.array(base + np.log10((ends + 1) / (n_all + n_types + 1))),
                "score": pa.array(likelihood + within)})

    # A word whose count in its block is its total needs no answer.
    known = (words.select("block", "index", "words", "counts").join(totals.select("words", "n"), "words")
             .filter("n != counts")
             .groupBy("block").agg(F.collect_list(F.shiftleft(F.col("index").cast("long"), _COUNT_BITS).bitwiseOR(F.col("n"))).alias("known")))
    return blocks.drop("words").join(known, "block", "left").mapInArrow(
        score, "doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def corpus_scores(spark: SparkSession, root: str) -> DataFrame:
    """Model scores of the whole corpus; a seventh of the documents is held out of learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    scores = score_texts(read_table(spark, root, "documents"), ~held_out)
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), *scores.columns[2:])
