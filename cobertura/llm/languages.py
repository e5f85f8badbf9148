"""Language identification: a linear-chain conditional random field that labels words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cobertura.llm.subwords import text_chunks
from cobertura.sources.tables import read_table

UNDETERMINED = "und"
#: The model is fitted on one run of words from about so many documents of each language.
DOCUMENTS_PER_LANGUAGE = 800
RUN_WORDS = 64
#: Training texts switch language after so many words, which teaches the transitions.
SWITCH_WORDS = 16
STEPS = 40
_LABEL_RUN = 256
_WORD_CHARS = 24
_BUCKETS = 1 << 16
_CACHED_WORDS = 500_000


def word_features(words: list[str]) -> np.ndarray:
    """Hashed features of each word: its 1- to 3-grams with marked ends, and the word itself.

    The n-grams at a marked end are the word's affixes. Unused places hold ``_BUCKETS``.
    Words have up to 24 letters, see ``split_words``.
    """
    marked = [f"^{w}$" for w in words]
    width = _WORD_CHARS + 2
    chars = np.array(marked, f"U{width}").view(np.uint32).reshape(len(words), width).astype(np.uint64)
    sizes = np.fromiter(map(len, marked), np.int64, len(words))
    features = np.full((len(words), 3 * width + 1), _BUCKETS, np.int32)
    key = np.zeros_like(chars)
    for n in range(3):
        key = key[:, :width - n] * np.uint64(0x9E3779B97F4A7C15) + chars[:, n:] + np.uint64(n + 1)
        bucket = (key * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(48)).astype(np.int32)
        inside = np.arange(width - n) + n < sizes[:, None]
        features[:, n * width:n * width + width - n] = np.where(inside, bucket, _BUCKETS)
    places = np.arange(1, width + 1, dtype=np.uint64) * np.uint64(0x165667B19E3779F9)
    whole = ((chars + np.uint64(7)) * places).sum(axis=1, dtype=np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    features[:, -1] = (whole >> np.uint64(48)).astype(np.int32)
    return features


@dataclass
class Model:
    """Languages, a weight per feature and language, and a weight per change of language."""

    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Scores of each word per language; words without letters say nothing."""
        out = np.zeros((len(words), len(self.languages)), np.float32)
        for i in range(0, len(words), 10_000):
            features = word_features(words[i:i + 10_000])
            for place in range(features.shape[1]):
                out[i:i + 10_000] += self.weights[features[:, place]]
        out[[not w for w in words]] = 0
        return out


def marginals(scores: np.ndarray, moves: np.ndarray, words: np.ndarray, lengths: np.ndarray, run: int):
    """Each word's probability per language, by forward-backward, and the expected changes.

    ``words`` indexes ``scores``; texts of the given lengths follow each other and are
    labelled in runs of at most ``run`` words, all runs side by side.
    """
    pieces = -(-lengths // run)
    place = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = np.repeat(np.cumsum(lengths) - lengths, pieces) + place * run
    sizes = np.minimum(run, np.repeat(np.cumsum(lengths), pieces) - starts)
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    potentials = np.exp(scores - scores.max(axis=1, keepdims=True, initial=-np.inf)) + np.float32(1e-12)
    change = np.exp(moves - moves.max()).astype(np.float32)
    active = [int(np.searchsorted(-sizes, -step)) for step in range(int(sizes[0]) if len(sizes) else 0)]
    forward, out = [], np.zeros((len(words), scores.shape[1]), np.float32)
    expected = np.zeros_like(moves, np.float64)
    for step, n in enumerate(active):
        now = potentials[words[starts[:n] + step]]
        if step:
            now = now * (forward[-1][:n] @ change)
        forward.append(now / now.sum(axis=1, keepdims=True))
    after = np.ones((0, scores.shape[1]), np.float32)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        after = np.concatenate([after, np.ones((n - len(after), scores.shape[1]), np.float32)])
        both = forward[step] * after
        out[starts[:n] + step] = both / both.sum(axis=1, keepdims=True)
        if step:
            ahead = after * potentials[words[starts[:n] + step]]
            before = forward[step - 1][:n]
            total = ((before @ change) * ahead).sum(axis=1, keepdims=True)
            expected += (before.T @ (ahead / total)) * change
            after = ahead @ change.T
            after /= after.sum(axis=1, keepdims=True)
    return out, expected


def split_words(text: str | None) -> list[str]:
    """The words of a text; longer ones, as in scripts without spaces, in pieces of up to 24 characters."""
    words = (text or "").split()
    if max(map(len, words), default=0) <= _WORD_CHARS:
        return words
    return [w[i:i + _WORD_CHARS] for w in words for i in range(0, len(w), _WORD_CHARS)]


def _plain(word: str) -> str:
    """The word in lower case without signs and digits around it; empty if it has no letter."""
    if not word.isalpha():
        word = "".join(c for c in word if c.isalpha() or c in "'-").strip("'-")
    # A dotted capital I becomes two characters in lower case; one is kept.
    return word.lower().replace("i\u0307", "i")


def language_runs(text: str, words: list[str], labels: list[int], languages: list[str]) -> list[tuple[int, int, str]]:
    """Runs (start, end, language) of neighbouring words with one label, in code points of the text.

    ``words`` are those of ``split_words``. Words without a label (-1) don't end a run.
    """
    runs: list[tuple[int, int, str]] = []
    at = 0
    for word, label in zip(words, labels, strict=True):
        start = text.index(word, at)
        at = start + len(word)
        if label < 0:
            continue
        if runs and runs[-1][2] == languages[label]:
            start = runs.pop()[0]
        runs.append((start, at, languages[label]))
    return runs


def fit(samples: list[tuple[str, str]], steps: int = STEPS) -> Model:
    """Fit the field to (language, text) samples by gradient ascent on its log-likelihood."""
    languages = sorted({language for language, _ in samples})
    pieces = []
    for language, text in samples:
        words = [w for w in map(_plain, split_words(text)) if w]
        pieces += [(languages.index(language), words[i:i + SWITCH_WORDS]) for i in range(0, len(words), SWITCH_WORDS)]
    rng = np.random.default_rng(11)
    pieces = [pieces[i] for i in rng.permutation(len(pieces))]
    vocabulary: dict[str, int] = {}
    words = np.array([vocabulary.setdefault(w, len(vocabulary)) for _, ws in pieces for w in ws], np.int64)
    labels = np.repeat([label for label, _ in pieces], [len(ws) for _, ws in pieces]).astype(np.int64)
    n, k = len(words), len(languages)
    model = Model(languages, np.zeros((_BUCKETS + 1, k), np.float32), np.zeros((k, k)))
    if k < 2 or not n:
        return model
    features = word_features(list(vocabulary))
    lengths = np.full(-(-n // RUN_WORDS), RUN_WORDS)
    lengths[-1] = n - RUN_WORDS * (len(lengths) - 1)
    truth = np.eye(k)[labels]
    within = np.arange(1, n) % RUN_WORDS != 0
    changes = np.zeros((k, k))
    np.add.at(changes, (labels[:-1][within], labels[1:][within]), 1)
    sums = [np.zeros((_BUCKETS + 1, k)), np.zeros((k, k))]
    for _ in range(steps):
        scores = sum(model.weights[features[:, place]] for place in range(features.shape[1]))
        found, expected = marginals(scores, model.moves, words, lengths, RUN_WORDS)
        per_word = np.stack([np.bincount(words, (truth - found)[:, i], len(vocabulary)) for i in range(k)], axis=1)
        gradient = np.stack([np.bincount(features.ravel(), np.repeat(per_word[:, i], features.shape[1]), _BUCKETS + 1)
                             for i in range(k)], axis=1) - 0.1 * model.weights
        gradient[_BUCKETS] = 0
        for value, step, total, rate in ((model.weights, gradient, sums[0], 0.1),
                                         (model.moves, changes - expected - 0.1 * model.moves, sums[1], 0.3)):
            total += step ** 2
            value += (rate * step / np.sqrt(total + 1e-9)).astype(value.dtype)
    return model


def _samples(docs: DataFrame, per_language: int) -> list[tuple[str, str]]:
    """One run of words from a hashed choice of about ``per_language`` documents per language."""
    known = docs.filter(F.col("learn") & F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = {row.lang: row["count"] for row in known.groupBy("lang").count().collect()}
    if not sizes:
        return []
    shares = F.create_map(*[x for lang, n in sizes.items() for x in (F.lit(lang), F.lit(min(1.0, per_language / n)))])
    pick = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) / (1 << 20)
    words = F.split("text", r"\s+")
    start = F.pmod(F.xxhash64("text"), F.greatest(F.lit(1), F.size(words) - RUN_WORDS)) + 1
    run = F.array_join(F.slice(words, start.cast("int"), RUN_WORDS), " ")
    chosen = known.filter(pick < shares[F.col("lang")]).select("lang", run.alias("run")).collect()
    return sorted((row.lang, row.run) for row in chosen)


def identify_languages(docs: DataFrame, learn: Column, per_language: int = DOCUMENTS_PER_LANGUAGE,
                       with_runs: bool = False) -> DataFrame:
    """Predict the language of every text of ``docs`` (doc_id, text, lang).

    A conditional random field is fitted to a bounded sample of the rows where ``learn``
    holds and lang is known: one run of 64 words from about ``per_language`` documents
    per language, cut and mixed into texts that switch language. It then labels every
    word of every text. Returns doc_id, learned, lang_pred and score: the language with
    the most word probability, and its share. With ``with_runs`` it also returns runs: the
    parts of a text in one language, as (start, end, lang) in code points, end exclusive;
    null in an undetermined text. A text that is null or has no letter is
    ``und`` with score 0, as is every text if no language is known. Ties go to the first
    language by name. Repeated rows are predicted alike; lang is never an input of a
    prediction, other columns are ignored, and an empty table gives no rows.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string"),
                       F.coalesce(learn, F.lit(False)).alias("learn"))
    model = fit(_samples(rows, per_language))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index: dict[str, int] = {}
        scores = np.zeros((0, len(model.languages)), np.float32)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            labels, shares, runs = [], [], []
            for a, b in text_chunks(texts):
                if len(index) > _CACHED_WORDS:
                    index, scores = {}, scores[:0]
                split = [split_words(t) for t in texts[a:b]]
                new = list({w for words in split for w in words if w not in index})
                index.update(zip(new, range(len(index), len(index) + len(new)), strict=True))
                scores = np.concatenate([scores, model.word_scores([_plain(w) for w in new])])
                lengths = np.fromiter(map(len, split), np.int64, len(split))
                words = np.fromiter((index[w] for ws in split for w in ws), np.int64, int(lengths.sum()))
                found, _ = marginals(scores, model.moves, words, lengths, _LABEL_RUN)
                found[~scores[words].any(axis=1)] = 0
                sums = np.append(np.zeros((1, found.shape[1])), np.cumsum(found, axis=0, dtype=np.float64), axis=0)
                ends = np.cumsum(lengths)
                if with_runs and model.languages:
                    best_of = np.where(found.any(axis=1), found.argmax(axis=1), -1)
                    runs += [language_runs(text or "", own, best_of[end - len(own):end].tolist(), model.languages)
                             for text, own, end in zip(texts[a:b], split, ends, strict=True)]
                for text, total in zip(texts[a:b], sums[ends] - sums[ends - lengths], strict=True):
                    if not model.languages or not any(map(str.isalpha, text or "")):
                        labels.append(UNDETERMINED)
                        shares.append(0.0)
                    else:
                        best = int(total.argmax())
                        labels.append(model.languages[best])
                        shares.append(float(min(1.0, total[best] / max(total.sum(), 1e-9))))
            columns = {
                "doc_id": batch.column("doc_id"), "learned": batch.column("learn"),
                "lang_pred": pa.array(labels, pa.string()), "score": pa.array(shares, pa.float64())}
            if with_runs:
                runs = runs or [None] * len(labels)
                columns["runs"] = pa.array(
                    [None if label == UNDETERMINED else [dict(zip(("start", "end", "lang"), run, strict=True)) for run in own]
                     for label, own in zip(labels, runs, strict=True)],
                    pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])))
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, learned boolean, lang_pred string, score double"
    return rows.drop("lang").mapInArrow(
        predict, schema + (", runs array<struct<start: int, end: int, lang: string>>" if with_runs else ""))


def corpus_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted languages of the whole corpus; a quarter of the documents is held out of fitting."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    found = identify_languages(read_table(spark, root, "documents"), ~held_out)
    return found.select("doc_id", (~F.col("learned")).alias("held_out"), "lang_pred", "score")
