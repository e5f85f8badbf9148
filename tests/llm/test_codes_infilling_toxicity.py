"""Vector codes, infilling texts and toxicity scores against plain versions. All texts are made up for the tests."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cobertura.llm import infilling, toxicity, vector_codes

VECTORS = "vec_id long, embedding array<double>, label int, code string, whole int"


def _plain_codes(vectors, n_parts, n_entries, rounds, to_whole):
    """Codes, errors and codebooks by comparing every part with every entry in each round."""
    ids = sorted(vectors)
    whole = np.array([[int(np.floor(x * to_whole)) for x in vectors[i]] for i in ids], object)
    parts = whole.reshape(len(ids), n_parts, -1)
    books = parts[:n_entries].swapaxes(0, 1).copy()
    for step in range(rounds + 1):
        distance = np.array([[[((v[p] - e) ** 2).sum() for e in books[p]] for p in range(n_parts)] for v in parts])
        code = distance.argmin(axis=2)
        if step < rounds:
            for p in range(n_parts):
                for e in set(code[:, p]):
                    members = parts[code[:, p] == e, p]
                    books[p, e] = members.sum(axis=0) // len(members)
    return {i: (bytes(c.tolist()), int(d.min(axis=1).sum())) for i, c, d in zip(ids, code, distance, strict=True)}, books


@pytest.mark.parametrize("rounds", [0, 1, 4])
def test_vector_codes_equal_full_comparison(spark, rounds):
    rng = np.random.default_rng(rounds)
    # Few distinct values, so that many distances tie.
    vectors = {i: (rng.integers(-3, 4, 12) / 2).tolist() for i in range(150)}
    frame = spark.createDataFrame([(i, v, 1, "x", 2) for i, v in vectors.items()], VECTORS).repartition(5)
    found = vector_codes.encode_vectors(frame, ("label",), n_parts=4, n_entries=10, rounds=rounds, to_whole=2.0)
    expected, books = _plain_codes(vectors, 4, 10, rounds, 2.0)
    assert {r.vec_id: (bytes(r.code), r.error) for r in found.codes.collect()} == expected
    assert found.codebooks.tolist() == books.tolist()


def test_nearest_entries_after_a_move_equal_a_full_scan():
    rng = np.random.default_rng(5)
    for size in (4, 1 << 22):
        vectors, before = rng.integers(-size, size, (400, 3)), rng.integers(-size, size, (16, 3))
        assigned, distance = vector_codes.nearest_entries(vectors, before)
        after, moved = before.copy(), np.arange(16) % 3 == 0
        after[moved] = rng.integers(-size, size, (moved.sum(), 3))
        found = vector_codes.nearest_entries(vectors, after, moved, assigned, distance)
        full = ((vectors[:, None] - after[None]) ** 2).sum(axis=2)
        assert found[0].tolist() == full.argmin(axis=1).tolist() and found[1].tolist() == full.min(axis=1).tolist()


def test_vector_codes_of_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0, 3.0], None), (2, None, 1), (3, [], 1), (4, [1.0, None, 2.0], 1), (5, [nan, 1.0, 1.0], 1),
            (6, [1.0, -inf, 1.0], 1), (7, [1.0, 2.0], 1), (8, [1e300, 0.0, 0.0], 1), (9, [1.0, 2.0, 3.5], 2),
            (9, [1.0, 2.0, 3.5], 2), (None, [0.0, 0.0, 0.0], 3)]
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], VECTORS)
    found = vector_codes.encode_vectors(frame, ("label",), n_parts=2, n_entries=4, rounds=0)
    assert sorted((r.vec_id or 0, r.label or 0, r.error) for r in found.codes.collect()) == [
        (0, 3, 0), (1, 0, 0), (9, 2, 0), (9, 2, 0)]
    code = next(bytes(r.code) for r in found.codes.collect() if r.vec_id == 1)
    assert np.allclose(vector_codes.decode_vectors(code, found.codebooks)[:3], [1, 2, 3], atol=1 / 256)
    empty = vector_codes.encode_vectors(frame.limit(0), ("label",))
    assert empty.codes.count() == 0 and empty.codebooks.shape[1] == 0


TEXTS = [None, "", "a", "é", "日本語のテキスト", "plain words " * 40, "x" * 40_000, "é😀" * 9_000, "<P> inside", "a <S", "S> b <",
         "shared passage of several words, " * 300 + "with an end", "start, " + "shared passage of several words, " * 300]


def _plain_infilling(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilling_equals_slicing_and_is_reversible(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "x", 3) for i in range(40 * len(TEXTS))]
    docs = spark.createDataFrame([*rows, rows[5], (None, "no id", "x", 3)], "doc_id long, text string, output string, n int")
    texts = infilling.infilling_texts(docs)
    found = texts.withColumn("restored", infilling.restored_text(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(rows) + 2
    forms = set()
    for r in found:
        if r.doc_id is not None:
            text = TEXTS[r.doc_id % len(TEXTS)]
            assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == _plain_infilling(r.doc_id, text)
            assert r.restored == (text or "")
            forms.add(r.form)
    assert forms == {"plain", "psm", "spm"}
    assert infilling.infilling_texts(docs.limit(0)).count() == 0


def test_chunks_follow_content_and_stay_short():
    rng = np.random.default_rng(2)
    passage = bytes(rng.integers(97, 123, 60_000).astype(np.uint8))
    chunks = []
    for text in (passage, b"another start " * 5 + passage):
        ends = infilling.chunk_ends(text)
        assert ends[-1] == len(text) and max(np.diff([0, *ends])) <= infilling.LONGEST_CHUNK
        chunks.append([text[a:b] for a, b in zip([0, *ends], ends, strict=False)])
    assert len(set(chunks[0]) & set(chunks[1])) >= len(chunks[0]) - 2
    # A block border of the hash doesn't show.
    long = passage * 20
    assert len(set(np.diff(infilling.chunk_ends(long)[100:]).tolist())) <= len(chunks[0]) + 1


def _toxicity_rows(n, insults, seed):
    """Documents of made-up words, every fourth with an insult."""
    rng = np.random.default_rng(seed)
    syllables = ["ta", "ren", "lo", "mi", "ster", "wa", "on", "ble", "qui", "da"]
    rows = []
    for i in range(n):
        picked = rng.integers(0, len(syllables), (rng.integers(20, 120), 3)).tolist()
        words = ["".join(syllables[s] for s in word) for word in picked]
        if i % 4 == 0:
            words[rng.integers(0, 20)] = str(rng.choice(insults))
            words[rng.integers(0, 20)] = str(rng.choice(insults))
        rows.append((i, " ".join(words), int(i % 4 == 0), "x"))
    return rows


def test_toxicity_of_unseen_texts_and_misspellings(spark):
    schema = "doc_id long, text string, toxic int, score string"
    known = spark.createDataFrame(_toxicity_rows(5000, ["vexgrump", "zorkhead", "fuddlepig"], 1), schema)
    model = toxicity.learn_toxicity(known.drop("toxic"), known.select("doc_id", "toxic"))
    for insults in (["vexgrump", "zorkhead", "fuddlepig"], ["vexgrumpf", "zorkheadz", "xfuddlepig"]):
        rows = _toxicity_rows(300, insults, 2)
        scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(spark.createDataFrame(rows, schema), model).collect()}
        right = [(scores[i] >= 0.5) == bool(toxic) for i, _, toxic, _ in rows]
        assert np.mean(right) > 0.95


def test_toxicity_of_odd_rows_and_without_labels(spark):
    rows = [(1, None), (2, ""), (None, "some words"), (3, "一二三" * 5000), (3, "一二三" * 5000), (4, "... ퟿ !")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for labels in ([], [(1, 1), (None, 0), (3, None)], [(1, 1), (3, 0), (3, 1), (4, 0), (9, 1)]):
        model = toxicity.learn_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        scores = [r.score for r in toxicity.toxicity_scores(docs, model).collect()]
        assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores)
    assert toxicity.toxicity_scores(docs.limit(0), model).count() == 0


def test_subword_places_equal_those_of_single_words():
    words = ["a", "ab", "abcdef", "é😀x", "a"]
    places, sizes = toxicity.subword_places(words)
    for word, found in zip(words, np.split(places, np.cumsum(sizes)[:-1]), strict=True):
        assert found.tolist() == toxicity.subword_places([word])[0].tolist()
        assert len(found) == 1 + sum(max(0, len(word) + 3 - n) for n in toxicity.GRAM_LENGTHS)
