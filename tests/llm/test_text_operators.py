"""Operators on texts against plain Python versions. All texts and personal data are made up for the tests."""

import collections
import math
import re
import time
import unicodedata
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cobertura.llm import html_text, languages, markov, mixing, packing, personal_data, quality, token_files
from cobertura.llm.subwords import encoder, vocabulary_path
from cobertura.llm.tables import stored

SCHEMA = "doc_id long, text string, lang string, source string, start int, spans string, topic string"
ODD_TEXTS = [None, "", "  \n\t ", "one", "It's a test, isn't it? 12,5 <|endoftext|> x", "日本語 テスト 😀 é É.",
             "word " * 9000, "a" * 30000, "same text here", "same text here"]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i if i != 3 else None, t, "en" if i % 2 else None, "s" if i % 3 else None, 1, "x", "y")
            for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[4]], SCHEMA)


def _ids(texts):
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(vocabulary_path()).encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [e.ids for e in found]


def test_word_encoder_equals_whole_text_encoding():
    ids, lengths = encoder(vocabulary_path()).encode(ODD_TEXTS)
    cuts = np.cumsum(lengths)[:-1]
    assert [x.tolist() for x in np.split(ids, cuts)] == _ids(ODD_TEXTS)


def test_closest_fill_equals_search_over_all_subsets():
    rng = np.random.default_rng(3)
    for _ in range(60):
        items = rng.integers(1, 40, 9).tolist()
        capacity = int(rng.integers(1, 90))
        sums = {0}
        for item in items:
            sums |= {s + item for s in sums if s + item <= capacity}
        chosen = packing.closest_fill(collections.Counter(items), capacity)
        assert sum(n * k for n, k in chosen.items()) == max(sums)
        assert not collections.Counter(chosen) - collections.Counter(items)


def test_packing_places_every_token_once_without_padding(spark, odd):
    pieces = packing.pack_documents(odd, capacity=64, with_ids=True).collect()
    lengths, places, by_crc = collections.Counter(), collections.defaultdict(list), 0
    for p in pieces:
        lengths[p.sequence_id] += p.length
        places[p.sequence_id].append((p.offset, p.length))
        assert zlib.crc32(np.array(p.ids, "<u4").tobytes()) == p.ids_crc32
    for found in places.values():
        assert [o for o, _ in sorted(found)] == [sum(n for _, n in sorted(found)[:i]) for i in range(len(found))]
    assert all(n <= 64 and n & (n - 1) == 0 for n in lengths.values())
    expected = collections.Counter(i for ids in _ids([*ODD_TEXTS, ODD_TEXTS[4]]) for i in [*ids, 2])
    assert collections.Counter(i for p in pieces for i in p.ids) == expected
    assert packing.pack_documents(odd.limit(0)).count() == 0
    assert packing.sequences(packing.pack_documents(odd, with_ids=True)).count() > 0


def test_code_lengths_are_limited_complete_and_optimal():
    counts = np.array([0, 1, 1, 2, 4, 8, 16, 32, 64, 5])
    free, limited = token_files.code_lengths(counts, 16), token_files.code_lengths(counts, 4)
    assert limited.max() == 4 and limited[0] == 0
    for lengths in (free, limited):
        assert sum(2.0 ** -n for n in lengths if n) == 1
    heap, total = sorted(counts[counts > 0].tolist()), 0
    while len(heap) > 1:
        pair = heap[0] + heap[1]
        total, heap = total + pair, sorted([*heap[2:], pair])
    assert (free * counts).sum() == total


def test_token_files_round_trip(spark, odd, tmp_path):
    folder = str(tmp_path / "ids")
    token_files.write_token_files(odd, folder)
    rows = sorted(token_files.read_token_files(spark, folder, with_ids=True).collect(), key=lambda r: r.start)
    keys = [r.doc_id for r in rows]
    assert keys == sorted(keys, key=lambda k: -1 if k is None else k)
    assert [r.start for r in rows] == [sum(x.n_tokens for x in rows[:i]) for i in range(len(rows))]
    expected = sorted([*ids, 1] for ids in _ids([*ODD_TEXTS, ODD_TEXTS[4]]))
    assert sorted(r.ids for r in rows) == expected
    empty = str(tmp_path / "empty")
    token_files.write_token_files(odd.limit(0), empty)
    assert token_files.read_token_files(spark, empty).count() == 0


def _base_spans(text):
    kinds = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+){3}",
             "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}

    def valid(kind, value):
        digits = re.sub("[^0-9]", "", value)
        luhn = sum(int(c) if i % 2 == 0 else int(c) * 2 - 9 * (int(c) > 4) for i, c in enumerate(reversed(digits)))
        return {"email": True, "ip": kind != "ip" or all(int(p) < 256 for p in value.split(".")),
                "card": 13 <= len(digits) <= 19 and luhn % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]

    return [(k, m.start(), m.end()) for k, p in kinds.items() for m in re.finditer(p, text or "") if valid(k, m[0])]


def test_personal_data_equals_python_patterns(spark):
    texts = ["a@b.c+d@e.f x@y.z.", "1.2.3.4.5.6.7.8 300.1.1.1 001.002.003.0004", None, "", "a" * 50000,
             "4111 1111 1111 1111, 4111-1111-1111-1112 " + "1 " * 5000, "+1 (555) 123-4567-+49 30 1234567",
             "é😀 x@é.com a@b.co😀 4111111111111111", "12.34.56.78@h.io +1.2.3.4.5.6.7.8.9", "@@a@b@c.d x@a-.b..c"]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    for row in personal_data.find_personal_data(docs).collect():
        assert [(s.kind, s.start, s.end) for s in row.spans] == _base_spans(texts[row.document.doc_id])
    clean = {r.doc_id: r for r in personal_data.remove_personal_data(docs).collect()}
    assert clean[0].text == "<email><email> <email>." and clean[0].spans == 5 and clean[2].text is None


def test_terms_that_reveal_an_entity_are_removed_but_not_in_copies(spark):
    near = [(i, f"{w} begins here then zorblat of x.y@site.com is known and {w} ends") for i, w in
            enumerate(["alpha", "beta", "gamma", "delta"])]
    copies = [(100 + i, "another text where quixotry of u.v@site.com is seen and over") for i in range(6)]
    other = [(200 + i, f"plain text {i} begins here then is known and seen where another ends") for i in range(60)]
    docs = spark.createDataFrame(near + copies + other, "doc_id long, text string")
    texts = {r.doc_id: r.text for r in personal_data.remove_personal_data(docs).collect()}
    assert "zorblat" not in texts[0] and "begins here then" in texts[0]
    assert "quixotry" in texts[100] and "<email>" in texts[100]


def test_terms_are_found_in_copied_documents_with_a_common_footer(spark):
    # The texts and the address are made up for the test.
    def filler(i):
        return " ".join(f"w{i}x{k}" for k in range(25))

    near = [(i, f"{filler(i)} then zorblat of x.y@site.com is known {filler(-i - 1)} all rights reserved") for i in range(5)]
    other = [(100 + i, f"{filler(100 + i)} then it is known all rights reserved") for i in range(100)]
    docs = spark.createDataFrame(near * 20 + other, "doc_id long, text string")
    texts = {r.doc_id: r.text for r in personal_data.remove_personal_data(docs).collect()}
    assert all("zorblat" not in texts[i] and "known" in texts[i] for i in range(5))


def test_revealing_terms_of_any_case_and_texts_with_very_many_matches(spark):
    # The texts and addresses are made up for the test.
    near = [(i, f"w{i}a w{i}b w{i}c begins then {'zörblat' if i % 2 else 'ZÖRBLAT'} of x.y@site.com is known w{i}d w{i}e w{i}f")
            for i in range(6)]
    other = [(100 + i, f"v{i}a v{i}b v{i}c begins then it is known v{i}d v{i}e v{i}f") for i in range(60)]
    many = " é ".join(f"u{i}@site.com" for i in range(8_000))
    docs = spark.createDataFrame([*near, *other, (500, many)], "doc_id long, text string")
    texts = {r.doc_id: r.text for r in personal_data.remove_personal_data(docs.filter("doc_id < 500")).collect()}
    assert not any("zörblat" in texts[i].lower() for i in range(6)) and texts[0].startswith("w0a w0b w0c begins then")
    spans = personal_data.find_personal_data(docs.filter("doc_id = 500")).first().spans
    assert [(s.kind, s.start, s.end) for s in spans] == _base_spans(many)


def test_texts_without_personal_data_are_searched_once(spark, odd):
    found = personal_data.find_personal_data(odd)
    plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    searches = [line for line in plan if personal_data.EMAIL in line]
    assert len(searches) == 1 and "Filter" in searches[0]
    rows = found.select("document.*", F.size("spans").alias("n")).collect()
    assert collections.Counter(r.text for r in rows) == collections.Counter([*ODD_TEXTS, ODD_TEXTS[4]])
    assert not any(r.n for r in rows)


def test_long_words_equal_words_without_the_signs_around_them(spark):
    texts = [*ODD_TEXTS, "(Well-known), 'it's' a1b2c 12ab34 x--- ΟΔΟΣ, ΟΔΟΣ-Α İSTANBULİ! e\u0301te\u0301 abc\u2028def\u0085 ab\u00a0cd",
             "a😀" * 20_000 + "b " + "ab" + "-" * 20_000 + " \v\f-\r\n" + "-" * 20_000]

    def core(word):
        letters = [i for i, c in enumerate(word) if unicodedata.category(c)[0] == "L"]
        return word[letters[0]:letters[-1] + 1] if letters else ""

    expected = [t and {w for w in (core(x.lower()) for x in re.split("[ \t-\r]+", t)) if len(w) >= personal_data.MIN_TERM_CHARS}
                for t in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    rows = docs.select("n", personal_data._long_words(F.col("text")).alias("words")).collect()
    assert {r.n: set(r.words or ()) for r in rows} == {n: set(words or ()) for n, words in enumerate(expected)}


def test_quality_figures_and_common_lines(spark):
    def figures(text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        runs = collections.Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        twice = {j for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(twice))

    own = " ".join(f"w{i}" for i in range(12))
    notice = "all rights reserved by the owner of this very page and its many friends"
    texts = {i: f"{own} number{i}\n{notice}" for i in range(30)} | {
        50: f"{notice}\n{notice.upper()}", 51: "a b c d e # a b c d e |\n\n x\n x\n x", 52: None, 53: "", 54: own, 55: own}
    docs = spark.createDataFrame([(k, t, None, 1) for k, t in texts.items()], "doc_id long, text string, source string, n_words int")
    rows = {r.doc_id: r for r in quality.apply_quality_rules(docs).collect()}
    for key, text in texts.items():
        r = rows[key]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == figures(text)
    assert rows[0].kept and rows[54].kept and rows[55].kept
    assert not rows[50].kept and not rows[50].base_failed  # only the notice that others share
    assert rows[51].base_failed and rows[52].base_failed
    assert quality.apply_quality_rules(docs.limit(0)).count() == 0


def test_kept_documents_lose_their_common_lines(spark):
    notice = "Share this page with your friends"
    rows = [(i, f"{notice}\n" + " ".join(f"w{i}x{k}" for k in range(20)) + f"\n\n {notice.upper()} \nend of {i}", "s", i)
            for i in range(30)] + [(90, "too short", "s", 90), (91, None, "s", 91)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, extra int")
    clean = {i: "\n".join(line for line in text.split("\n") if notice.lower() != line.strip().lower()) for i, text, _, _ in rows[:30]}
    judged = {r.doc_id: r.text for r in quality.apply_quality_rules(docs).collect()}
    assert judged == clean | {90: None, 91: None}
    passed = corpus_pipeline.quality_rules(spark, docs, "")
    assert passed.columns == docs.columns
    assert {tuple(r) for r in passed.collect()} == {(i, text, "s", i) for i, text in clean.items()}


def test_near_copies_of_a_document_do_not_make_its_lines_common(spark):
    lines = [" ".join(f"word{line}x{k}" for k in range(15)) for line in range(10)]
    copies = [(i, "\n".join(lines).replace(f"word{i % 10}x{i // 10} ", f"changed{i} ")) for i in range(100)]
    others = [(1000 + i, " ".join(f"other{i}x{k}" for k in range(30))) for i in range(30)]
    docs = spark.createDataFrame([(*row, "s") for row in copies + others], "doc_id long, text string, source string")
    assert {r.doc_id: r.text for r in quality.apply_quality_rules(docs).collect()} == dict(copies + others)


def test_forward_pass_equals_plain_recursion(monkeypatch):
    monkeypatch.setattr(markov, "_SCORING_RUN", 7)
    rng = np.random.default_rng(0)
    model = markov.Model.from_counts(rng.random(3), rng.random((3, 3)), rng.random((3, 11)) * 5)
    lengths = np.array([1, 5, 7, 8, 30, 2, 14])
    classes = rng.integers(0, 11, lengths.sum())

    def plain(symbols):
        states, total = model.start * model.emits[:, symbols[0]], 0.0
        for symbol in symbols[1:]:
            total += math.log(states.sum())
            states = (states / states.sum()) @ model.moves * model.emits[:, symbol]
        return total + math.log(states.sum())

    texts = np.split(classes, np.cumsum(lengths)[:-1])
    assert np.allclose(markov.log_likelihoods(model, classes, lengths), [plain(t) for t in texts])


def test_scores_beat_word_frequencies_on_held_out_texts(spark):
    rng = np.random.default_rng(5)
    voices = [[f"{a}{b}{end}" for a in "bdfg" for b in "aeiou"] for end in ("ung", "tion")]
    rows = [(i, " ".join(rng.choice(voices[i % 2], 40))) for i in range(120)] + [(500, None), (501, ""), (None, "Bation new")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in markov.score_texts(docs, docs.doc_id % 5 != 0, states=4).collect()}
    counts = collections.Counter(w for i, t in rows if i is not None and i % 5 for w in [*(t or "").lower().split(), None])
    total, types = sum(counts.values()), len(counts)
    for i, text in rows:
        tokens = [*(text or "").lower().split(), None]
        base = sum(math.log10((counts[w] + 1) / (total + types + 1)) for w in tokens)
        assert found[i].base_score == pytest.approx(base) and found[i].n_known == sum(counts[w] > 0 for w in tokens)
    held_out = [r for r in found.values() if r.doc_id is not None and r.doc_id % 5 == 0 and r.n_tokens > 1]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_large_rows_are_stored_in_files_of_few_rows(spark):
    table = stored(spark.range(0, 20, 1, 1), "large-rows", 8)
    sizes = table.groupBy(F.input_file_name()).count().select("count").collect()
    assert sorted(r[0] for r in sizes) == [4, 8, 8]


def test_languages_of_held_out_and_mixed_texts(spark):
    rng = np.random.default_rng(2)
    words = {"xx": ["tikka", "ikkan", "kkati", "takik"], "yy": ["olomu", "mulo", "lomol", "umolo"]}
    rows = [(i, " ".join(rng.choice(words[k], 20)), k) for i in range(80) for k in [("xx", "yy")[i % 2]]]
    rows += [(100, None, "xx"), (101, "12 + 3", "yy"), (102, "tikka " * 30 + "olomu " * 5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in languages.identify_languages(docs, docs.doc_id % 4 != 2).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows[:80])
    assert found[100].lang_pred == found[101].lang_pred == "und" and found[102].lang_pred == "xx"
    assert 0.7 < found[102].score < 0.95  # the share of its words
    assert languages.identify_languages(docs.limit(0), docs.doc_id > 0).count() == 0


def test_main_text_leaves_out_asides_and_repeated_template_text(spark):
    page = ("<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><ul><li>Menu</ul></nav>"
            "<div class='ad'>Buy</div><div><h1>Head &amp; line</h1><p>Own  text {i}\n goes <b>on</b><br>here for a good while<p>Second {i} &lt;b&gt;</p>"
            "<p>Printed by the same press</p></div><section id=comments><p>First!</p></section><footer>(c)</footer>")
    rows = [(i, f"http://h.example/{i}", page.format(i=i), 1) for i in range(8)] + [
        (90, None, None, 1), (91, "http://o.example/", "plain < text", 1), (92, "http://o.example/", "<article><p>Only this</article><p>not this", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, n_chars int")
    found = {r.page_id: r.text for r in html_text.extract_main_text(pages).collect()}
    assert found[3] == "Own text 3 goes on here for a good while\nSecond 3 <b>"
    assert (found[90], found[91], found[92]) == ("", "plain < text", "Only this")


@pytest.mark.parametrize("page", [
    "<html class=social><body class='right-sidebar'><div>Body text</div></body>",
    "<body><article class='post comments-open'><p>Body text</article>",
    "<body><main><div class='with sidebar'><article>Body text<p class=share>Tell all</p></article></div></main>",
    "<body><form id=page><div class=search-layout><main>Body text</main></div></form>",
    "<body><article>Body text</article><section id=comments><article class=comment>First!</article></section>",
    "<body><p>Body text</p><form>Your name</form><aside><article>Another</article></aside>",
])
def test_layout_names_do_not_hide_the_article(page):
    assert html_text.main_text(page, set()) == "Body text"


def test_deep_broken_and_unclosed_pages(spark):
    deep = "<div>" * 3000 + "Deep text" + "</div>" * 3000
    pages = {1: deep, 2: "<p>See <a href=\"x>link</a> now</p>", 3: "<a " * 20_000 + "<p>End</p>", 4: "<p title='a > b'>Text</p>",
             5: "<" * 60_000, 6: "<!x " * 15_000, 7: "<p>It's 5 o'clock</p><p class=\"b\">Don't</p>"}
    frame = spark.createDataFrame([(k, "http://h.example/", v) for k, v in pages.items()], "page_id long, url string, html string")
    start = time.monotonic()
    found = {k: html_text.main_text(v, set()) for k, v in pages.items()}
    assert time.monotonic() - start < 5
    assert found[1] == "Deep text" and found[2] == "See link now" and found[3] == "End" and found[4] == "Text"
    assert found[7] == "It's 5 o'clock\nDon't"
    assert html_text.extract_main_text(frame).count() == len(pages)


def test_pages_that_copy_each_other_keep_their_text(spark):
    pages = spark.createDataFrame([(i, "http://h.example/", "<p>The same article</p>") for i in range(9)],
                                  "page_id long, url string, html string")
    assert {r.text for r in html_text.extract_main_text(pages).collect()} == {"The same article"}


def test_raking_meets_all_targets():
    tokens = np.random.default_rng(1).integers(1, 50, (3, 4, 2)).astype(float)
    goals = [np.array([.5, .3, .2]), np.array([.1, .2, .3, .4]), np.array([.6, .4])]
    mixed = tokens * mixing.rake(tokens, goals)
    for axis, goal in enumerate(goals):
        shares = mixed.sum(axis=tuple(i for i in range(3) if i != axis)) / mixed.sum()
        assert np.allclose(shares, goal)


def test_sample_follows_targets_and_keeps_odd_rows(spark, odd):
    rows = [(i, f"some words to weigh number {i}", "en", "big" if i % 4 else "small") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mixed = mixing.mix_documents(docs, {"source": {"big": 0.5, "small": 0.5}})
    sampled = {r.source: r["count"] for r in mixed.filter("sampled").groupBy("source").count().collect()}
    assert sampled["big"] / sum(sampled.values()) == pytest.approx(0.5, abs=0.04)
    assert mixing.mix_documents(odd).count() == len(ODD_TEXTS) + 1
    assert mixing.mix_documents(odd.limit(0)).count() == 0


def test_each_of_very_many_sources_keeps_its_target(spark):
    # Sources of few sizes, each with its own leaning towards one of two languages.
    rows = [(f"s{i}", "en" if (j + i) % (2 + i % 3) else "fr", f"word{j} " * 20) for i in range(200) for j in range(2 + i % 7)]
    docs = spark.createDataFrame(rows, "source string, lang string, text string")
    mixed = mixing.mix_documents(docs, {"lang": {"en": 0.5, "fr": 0.5}}).collect()
    share, natural = collections.Counter(), collections.Counter()
    for r in mixed:
        share[r.source] += r.n_tokens * r.weight
        share[r.lang] += r.n_tokens * r.weight
        natural[r.source] += r.n_tokens
    total = sum(r.n_tokens for r in mixed)
    assert share["en"] / total == pytest.approx(0.5, rel=1e-3)
    goals = {s: n ** mixing.TEMPER for s, n in natural.items()}
    for source, goal in goals.items():
        assert share[source] / total == pytest.approx(goal / sum(goals.values()), rel=1e-3)


def test_languages_read_long_words_whole_and_return_runs(spark):
    # Made-up words. The long one has its only telling letters in the middle.
    rows = [(i, " ".join([("tikka ikkan kkati", "olomu mulo lomol")[i % 2]] * 8), ("xx", "yy")[i % 2]) for i in range(80)]
    long_word = "q" * 30 + "olomumulolomol" * 20 + "q" * 30
    mixed = "tikka ikkan 12 kkati tikka ikkan,  olomu mulo lomol olomu mulo"
    rows += [(100, long_word, None), (101, mixed, None), (102, "34", None), (103, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in languages.identify_languages(docs, docs.doc_id < 80, with_runs=True).collect()}
    assert found[100].lang_pred == "yy"
    cut = mixed.index("olomu")
    assert [tuple(r) for r in found[101].runs] == [(0, cut - 2, "xx"), (cut, len(mixed), "yy")]
    assert found[102].runs is None and found[103].runs is None
    assert "".join(languages.split_words(long_word)) == long_word


def test_token_blocks_end_by_their_ids(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 50)
    docs = spark.createDataFrame([(i, "one two three " * 3) for i in range(40)], "doc_id long, text string")
    token_files.write_token_files(docs, str(tmp_path / "ids"))
    longest = len(_ids(["one two three " * 3])[0]) + 1
    sizes = [sum(r.lengths) for r in spark.read.parquet(str(tmp_path / "ids" / "blocks")).collect()]
    assert sum(sizes) == 40 * longest and max(sizes) < 50 + longest


def test_repeated_notices_are_found_among_many_paragraphs(spark):
    # Made-up pages of one host: 100 own paragraphs each, and a notice that all of them share.
    def page(i):
        own = [f"<p>Paragraph {k} of page {i}." for k in range(100)]
        return "<body><div>" + "".join([*own[:50], "<p>All rights belong to the readers.", *own[50:]]) + "</div>"

    pages = spark.createDataFrame([(i, f"https://a.example/{i}", page(i)) for i in range(300)], "page_id long, url string, html string")
    for row in html_text.extract_main_text(pages.repartition(5)).collect():
        assert row.text == "\n".join(f"Paragraph {k} of page {row.page_id}." for k in range(100))


def test_encoder_forgets_rare_words_and_keeps_frequent_ones(monkeypatch):
    """Results stay exact while the cache is cut down again and again; the words are made up for the test."""
    from tokenizers import Tokenizer

    from cobertura.llm import subwords

    monkeypatch.setattr(subwords, "_MAX_CACHED_WORDS", 40)
    plain, encoder = Tokenizer.from_file(subwords.vocabulary_path()), subwords.WordEncoder(subwords.vocabulary_path())
    for n in range(12):
        texts = [f"the forest and the river w{n}x{i} é{i}{n}, of" for i in range(15)]
        ids, lengths = encoder.encode(texts)
        expected = [plain.encode(text, add_special_tokens=False).ids for text in texts]
        assert ids.tolist() == [i for own in expected for i in own] and lengths.tolist() == [len(own) for own in expected]
        assert b"the" in encoder._index and len(encoder._index) <= 80
    encoder._forget()
    assert len(encoder._index) == 10 and {b"the", b"forest", b"river"} <= encoder._index.keys()


def test_encoder_remembers_words_in_little_memory():
    """Every Python process keeps its own words, so a word may take only a few bytes; the words are made up."""
    import tracemalloc

    import pyarrow as pa

    from cobertura.llm import subwords

    encoder = subwords.WordEncoder(vocabulary_path())
    encoder.encode(["the"])
    words = ["".join(chr(97 + n // 26**k % 26) for k in range(4)) for n in range(40_000)]
    in_arrow = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        encoder.encode([" ".join(words)])
        held = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - in_arrow
    finally:
        tracemalloc.stop()
    assert len(encoder._index) >= len(words)
    assert held < 80 * len(words)


def test_encoder_splits_texts_as_the_vocabulary_does():
    """Every character between letters, and quotes, marks, markers and signs in any order; the texts are made up."""
    from cobertura.llm import subwords

    encoder = subwords.WordEncoder(vocabulary_path())
    rng = np.random.default_rng(5)
    parts = ["'", "'s", "'LL", "'re", "'v", "l", "e", "S", "7", "٣", " ", "\n", "\u0301", "É", "İ", "Σ", "ΑΣ", "한", "\u1161", "’", "—",
             "<|endoftext|>", "<|ENDOFTEXT|>", "<|", "|>", "😀", "\0", "\x85", "\x1c", "\u2003", ".", "word"]
    mixed = ["".join(rng.choice(parts, rng.integers(1, 12))) for _ in range(4000)]
    characters = [f"a{chr(c)}b {chr(c)}" for c in range(0x3400) if c] + [None, "", "'", "x'", "x'l"]
    for texts in (mixed, characters):
        ids, lengths = encoder.encode(texts)
        assert [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])] == _ids(texts)
    encoder._kinds = None  # as for a vocabulary with another pattern
    ids, lengths = encoder.encode(mixed)
    assert [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])] == _ids(mixed)


def test_pieces_are_encoded_once_whatever_stands_beside_them():
    """Signs and digits beside known words cost no new encoding; the texts are made up."""
    from cobertura.llm import subwords

    encoder, merged = subwords.WordEncoder(vocabulary_path()), []
    merge = encoder._merge
    encoder._merge = lambda piece: merged.append(piece) or merge(piece)
    texts = [f"forest{a}river{b}" for a in ",.;:-" for b in "!?)*%"]
    ids, lengths = encoder.encode(texts)
    encoder.encode(texts[::-1])
    assert [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])] == _ids(texts)
    assert len(merged) == len(set(merged)) == 12
