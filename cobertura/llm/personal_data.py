"""Personal data and the terms that give it away, found and removed with SQL functions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cobertura.llm.components import groups_by_key
from cobertura.llm.tables import stored
from cobertura.sources.tables import read_table

# A match starts where the one before ended or where a run of its first characters
# starts, and runs are never given back: long runs without a match stay cheap.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE}
TERM = "term"

_BYTE = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"
#: Characters on either side of an entity whose words may reveal it.
CONTEXT_CHARS = 100
MIN_TERM_CHARS = 4
#: A term must be near an entity in so many different documents before it counts.
MIN_DOCUMENTS = 3
#: Share of an entity's information that a term may give away.
MAX_DISCLOSURE = 0.8
#: Near copies are found by so many keys of a text, each of its so many lowest hashes of three words.
COPY_KEYS = 4
COPY_KEY_HASHES = 12
_MATCH_BLOCK = 64
_SPANS = "array<struct<kind: string, start: long, end: long, value: string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    n = F.length(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, n - i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.length(_digits(value)).between(13, 19), _luhn(_digits(value))).otherwise(F.lit(False))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _may_hold(kind: str, text: Column) -> Column:
    """A quick test that no text with a match of the kind fails, so that most texts are spared the search."""
    if kind == "email":
        return text.contains("@")
    if kind == "ip":
        return text.rlike(r"\.[0-9]++\.")
    if kind == "phone":
        return text.contains("+")
    return F.lit(True)


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value computed once: a lambda's argument isn't computed again for each element."""
    return F.transform(F.array(value), use)[0]


def _spans(text: Column, pattern: Column, kind: str, valid) -> Column:
    """Matches of a pattern as (kind, start, end, value), in code points, end exclusive.

    Matches and the text between them alternate, so their lengths add up to positions.
    Adding to an array copies it, so matches are taken in short blocks whose starts are
    summed up first: the work stays in proportion to a text with very many matches.
    """
    none = F.array().cast(_SPANS)

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["value"])
        one = F.array(F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), pair["value"].alias("value")))
        keep = F.when(valid(pair["value"]), F.concat(state["spans"], one)).otherwise(state["spans"])
        return F.struct(end.cast("long").alias("at"), keep.alias("spans"))

    def in_block(block: Column, start: Column) -> Column:
        return F.aggregate(block, F.struct(start.alias("at"), none.alias("spans")), step, lambda s: s["spans"])

    def in_blocks(blocks: Column) -> Column:
        sizes = F.transform(blocks, lambda block: F.aggregate(
            block, F.lit(0).cast("long"), lambda n, pair: n + F.length(pair["gap"]) + F.length(pair["value"])))
        starts = F.aggregate(sizes, F.array(F.lit(0).cast("long")), lambda all, n: F.concat(all, F.array(F.element_at(all, -1) + n)))
        return F.flatten(F.zip_with(blocks, F.slice(starts, 1, F.size(blocks)), in_block))

    def cut(pairs: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor((F.size(pairs) - 1) / _MATCH_BLOCK).cast("int"))
        return F.transform(numbers, lambda i: F.slice(pairs, i * _MATCH_BLOCK + 1, F.lit(_MATCH_BLOCK)))

    def placed(found: Column) -> Column:
        between = F.slice(F.split(text, pattern, -1), 1, F.size(found))
        pairs = F.zip_with(found, between, lambda v, g: F.struct(v.alias("value"), g.alias("gap")))
        return F.when(F.size(found) > 0, _once(_once(pairs, cut), in_blocks)).otherwise(none)

    return _once(F.regexp_extract_all(text, pattern, F.lit(0)), placed)


def base_spans(text: Column) -> Column:
    """All e-mail addresses, IP addresses, payment cards and phone numbers of a text."""
    return F.concat(*[
        F.when(_may_hold(kind, text), _spans(text, F.lit(pattern), kind, lambda v, k=kind: _valid(k, v))).otherwise(F.array().cast(_SPANS))
        for kind, pattern in KINDS.items()])


def _copy_keys(text: Column) -> Column:
    """Keys of a text, of which near copies are likely to share one."""

    def key(runs: Column, number: Column) -> Column:
        return F.xxhash64(number, F.slice(F.sort_array(F.transform(runs, lambda run: F.xxhash64(run, number))), 1, COPY_KEY_HASHES))

    def keys(runs: Column) -> Column:
        return F.transform(F.array(*map(F.lit, range(COPY_KEYS))), lambda number: key(runs, number))

    runs = _once(F.split(F.lower(F.trim(text)), r"[\x20\x09-\x0D]+"), lambda words: F.transform(
        words, lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2))))
    return _once(runs, keys)


def _long_words(text: Column) -> Column:
    """The different words of a text that are long enough for a term, in lower case, from first letter to last."""
    word = r"\p{L}" + r"\S" * (MIN_TERM_CHARS - 3) + r"\S+\p{L}"
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(word), F.lit(0)))


def revealing_terms(mentioned: DataFrame, docs: DataFrame) -> DataFrame:
    """Terms (row, term) that reveal an entity of their own document.

    ``mentioned`` has the row, text and spans of documents with entities. A term near an
    entity gives away PMI(term, entity) / IC(entity) of it, from document counts over
    ``docs``: 1 if it never occurs without the entity, about 0 if it is unrelated. Only
    pairs seen in several documents count. Near copies are one document in every count, so
    that they are neither evidence nor hide it.
    """
    text, words = F.col("text"), lambda value: F.split(value, r"[\x20\x09-\x0D]+")

    def mention(span: Column) -> Column:
        entity = F.when(span["kind"] == "email", F.lower(span["value"])).otherwise(_digits(span["value"]))
        before = F.substring(text, F.greatest(F.lit(1), span["start"] - CONTEXT_CHARS + 1).cast("int"),
                             F.least(F.lit(CONTEXT_CHARS), span["start"]).cast("int"))
        after = F.substring(text, (span["end"] + 1).cast("int"), F.lit(CONTEXT_CHARS))
        # The outermost words may be cut, and words with digits or signs may be part of an entity.
        near = F.concat(F.slice(words(before), 2, CONTEXT_CHARS), F.reverse(F.slice(F.reverse(words(after)), 2, CONTEXT_CHARS)))
        near = F.transform(near, lambda w: F.regexp_replace(F.lower(w), r"^[^\p{L}]+|[^\p{L}]+$", ""))
        terms = F.array_distinct(F.filter(near, lambda w: w.rlike(r"^[\p{L}'-]+$") & (F.length(w) >= MIN_TERM_CHARS)))
        return F.struct(entity.alias("entity"), terms.alias("terms"))

    docs = docs.select(F.coalesce("text", F.lit("")).alias("text")).withColumn("content", F.xxhash64("text"))
    copies = groups_by_key(docs.select(F.col("content").alias("node"), F.explode(_copy_keys(text)).alias("key")))

    def grouped(rows: DataFrame) -> DataFrame:
        """``rows`` with the group of near copies that their content belongs to."""
        return rows.join(copies, F.col("content") == F.col("node"), "left").withColumn(
            "group", F.coalesce("root", "content")).drop("content", "node", "root")

    # Mentions are reduced to entity and terms before each gets a row, so that no row repeats the text.
    mentions = stored(grouped(mentioned.select("row", F.xxhash64("text").alias("content"), F.explode(
        F.transform("spans", mention)).alias("mention")).select("row", "content", "mention.*")), "mentions")
    different = F.countDistinct("group")
    entities = mentions.groupBy("entity").agg(different.alias("entity_docs")).filter(F.col("entity_docs") >= MIN_DOCUMENTS)
    near_terms = mentions.join(entities, "entity").withColumn("term", F.explode("terms")).drop("terms")
    n_docs = grouped(docs.select("content").distinct()).select("group").distinct().count()

    def disclosing(pairs: DataFrame, term_docs: str) -> DataFrame:
        """Pairs whose term gives away enough, if it occurs in ``term_docs`` documents."""
        shared = F.log(n_docs * F.col("together") / (F.col("entity_docs") * F.greatest(term_docs, "together")))
        return pairs.filter(shared >= MAX_DISCLOSURE * F.log(n_docs / F.col("entity_docs")))

    # A term is in no fewer documents than have it near some entity. Pairs that fail even
    # with that number are dropped before the corpus is searched for their terms.
    near_any = mentions.select("group", F.explode("terms").alias("term")).groupBy("term").agg(different.alias("near_docs"))
    pairs = near_terms.groupBy("entity", "term", "entity_docs").agg(different.alias("together")).filter(
        F.col("together") >= MIN_DOCUMENTS)
    pairs = stored(disclosing(pairs.join(near_any, "term"), "near_docs"), "term-pairs")
    if pairs.isEmpty():
        return mentioned.select("row", F.lit("").alias("term")).limit(0)
    found = docs.select("content", F.explode(_long_words(text)).alias("term")).join(
        pairs.select("term").distinct(), "term", "left_semi")
    counts = grouped(found.distinct()).groupBy("term").agg(different.alias("term_docs"))
    revealing = disclosing(pairs.join(counts, "term"), "term_docs")
    return near_terms.join(revealing.select("entity", "term"), ["entity", "term"]).select("row", "term").distinct()


def find_personal_data(docs: DataFrame) -> DataFrame:
    """All rows of ``docs`` as a ``document`` struct, with their ``spans`` of personal data.

    Spans are (kind, start, end, value): the four base kinds, then kind ``term`` for
    words that reveal an entity of the document (see ``revealing_terms``). A null text
    counts as empty and has none. Repeated rows are all kept, and columns of any name
    stay inside ``document``. An empty table gives no rows.
    """
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")).withColumn(
        "spans", base_spans(F.coalesce(F.col("document.text").cast("string"), F.lit(""))))
    some = stored(found.filter(F.size("spans") > 0).withColumn("row", F.monotonically_increasing_id()), "personal-data")
    terms = revealing_terms(some.select("row", "document.text", "spans"), docs.select(F.col("text").cast("string")))
    quoted = F.concat(F.lit(r"(?iu)(?<![\p{L}])\Q"), F.col("term"), F.lit(r"\E(?![\p{L}])"))
    term_spans = (some.select("row", "document.text").join(terms, "row")
                  .select("row", F.explode(_spans(F.col("text"), quoted, TERM, lambda v: F.lit(True))).alias("span"))
                  .groupBy("row").agg(F.array_sort(F.collect_set("span")).alias("terms")))
    none = F.array().cast(_SPANS)
    joined = some.join(term_spans, "row", "left").select("document", F.concat("spans", F.coalesce("terms", none)).alias("spans"))
    # Selecting the column itself would search these texts a second time, after the filter.
    return found.filter(F.size("spans") == 0).select("document", none.alias("spans")).unionByName(joined)


def remove_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data generalised to its kind, such as ``<email>``, and revealing terms removed."""
    text = F.col("document.text").cast("string")
    in_order = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        label = F.when(span["kind"] == TERM, "").otherwise(F.concat(F.lit("<"), span["kind"], F.lit(">")))
        return F.when(span["start"] >= state["at"], F.struct(span["end"].alias("at"), F.concat(state["out"], gap, label).alias("out"))
                      ).otherwise(F.struct(F.greatest(state["at"], span["end"]).alias("at"), state["out"].alias("out")))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    clean = F.aggregate(in_order, start, step, lambda s: F.concat(s["out"], F.substring(text, (s["at"] + 1).cast("int"), F.length(text))))
    cleaned = F.when(F.size("spans") > 0, clean).otherwise(text)
    return find_personal_data(docs).withColumn("clean", cleaned).select(
        *[F.col("clean").alias(c) if c == "text" else F.col(f"document.`{c}`") for c in docs.columns])


def corpus_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of the whole corpus: counts per kind, the spans, and a digest of the base ones."""
    found = find_personal_data(read_table(spark, root, "documents").select("doc_id", "text"))
    listed = F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    base = F.filter(listed, lambda s: ~s.startswith(f"{TERM}:"))
    counts = [F.size(F.array_remove(F.col("spans.kind"), kind)) for kind in KINDS]
    counts = [(F.size("spans") - n).cast("long").alias(f"n_{kind}") for kind, n in zip(KINDS, counts, strict=True)]
    return found.select("document.doc_id", *counts, F.sha2(F.concat_ws(",", base), 256).alias("base_sha256"),
                        F.concat_ws(",", listed).alias("spans"))
