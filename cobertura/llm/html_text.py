"""Main text of web pages, with templates learned by aligning the pages of a host."""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobertura.sources.tables import read_table

#: A text at one place of the template is part of it if over this share of a host's pages have it there,
TEMPLATE_SHARE = 0.5
#: and at least so many pages do.
TEMPLATE_PAGES = 5
#: A place keeps as many texts as so many of its pages hold there, however long they are. Any text
#: on over 1/64 of the pages is sure to be among them, counted on at most 1/64 of the pages too few.
_PAGES_PER_PLACE = 64
#: Pages of one host are spread over so many keys when templates are joined to them.
_SPREAD = 64
_MERGE_FAN_IN = 64
#: Elements nested deeper belong to the place around them, so that trees stay shallow.
DEEPEST_PLACE = 200

# A tag ends at ">", or where the next one starts if it is never closed. A quote without a
# partner is an ordinary character. Nothing is given back, so long broken pages stay cheap.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|"
    r"<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|(?=<)|\Z)", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))", re.I)
_RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "del", "dfn", "em", "font", "i", "ins", "kbd",
           "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
# A start tag on the left ends open elements named on the right, up to the nearest container.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
         "th": {"td", "th"}, "option": {"option"}}
_CONTAINERS = {"ul", "ol", "dl", "table", "select", "div", "section", "article", "main", "body", "td", "th", "li", "blockquote"}
_MAIN = {"article", "main"}
# These hold the article, whatever their names say about the layout.
_NEVER_ASIDE = {"html", "body"} | _MAIN
# Parts of a page that are never its article, by element and by words in class, id or role.
_ASIDE_ELEMENTS = {"head", "nav", "footer", "aside", "button", "select", "dialog", "menu"} | _RAW
_ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|gdpr|notices?|alert|popup|modal|"
    r"newsletter|subscribe|signup|login|search|nav\w*|menu|breadcrumbs?|sidebar|widget|complementary|footer|copyright|"
    r"share|sharing|social|related|recommended|comments?|replies|respond|disqus|masthead|contentinfo)(?:$|[\s_-])", re.I)
_COMMENT = re.compile(r"(?:^|[\s_-])comment(?:$|[\s_-])", re.I)
# Within a part left out by name an article is still read; within one left out by its element nothing is.
_BY_NAME, _BY_ELEMENT = 1, 2


@dataclass
class Place:
    """A place in a page or template: its label, the texts seen there, and the places in it.

    ``seen`` counts all texts of all its pages, also those that are no longer kept.
    """

    label: str
    pages: int = 1
    seen: int = 0
    texts: dict[str, int] = field(default_factory=dict)
    inside: list[Place] = field(default_factory=list)

    def as_list(self) -> list:
        return [self.label, self.pages, self.seen, self.texts, [p.as_list() for p in self.inside]]

    @classmethod
    def from_list(cls, value: list) -> Place:
        return cls(*value[:4], [cls.from_list(v) for v in value[4]])


def read_page(source: str | None) -> tuple[Place, list[tuple[str, bool, str]]]:
    """The page as a tree, and its blocks of text as (path, whether in an article, text).

    Menus, forms, adverts and the like are left out by element and name, but not an article
    within a form or an element with such a name, unless it is a reader's comment. Neighbours with
    the same label are one place, so that a run of paragraphs is one slot of a template.
    """
    source = source or ""
    root = Place("page")
    stack = [("", root, "", 0, False)]  # tag, place, path, skipped, in an article
    blocks, parts = [], []

    def flush() -> None:
        text = " ".join("".join(parts).split())
        parts.clear()
        if text:
            _, place, path, _, main = stack[-1]
            place.texts[text] = 1
            place.seen = len(place.texts)
            blocks.append((path, main, text))

    at = 0
    while True:
        token = _TOKEN.search(source, at)
        if not stack[-1][3]:
            text = source[at:token.start() if token else len(source)]
            parts.append(html.unescape(text) if "&" in text else text)
        if not token:
            break
        at = token.end()
        if not token[2]:
            continue
        tag, closing = token[2].lower(), bool(token[1])
        if tag == "br" or tag == "wbr":
            parts.append(" " if tag == "br" else "")
            continue
        if tag not in _INLINE:
            flush()
        if closing:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            # A stray end tag of an inline element doesn't close the blocks around it.
            if depth and not (tag in _INLINE and any(s[0] not in _INLINE for s in stack[depth:])):
                del stack[depth:]
            continue
        if tag in _VOID:
            continue
        names = " ".join(filter(None, (x for m in _NAMES.findall(token[3]) for x in m))) if "=" in token[3] else ""
        if tag in _RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(source, at)
            at = end.end() if end else len(source)
            continue
        if tag not in _INLINE:
            ends = _ENDS.get(tag, set())
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == "p" or stack[i][0] in ends:
                    del stack[i:]
                    break
                if stack[i][0] in _CONTAINERS:
                    break
        _, place, path, skipped, main = stack[-1]
        if tag in _ASIDE_ELEMENTS or (tag == "header" and not main):
            skipped = _BY_ELEMENT
        elif skipped != _BY_ELEMENT and tag in _NEVER_ASIDE:
            skipped = _BY_ELEMENT if skipped and _COMMENT.search(names) else 0
        elif not skipped and (tag == "form" or (names and _ASIDE_NAMES.search(names))):
            skipped = _BY_NAME
        if tag not in _INLINE and not skipped and len(stack) < DEEPEST_PLACE:
            label = f"{tag}.{names}" if names else tag
            if not place.inside or place.inside[-1].label != label:
                place.inside.append(Place(label))
            place, path = place.inside[-1], f"{path}/{label}"
        stack.append((tag, place, path, skipped, main or tag in _MAIN))
    flush()
    return root, blocks


def _alike(a: Place, b: Place) -> int:
    """Simple tree matching: the most places of two trees that pair up in order, level by level."""
    return 0 if a.label != b.label else 1 + _align(a.inside, b.inside)[-1][-1]


def _align(left: list[Place], right: list[Place]) -> list[list[int]]:
    best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, a in enumerate(left, 1):
        for j, b in enumerate(right, 1):
            best[i][j] = max(best[i - 1][j], best[i][j - 1], best[i - 1][j - 1] + _alike(a, b))
    return best


def merge(a: Place, b: Place) -> Place:
    """One template for the pages of two: matched places add up, others stay side by side."""
    texts = dict(a.texts)
    for text, n in b.texts.items():
        texts[text] = texts.get(text, 0) + n
    pages, seen = a.pages + b.pages, a.seen + b.seen
    most = -(-_PAGES_PER_PLACE * seen // pages)
    if len(texts) > most:
        # Lower all counts alike until few texts remain: frequent ones always do.
        lost = sorted(texts.values(), reverse=True)[most]
        texts = {t: n - lost for t, n in texts.items() if n > lost}
    inside: list[Place] = []
    if [p.label for p in a.inside] == [p.label for p in b.inside]:
        inside = [merge(x, y) for x, y in zip(a.inside, b.inside, strict=True)]
    else:
        best, i, j = _align(a.inside, b.inside), len(a.inside), len(b.inside)
        while i or j:
            if i and best[i][j] == best[i - 1][j]:
                i -= 1
                inside.append(a.inside[i])
            elif j and best[i][j] == best[i][j - 1]:
                j -= 1
                inside.append(b.inside[j])
            else:
                i, j = i - 1, j - 1
                inside.append(merge(a.inside[i], b.inside[j]))
        inside.reverse()
    # Places on a vanishing share of the pages can't hold template text.
    inside = [p for p in inside if p.pages * _PAGES_PER_PLACE >= pages]
    return Place(a.label, pages, seen, texts, inside)


def _key(path: str, text: str) -> str:
    import xxhash

    return xxhash.xxh64_hexdigest(f"{path}\n{text}")


def constant_texts(template: Place) -> list[str]:
    """Keys of the texts that stay the same at their place on most pages of the host."""
    least, found = max(TEMPLATE_PAGES, TEMPLATE_SHARE * template.pages), []

    def visit(place: Place, path: str) -> None:
        found.extend(key for key, n in place.texts.items() if n >= least)
        for inner in place.inside:
            visit(inner, f"{path}/{inner.label}")

    visit(template, "")
    return found


def _keyed(place: Place, path: str = "") -> Place:
    """The same tree with keys in place of texts."""
    return Place(place.label, place.pages, place.seen, {_key(path, t): n for t, n in place.texts.items()},
                 [_keyed(p, f"{path}/{p.label}") for p in place.inside])


def host_templates(pages: DataFrame) -> DataFrame:
    """Rows (host, constants) for hosts whose pages (host, html) share a template with text.

    Every task merges the pages it reads into one small template per host; these are
    merged in two more steps, so no task ever holds all pages of a host.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Place] = {}
        part = TaskContext.get().partitionId()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "host": pa.array(list(found), pa.string()), "part": pa.array([part] * len(found), pa.int64()),
                "template": pa.array([json.dumps(p.as_list()) for p in found.values()], pa.string())})

        for batch in batches:
            for host, source in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
                tree = _keyed(read_page(source)[0])
                found[host] = merge(found[host], tree) if host in found else tree
            if len(found) > 20_000:
                yield rows()
                found = {}
        yield rows()

    def combine(group: pd.DataFrame) -> pd.DataFrame:
        trees = [Place.from_list(json.loads(t)) for t in group["template"]]
        merged = trees[0]
        for tree in trees[1:]:
            merged = merge(merged, tree)
        return pd.DataFrame({"host": group["host"][:1], "template": [json.dumps(merged.as_list())]})

    def constants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [constant_texts(Place.from_list(json.loads(t))) for t in batch.column("template").to_pylist()]
            yield pa.RecordBatch.from_pydict({"host": batch.column("host"), "constants": pa.array(texts, pa.list_(pa.string()))})

    partial = pages.select("host", "html").mapInArrow(read, "host string, part long, template string")
    partial = partial.groupBy("host", (F.col("part") % _MERGE_FAN_IN).alias("part")).applyInPandas(combine, "host string, template string")
    merged = partial.groupBy("host").applyInPandas(combine, "host string, template string")
    return merged.mapInArrow(constants, "host string, constants array<string>").filter(F.size("constants") > 0)


def main_text(source: str | None, constants: set[str]) -> str:
    """The article of a page: its varying blocks, joined by line breaks.

    Blocks within ``article`` or ``main`` are taken if there are any, else all. If most
    of a page's text is constant, its pages are copies of each other and not a template
    around something else, so the text is kept.
    """
    blocks = read_page(source)[1]
    inner = [b for b in blocks if b[1]] or blocks
    varying = [b for b in inner if _key(b[0], b[2]) not in constants] if constants else inner
    if 2 * sum(len(b[2]) for b in varying) < sum(len(b[2]) for b in inner):
        varying = inner
    return "\n".join(b[2] for b in varying)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every row of ``pages`` (page_id, url, html).

    Returns page_id, url, text and n_chars. Menus, adverts, forms and other parts that
    say what they are go by element and name; text that most pages of the host repeat at
    the same place of the template goes too. A null or empty page gives an empty text,
    pages without a host are taken as one host, repeated rows are each returned, other
    columns are ignored, and an empty table gives no rows.
    """
    rows = pages.select(F.col("page_id"), F.col("url").cast("string"), F.col("html").cast("string"),
                        F.lower(F.regexp_extract(F.coalesce(F.col("url").cast("string"), F.lit("")),
                                                 r"^\w+://([^/?#]+)", 1)).alias("host"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(source.as_py(), set(known.as_py() or ())) for source, known in
                     zip(batch.column("html"), batch.column("constants"), strict=True)]
            yield pa.RecordBatch.from_pydict({
                "page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(texts, pa.string()),
                "n_chars": pa.array([len(t) for t in texts], pa.int64())})

    # A host may hold a third of all pages, so its small template is repeated for every key.
    templates = host_templates(rows).withColumn("spread", F.explode(F.sequence(F.lit(0), F.lit(_SPREAD - 1))))
    spread = rows.withColumn("spread", F.pmod(F.xxhash64("page_id", "url"), F.lit(_SPREAD)).cast("int"))
    id_type = pages.schema["page_id"].dataType.simpleString()
    return spread.join(templates, ["host", "spread"], "left").mapInArrow(
        extract, f"page_id {id_type}, url string, text string, n_chars long")


def corpus_main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every crawled page."""
    return extract_main_text(read_table(spark, root, "pages"))
