"""Main text of web pages as the best-scoring stretch of the page.

Elements that are never part of an article, such as menus, forms, adverts and
reader comments, go first.  In what is left, words score positive and tags negative; tags count with the text that follows
them, so a stretch cannot start behind a tag and leave it out.  A
linear scan finds the contiguous stretch with the highest sum.  The tag weights come from labelled pages, which
mark their own content with one ``article`` element: whenever the scan misses
that element's text, the weights of the tags in between move.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Labelled pages used to fit the weights, the most bytes of one, and passes over them.
LABELLED, LABELLED_BYTES, PASSES = 1000, 1 << 17, 20
#: Score of a tag that mostly stands before an article's own text, and of text-level tags that no labelled page has.
LEAST = -0.01
#: Score of any other tag that no labelled page has, in words; a short title within several containers still counts.
UNKNOWN = -0.2

_ATTRIBUTES = r"""(?:[^>"']|"[^"]*"|'[^']*')*+"""
_MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<(script|style|title|textarea|iframe|noembed|noframes|xmp)(?=[\s/>]){_ATTRIBUTES}>.*?(?:</\1(?=[\s/>])[^>]*>|\Z)"""
    rf"""|<(/?[a-zA-Z][^\s>/]*)({_ATTRIBUTES})>|</?[a-zA-Z!?][^>]*>""", re.S | re.I)
_CLASS = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements that do not end a block of text.
INLINE = set("a abbr b bdi bdo button cite code data dfn em font i img input kbd label mark q s samp select small span strong sub sup svg "
             "time tt u var wbr".split())
#: Elements that make up an article's text.
CONTENT = INLINE | set("article blockquote br dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre table tbody td tfoot th thead tr ul".split())
#: Elements, and words in a class, id or role, that are never part of an article.
ASIDE = set("nav footer aside form button select menu dialog noscript template svg".split())
_ASIDE_CLASS = re.compile(r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|disqus\w*|footer|menu|nav\w*|newsletter|notice|"
                          r"popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?:[-_].*)?", re.I)
#: A header belongs to the site unless it lies in one of these.
_HEADER_CLASS = re.compile(r"(?:site|page|top|global)?[-_]?header|masthead", re.I)
SECTIONS = ("article", "main", "section")


class Part(NamedTuple):
    """A tag or a text.  kind: a tag's name and first class, such as "div.note"; "" for a text.  role: "aside", "header" or ""."""

    kind: str
    name: str
    text: str
    role: str = ""


def split_page(page: str) -> list[Part]:
    """Tags and the texts between them, without comments, scripts, styles and the title."""
    out, at = [], 0
    for m in _MARKUP.finditer(page):
        if m.start() > at:
            out.append(Part("", "", page[at:m.start()]))
        if m[2]:
            name = m[2].lower()
            marks = [w.lower() for found in _CLASS.findall(m[3]) for w in "".join(found).split()] if "=" in m[3] else []
            role = ""
            if name in ASIDE or (name not in ("html", "body") and any(map(_ASIDE_CLASS.fullmatch, marks))):
                role = "aside"
            elif name == "header" or any(map(_HEADER_CLASS.fullmatch, marks)):
                role = "header"
            if not (name == "svg" and m[3].endswith("/")):  # an empty element of its own
                out.append(Part(f"{name}.{marks[0]}" if marks else name, name, "", role))
        at = m.end()
    if at < len(page):
        out.append(Part("", "", page[at:]))
    return out


def without_asides(parts: list[Part]) -> list[Part]:
    """Leave out the elements that are never part of an article; a single tag named "gone" stands for each.

    An element that is never closed stays, as does one around all articles of the page, such as a form
    around the whole page.  A header stays if it lies in an article or another section.
    """
    opened: dict[str, list[int]] = {}
    ends, articles, sections = {}, [0], [0]  # running numbers of articles so far, and of sections that are open
    for i, part in enumerate(parts):
        articles.append(articles[-1] + (part.name == "article"))
        sections.append(sections[-1] + (part.name in SECTIONS) - (part.name[:1] == "/" and part.name[1:] in SECTIONS))
        if part.name[:1] == "/":
            if opened.get(part.name[1:]):
                ends[opened[part.name[1:]].pop()] = i
        elif part.name:
            opened.setdefault(part.name, []).append(i)
    out, i = [], 0
    while i < len(parts):
        part, end = parts[i], ends.get(i)
        whole = end is not None and 0 < articles[-1] == articles[end] - articles[i]
        if part.role and end is not None and not whole and (part.role == "aside" or sections[i] <= 0):
            out.append(Part("gone", part.name, ""))
            i = end
        else:
            out.append(part)
        i += 1
    return out


def scores(parts: list[Part], weights: dict[str, float]) -> list[float | None]:
    """None for a tag; for a text its words and the weights of the tags since the text before it."""
    out, tags = [], 0.0
    for part in parts:
        if part.kind:
            usual = LEAST if part.name.lstrip("/") in CONTENT else UNKNOWN
            tags += weights.get(part.kind, weights.get(part.name, usual))
            out.append(None)
        elif words := len(part.text.split()):
            out.append(words + tags)
            tags = 0.0
        else:
            out.append(None)
    return out


def best_stretch(values: list[float | None]) -> tuple[int, int]:
    """Start and end of the contiguous stretch with the highest sum, the first one of several; it has a text if the page has."""
    best, start, end, total, begin = float("-inf"), 0, 0, 0.0, 0
    for i, v in enumerate(values):
        if v is None:
            continue
        if total <= 0:
            total, begin = 0.0, i
        total += v
        if total > best:
            best, start, end = total, begin, i + 1
    return start, end


def fit_weights(pages: list[str]) -> dict[str, float]:
    """Tag weights under which the best stretch of each page is the content of its only article element."""
    labelled = []
    for page in pages:
        parts = without_asides(split_page(page))
        names = [part.name for part in parts]
        if names.count("article") == 1 and names.count("/article") == 1:
            labelled.append((parts, names.index("article") + 1, names.index("/article")))
    inside_more: dict[str, int] = {}
    for parts, first, last in labelled:
        tags = []
        for i, (kind, _, text, _) in enumerate(parts):
            if kind:
                tags.append(kind)
            elif text.strip():
                for t in tags:
                    inside_more[t] = inside_more.get(t, 0) + (1 if first <= i < last else -1)
                tags = []
    weights = {t: LEAST if n > 0 else -1.0 for t, n in inside_more.items()}
    for _ in range(PASSES):
        missed = 0
        for parts, first, last in labelled:
            start, end = best_stretch(scores(parts, weights))
            wrong, tags = False, []
            for i, (kind, _, text, _) in enumerate(parts):
                if kind:
                    tags.append(kind)
                elif text.strip():
                    inside = first <= i < last
                    if inside != (start <= i < end):
                        wrong = True
                        for t in tags:
                            if inside_more[t] <= 0:
                                weights[t] = min(LEAST, weights[t] + 0.5) if inside else weights[t] - 1.0
                    tags = []
            missed += wrong
        if not missed:
            break
    return weights


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The text of the best stretch: references decoded, white space as single spaces."""
    parts = without_asides(split_page(page or ""))
    start, end = best_stretch(scores(parts, weights))
    pieces = [p.text if not p.kind else "" if p.name.lstrip("/") in INLINE else " " for p in parts[start:end]]
    return " ".join(html.unescape("".join(pieces)).split())


def extract(pages: DataFrame, keep: list[str], page: str = "html") -> DataFrame:
    """Columns ``keep`` with text and n_chars, the main text of each whole page.

    NULL, an empty page and one without words give empty text.  Pages of any length are read whole, repeated rows
    give a row each, and an empty table gives an empty result.  The weights come from at most ``LABELLED`` pages, chosen by a hash.
    """
    usable = F.contains(page, F.lit("</article>")) & (F.octet_length(page) <= LABELLED_BYTES)
    labelled = pages.where(usable).select(page).orderBy(F.xxhash64(page)).limit(LABELLED).collect()
    weights = fit_weights([r[0] for r in labelled])
    schema = pages.select(*keep).schema.add("text", "string").add("n_chars", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                texts = [main_text(p.as_py(), weights) for p in part.column("_page")]
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in range(len(keep))] + [pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    names=[*keep, "text", "n_chars"])

    return pages.select(*keep, F.col(page).alias("_page")).mapInArrow(run, schema)


def page_report(spark: SparkSession, folder: str) -> DataFrame:
    """page_id, url, text and n_chars of every page."""
    return extract(spark.read.parquet(f"{folder}/pages.parquet"), ["page_id", "url"])
