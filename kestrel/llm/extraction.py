"""Main text of web pages: the best-scoring contiguous region, with token weights learned from marked-up pages."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.tables import read_table

#: Pages with a marked article from which weights are learned, drawn evenly by a hash of their ids.
FITTED_PAGES = 2000
#: Cost of a tag that never stands in an article, in words.
TAG_COST = 40.0

#: Cost of a tag of a set-aside element: its text is left out anyway, so an article may run on after it.
ASIDE_COST = 0.25

#: Elements whose content is never running text of a page.
ASIDE_ELEMENTS = frozenset("""nav header footer aside button select option dialog menu iframe object svg canvas
    noscript template title""".split())
#: Words in a class, id or role that mark menus, notices, adverts, comments and the like, or a wrapper around one and the article.
ASIDE_WORDS = frozenset("""ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent
    cookie cookies copyright disclaimer disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice
    pagination pager popup promo promotion promoted related replies reply respond search share sharing sidebar signup
    social sponsor sponsored subscribe subscription toolbar widget""".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span
    strike strong sub sup time tt u var wbr img""".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
ARTICLE = frozenset(("article", "main"))
#: Words in marked elements count so much when no article element tells whether the mark is that of a wrapper.
MARKED_SHARE = 0.1

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)                                     # a markup comment
    |<(script|style|textarea)\b.*?(?:</\1\s*>|\Z)                             # content that is not markup
    |<(/?)([a-z][^\s>/]*)((?:[^>"']|"[^"]*"|'[^']*')*)>                       # a tag
    |<[!?/a-z][^>]*(?:>|\Z)                                                   # a declaration or a broken tag
    |[^<]+|<""", re.S | re.I | re.X)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


def _mark(name: str, attributes: str) -> str:
    """The first class, id or role of an element that has one of ``ASIDE_WORDS``, or an empty text.

    Forms are marked too: some hold a few fields, others a whole page.
    """
    if name == "form":
        return name
    if name in ("html", "body") or name in ARTICLE or not attributes:
        return ""
    return next((own.lower() for names in _NAMES.findall(attributes) for own in "".join(names).split()
                 if not ASIDE_WORDS.isdisjoint(re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", own).lower()))), "")


@dataclass(frozen=True, eq=False, slots=True)
class Mark:
    """A marked element, known by its ``name`` from ``_mark``, and the marked element around it."""

    name: str
    around: Mark | None


class Element(NamedTuple):
    """An open element and what holds for the texts in it."""

    name: str
    block: str  #: the nearest element that is not ``INLINE``, maybe itself
    in_article: bool
    aside: bool
    mark: Mark | None


class Token(NamedTuple):
    """A tag or text of a page, and where it stands."""

    feature: str  #: a tag's name, or the block element around a text
    text: str  #: empty for a tag
    in_article: bool
    aside: bool  #: in one of ``ASIDE_ELEMENTS``
    mark: Mark | None  #: the nearest marked element around it


def tokens(page: str) -> Iterator[Token]:
    """Tags and texts of a page in order. Unclosed elements end with the one around them."""
    opened = [Element("", "", False, False, None)]
    names: Counter = Counter()
    for match in _TOKEN.finditer(page):
        token, around = match[0], opened[-1]
        name = (match[3] or "").lower()
        if not name:
            if token[0] != "<" or token == "<":
                yield Token(f"text {around.block}", token, *around[2:])
            continue
        if match[2]:
            while names[name]:
                around = opened.pop()
                names[around.name] -= 1
                if around.name == name:
                    break
            yield Token(f"/{name}", "", around.in_article and name not in ARTICLE, around.aside, around.mark)
            continue
        if name in ("p", "li") and around.name == name:
            opened.pop()
            names[name] -= 1
            around = opened[-1]
        aside = around.aside or name in ASIDE_ELEMENTS and not (name == "header" and around.in_article)
        own = _mark(name, match[4])
        mark = Mark(own, around.mark) if own else around.mark
        yield Token(name, "", around.in_article, aside, mark)
        if name not in VOID and not match[4].endswith("/"):
            names[name] += 1
            opened.append(Element(name, around.block if name in INLINE else name,
                                  around.in_article or name in ARTICLE and not aside, aside, mark))


def _depths(found: list[Token], weights: dict[str, float]) -> tuple[list[int], int | None]:
    """Marks around each token, without those learned to be around articles; and the fewest around an article element."""
    known: dict[Mark | None, int] = {None: 0}
    for token in found:  # the tag of a marked element comes before all that is in it
        if token.mark not in known:
            known[token.mark] = known[token.mark.around] + (weights.get(f"class {token.mark.name}", 0.0) <= 0.5)
    depths = [known[token.mark] for token in found]
    return depths, min((depth for token, depth in zip(found, depths) if token.feature in ARTICLE and not token.aside), default=None)


def token_counts(page: str) -> Counter:
    """How often each feature stands inside and outside the page's marked article; texts count by words.

    Features of what is set aside end with an exclamation mark. Marks are features too, which count the words in them.
    """
    counts: Counter = Counter()
    marked: dict[Mark, list[int]] = {}  # words outside and inside of the article, in the order of the elements
    found = list(tokens(page))
    depths, wrappers = _depths(found, {})
    for (feature, text, in_article, aside, mark), depth in zip(found, depths):
        aside = aside or depth > (wrappers or 0)
        number = len(text.split()) if text else not feature.startswith("text")
        counts[feature + "!" * aside, in_article and not aside] += number
        if mark:
            marked.setdefault(mark, [0, 0])[in_article and not aside] += number if text else 0
    for mark, words in reversed(marked.items()):
        for inside, number in enumerate(words):
            counts[f"class {mark.name}", bool(inside)] += number
            if mark.around:
                marked[mark.around][inside] += number
    return counts


def weight(feature: str, inside: float, outside: float) -> float:
    """Score of a word, a tag or a mark, from how often it stands inside and outside of articles.

    Words score up to 1, those rarely in articles nothing; tags cost up to ``TAG_COST``. Ten tokens' worth of prior
    knowledge stand in for features not met in a marked page. A mark's score is the share of its words that are in articles.
    """
    prior = 0.02 if feature.endswith("!") or feature.startswith("class ") else 0.98
    share = (inside + 10 * prior) / (inside + outside + 10)
    if feature.startswith("class "):
        return share
    if feature.startswith("text "):
        return share if share > 0.5 else 0.0
    if feature.endswith("!"):
        return -ASIDE_COST
    return -TAG_COST * (1 - share) if share < 0.5 else -0.2 * (1 - share) - 1e-6


def _best_region(found: list[Token], asides: list[bool], weights: dict[str, float]) -> tuple[float, int, int]:
    """Score, begin and end of the contiguous region whose words and tags have the largest sum."""
    best, total, begin, region = 0.0, 0.0, 0, (0, 0)
    for i, ((feature, text, *_), aside) in enumerate(zip(found, asides)):
        if aside:
            feature += "!"
        score = weights.get(feature)
        if score is None:
            score = weights[feature] = weight(feature, 0, 0)
        if text:
            score *= len(text.split())
        if total <= 0:
            total, begin = 0.0, i
        total += score
        if total > best:
            best, region = total, (begin, i + 1)
    return best, *region


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """Text of the contiguous region whose words and tags have the largest sum, without what is set aside in it.

    Marked elements are set aside, but for wrappers: those around every article element of the page, or, if it has none,
    those that hold so much more text than there is outside that the article must be in them.
    Blocks are joined by one space and white space within them becomes one; character references are decoded.
    """
    found = list(tokens(page or ""))
    depths, wrappers = _depths(found, weights)
    asides = [token.aside or depth > (wrappers or 0) for token, depth in zip(found, depths)]
    best, begin, end = _best_region(found, asides, weights)
    for level in range(1, max(depths, default=0) + 1) if wrappers is None else ():
        words = sum(len(token.text.split()) for token, depth in zip(found, depths) if depth >= level and not token.aside)
        if words * MARKED_SHARE ** level <= best:
            break
        inner = [token.aside or depth > level for token, depth in zip(found, depths)]
        score, *region = _best_region(found, inner, weights)
        if score * MARKED_SHARE ** level > best:
            best, asides, (begin, end) = score * MARKED_SHARE ** level, inner, region
    blocks = [""]
    for (feature, text, *_), aside in zip(found[begin:end], asides[begin:end]):
        if text:
            blocks[-1] += "" if aside else text
        elif feature.strip("/") not in INLINE:
            blocks.append("")
    return " ".join(word for block in blocks for word in html.unescape(block).split())


def learn_weights(pages: DataFrame, id_column: str = "page_id", html_column: str = "html",
                  most: int = FITTED_PAGES) -> dict[str, float]:
    """Weights from at most ``most`` pages that mark their article; those of other features follow from prior knowledge."""
    marked = pages.where(F.col(html_column).rlike("(?i)<(article|main)[ >]")).select(F.col(id_column).alias("id"),
                                                                                   F.col(html_column).alias("html"))
    chosen = marked.select("id").orderBy(F.xxhash64("id"), "id").limit(most)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for page in batch.column("html").to_pylist():
                found.update(token_counts(page))
        rows = [(feature, inside, number) for (feature, inside), number in found.items()]
        yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows), (pa.string(), pa.bool_(), pa.int64()))] if rows else
                              [pa.array([], t) for t in (pa.string(), pa.bool_(), pa.int64())], ["feature", "inside", "number"])

    counts = (marked.join(F.broadcast(chosen), "id").mapInArrow(count, "feature string, inside boolean, number long")
              .groupBy("feature").agg(F.sum(F.when(F.col("inside"), F.col("number")).otherwise(0)),
                                      F.sum(F.when(F.col("inside"), 0).otherwise(F.col("number")))))
    return {feature: weight(feature, inside, outside) for feature, inside, outside in counts.collect()}


def extract_text(pages: DataFrame, weights: dict[str, float], html_column: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page, replacing a column of that name; empty for null pages and if none is found."""
    rows = pages.drop("text")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = dict(weights)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                yield part.append_column("text", pa.array([main_text(page, known) for page in
                                                           part.column(html_column).to_pylist()], pa.string()))

    return rows.mapInArrow(extract, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema), "text string"]))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = read_table(spark, tables_dir, "pages", "page_id", "url", "html")
    return extract_text(pages, learn_weights(pages)).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
