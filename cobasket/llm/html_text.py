"""Main text of web pages by the best-scoring stretch of words and tags.

A page is a sequence of words and tags. Each word scores 1 and each tag scores
what labelled pages say about it: 0 if it is common inside main texts, the more
below 0 the rarer it is there. One scan finds the stretch with the highest sum.
Elements beside the main text (menus, forms, scripts, adverts, comments of readers,
...) are passed over, wherever they stand, unless the main text itself lies in them.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements whose content is never text for readers; it ends only at their own end tag.
RAW_ELEMENTS = "script style noscript template textarea title svg iframe".split()
#: Elements beside the main text.
SIDE_ELEMENTS = "head nav header footer aside form button select menu dialog".split()
#: Words in a class, id or role that mark such an element too.
SIDE_NAMES = (
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent disqus footer "
    "header menu nav navbar navigation newsletter notice notices pagination popup promo promoted related replies "
    "respond share sharing sidebar social sponsor sponsored subscribe toolbar widget contentinfo complementary"
).split()
#: What may follow such a word in a name, as in "share-buttons"; "header-files" is something else.
NAME_ENDINGS = frozenset("area bar bottom box button buttons container content form inner item left link links list main outer right section slot top unit wrap wrapper".split())
HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
#: Elements that start a new block of text.
BLOCK_ELEMENTS = (
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul"
).split()
INLINE_ELEMENTS = (
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var"
).split()
VOID_ELEMENTS = "area base br col embed hr img input link meta source track wbr".split()
#: Elements that name the main text themselves; pages that have one are labelled pages.
MAIN_ELEMENTS = ("article", "main")

_RAW = "|".join(RAW_ELEMENTS)
#: The rest of a tag up to its end; a quote that is never closed is a plain character.
_REST = r"""(?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+"""
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{_RAW})\b{_REST}>.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<[!?][^>]*(?:>|\Z)|<(?P<end>/?)(?P<name>[A-Za-z][^\s/>]*)(?P<rest>{_REST})(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
NAMING = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
SPACE = re.compile(r"\s+")

KNOWN = frozenset([*BLOCK_ELEMENTS, *INLINE_ELEMENTS, *VOID_ELEMENTS, "body"])
BLOCKS = frozenset([*BLOCK_ELEMENTS, "body"])
SIDES, NAMES, VOIDS = frozenset(SIDE_ELEMENTS), frozenset(SIDE_NAMES), frozenset(VOID_ELEMENTS)
#: What a tag scores that labelled pages don't hold.
UNKNOWN_TAG_SCORE = -0.5
#: Stand for an element that was passed over: a block, or part of a line.
PASSED_OVER, PASSED_WITHIN = "(beside)", "(within)"
#: Least share of a tag's occurrences on either side, so that its score doesn't grow with the number of pages.
LEAST_SHARE = 0.001


class Piece(NamedTuple):
    """A tag, or text if ``tag`` is empty. ``inside``: within an element of MAIN_ELEMENTS."""

    tag: str
    text: str
    inside: bool


def is_side(name: str, attributes: str) -> bool:
    """Whether an element stands beside the main text, by its name or what it calls itself."""
    if name in SIDES:
        return True
    return name not in (*MAIN_ELEMENTS, *HEADINGS, "html", "body") and has_side_name(attributes)


def has_side_name(attributes: str) -> bool:
    """Whether a class, id or role marks an element as standing beside the main text."""
    for quoted in NAMING.findall(attributes):
        for word in "".join(quoted).lower().split():
            parts = re.split("[-_]+", word)
            if parts[0] not in ("with", "has", "no") and (parts[-1] in NAMES or parts[0] in NAMES and NAME_ENDINGS.issuperset(parts[1:])):
                return True
    return False


def pieces(page: str) -> list[Piece]:
    """Tags and texts of a page in order, without elements beside the main text.

    Some pages lie wholly in a form or in a wrapper named like a side element. If no
    element of MAIN_ELEMENTS stands outside of such, those inside are taken. If that
    leaves no text, forms and names don't count as signs of a side element.
    """
    found, hidden = scanned(page)
    if hidden and not any(p.inside for p in found):
        found, _ = scanned(page, uncover=True)
    if any(p.tag in (PASSED_OVER, PASSED_WITHIN) for p in found) and not any(p.text.strip() for p in found):
        found, _ = scanned(page, wrapped=True)
    return found


def scanned(page: str, uncover: bool = False, wrapped: bool = False) -> tuple[list[Piece], bool]:
    """Tags and texts outside of side elements, and whether an element of MAIN_ELEMENTS lies in one.

    ``uncover`` takes such an element too, unless its own name marks it. ``wrapped`` takes
    forms and elements that only a name marks. An element whose end tag is missing ends
    with the element around it.
    """
    found: list[Piece] = []
    opened: list[str] = []
    side = main = -1  # depth of the outermost such element that is open, or -1
    around = -1  # depth of the side element around an uncovered one, or -1
    hidden = False
    at = 0

    def close(depth: int) -> None:
        nonlocal side, main, around
        del opened[depth:]
        side = -1 if side >= depth else side
        if main >= depth:
            main = -1
            if around >= 0:
                side, around = (around if around < depth else -1), -1

    for m in MARKUP.finditer(page):
        if side < 0 and m.start() > at:
            found.append(Piece("", page[at : m.start()], main >= 0))
        at = m.end()
        if not m["name"]:
            continue
        name = m["name"].lower()
        shown = name if name in KNOWN else "other"
        if m["end"]:
            passed = side >= 0
            if name in opened:
                close(len(opened) - 1 - opened[::-1].index(name))
            if not passed:
                found.append(Piece("/" + shown, "", main >= 0))
            continue
        if opened and (opened[-1] == "p" and name in BLOCKS or opened[-1] == name == "li"):
            close(len(opened) - 1)
        empty = name in VOIDS or m["rest"].endswith("/")
        if side >= 0 and main < 0 and not empty and name in MAIN_ELEMENTS and not has_side_name(m["rest"]):
            hidden = True
            if uncover:
                side, around = -1, side
        if side < 0:
            beside = not empty and (name in SIDES and name != "form" if wrapped else is_side(name, m["rest"]))
            passed_as = PASSED_OVER if name in BLOCKS else PASSED_WITHIN
            found.append(Piece(passed_as if beside else shown, "", main >= 0))
            side = len(opened) if beside else -1
        if not empty:
            if main < 0 and name in MAIN_ELEMENTS and (side < 0 or not uncover):
                main = len(opened)
            opened.append(name)
    if side < 0 and at < len(page):
        found.append(Piece("", page[at:], main >= 0))
    return found, hidden


def best_stretch(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous stretch with the highest sum; the first and longest of equal ones."""
    best, start, end = 0.0, 0, 0
    total, since = 0.0, 0
    for i, score in enumerate(scores):
        if total < 0:
            total, since = 0.0, i
        total += score
        if total > best or total == best > 0 and since == start:
            best, start, end = total, since, i + 1
    return start, end


def main_text(page: str | None, tag_scores: dict[str, float]) -> str:
    """Main text of a page: one line per block, empty if there is none."""
    found = pieces(page or "")
    named = any(p.inside and p.text.strip() for p in found)

    def score(p: Piece) -> float:
        if p.tag:
            return tag_scores.get(p.tag, UNKNOWN_TAG_SCORE)
        # Words outside of what a page itself marks as its main text count against it.
        return len(p.text.split()) * (1 if p.inside or not named else -1)

    start, end = best_stretch([*map(score, found)])
    blocks = [[]]
    for p in found[start:end]:
        name = p.tag.lstrip("/")
        if not p.tag:
            blocks[-1].append(html.unescape(p.text))
        elif name == "br":
            blocks[-1].append(" ")
        elif name in BLOCKS or name == PASSED_OVER:
            blocks.append([])
    lines = (SPACE.sub(" ", "".join(b)).strip() for b in blocks)
    return "\n".join(line for line in lines if line)


def fit_tag_scores(pages: DataFrame, page: str = "html") -> dict[str, float]:
    """Scores of tags, from all pages that mark their main text with an element of its own.

    A tag scores the logarithm of how much more often it lies inside than outside
    of main texts, 0 at most. Only shares count, so more pages of the same kind give
    the same scores. The result has two entries for each known tag at most.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            labelled = (found for found in map(pieces, batch["page"]) if any(p.inside for p in found))
            tags = pd.DataFrame([(p.tag, p.inside) for found in labelled for p in found if p.tag not in ("", PASSED_OVER, PASSED_WITHIN)], columns=["tag", "inside"])
            yield tags.groupby(["tag", "inside"]).size().rename("n").reset_index()

    counts = (
        pages.select(F.col(page).alias("page"))
        .where(F.lower("page").rlike("<(" + "|".join(MAIN_ELEMENTS) + ")"))
        .mapInPandas(counted, "tag string, inside boolean, n bigint")
        .groupBy("tag")
        .agg(F.sum(F.when(F.col("inside"), F.col("n"))).alias("inside"), F.sum(F.when(~F.col("inside"), F.col("n"))).alias("outside"))
    )

    def score(inside: int, outside: int) -> float:
        share = inside / (inside + outside)
        return min(0.0, math.log(max(share, LEAST_SHARE) / max(1 - share, LEAST_SHARE)))

    return {r["tag"]: score(r["inside"] or 0, r["outside"] or 0) for r in counts.collect()}


def extract_text(page: Column, tag_scores: dict[str, float]) -> Column:
    """Main text of each page; a null page has an empty one."""

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, tag_scores) for p in pages], dtype="object")

    return extracted(page)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every row of the ``pages`` table in ``folder``."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    texts = pages.select("page_id", "url", extract_text(F.col("html"), fit_tag_scores(pages)).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))
