"""Main text of web pages, by the structure of their markup.

A page's article (or main part) is read in order; menus, adverts, forms, comments and other
furniture are left out by element and by the words in their class and id. What looks like
furniture but holds the page's main part is read.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|iframe)(?=[\s/>])[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*+>"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<rest>(?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>",
    re.IGNORECASE | re.DOTALL,
)
#: Elements that never hold article text.
FURNITURE = {"nav", "aside", "footer", "form", "button", "select", "dialog", "menu", "head", "svg"}
MAIN = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_WORD = (
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|footer|menu|nav(?:bar|box|igation|s)?"
    r"|newsletter|notice|popup|promo|related|share|sidebar|social|sponsor(?:s|ed)?|subscribe)"
)
_BESIDE = r"(?:bar|box|buttons?|links?|list|posts?|site|slot)"
#: A class, id or role that marks furniture: ``menu`` and ``share-buttons``, but not ``has-sidebar``.
FURNITURE_NAME = re.compile(rf"(?:{_BESIDE}[-_]+)*{_WORD}(?:[-_]+(?:{_WORD}|{_BESIDE}))*", re.IGNORECASE)
ATTRIBUTE = re.compile(r"([^\s=\"'/]+)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"']+)")
#: Elements that run on within a line; all others end a block.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without content or end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = HEADINGS | set(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form header hr li main menu nav ol p pre section table ul".split()
)
#: Elements that may lack an end tag: what ends them by starting, and what they lie within.
UNENDED = {
    "p": (BLOCKS, {"button", "caption", "object", "table", "td", "th"}),
    "svg": (BLOCKS, {"foreignobject"}),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th", "tr"}, {"table"}),
    "th": ({"td", "th", "tr"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
ENDED_BY = {start: [name for name, (starts, _) in UNENDED.items() if start in starts] for start in BLOCKS | {"td", "th", "tr"}}


@dataclass(slots=True, eq=False)
class Part:
    """A piece of furniture, or the page itself, with the amount of text directly in it."""

    name: str = ""
    around: Part | None = None
    comments: bool = False
    read: bool = False
    has_article: bool = False
    size: int = 0
    total: int = 0


def _marks(name: str, rest: str) -> list[str]:
    """The classes, ids and roles of a start tag that mark furniture. A heading's id only repeats its words."""
    kinds = ("class", "role") if name in HEADINGS else ("class", "id", "role")
    return [
        word
        for kind, value in ATTRIBUTE.findall(rest)
        if kind.lower() in kinds
        for word in value.strip("\"'").split()
        if FURNITURE_NAME.fullmatch(word)
    ]


def _ended(names: list[str], parts: list[Part], name: str) -> int:
    """Place of the open element that an end tag ends, or the number of open elements if it ends none."""
    within = UNENDED[name][1] if name in UNENDED else ()
    crossed = False
    for at in range(len(names) - 1, 0, -1):
        own = names[at]
        if own == name:
            # A stray end tag does not end the article around it, only furniture around the article.
            stray = crossed and name not in MAIN and (name == "form" or parts[at] is parts[at - 1])
            return len(names) if stray else at
        if own in within or name in INLINE and own not in INLINE:
            break
        crossed = crossed or own in MAIN
    return len(names)


def _read_wrappers(parts: list[Part], with_articles: bool) -> None:
    """Marks forms that hold more text than is read without them; ``with_articles``, also what lies around articles."""
    wraps = lambda part: part.read or part.name == "form" or with_articles and part.has_article and not part.comments
    for part in parts:
        part.total = part.size
    for part in reversed(parts[1:]):
        if wraps(part):
            part.around.total += part.total
    known = sum(part.size for part in parts if part.read)
    for part in parts[1:]:
        if not part.read and part.around.read and wraps(part) and part.total > known:
            part.read = True
            known += part.size


def page_text(page: str) -> str:
    """Text of the article in page order, white space turned into single spaces.

    Without an article or main element, all text outside furniture counts. Elements around
    the main element are never furniture, nor are forms that hold most of the text.
    """
    whole = Part(read=True)
    parts, articles = [whole], []
    pieces: list[tuple[Part, bool, str]] = []
    # Open elements, with the furniture and the number of articles that their content is in.
    names, within, depths = [""], [whole], [0]
    opened: dict[str, int] = defaultdict(int)
    at = 0

    def keep(text: str) -> None:
        if text:
            pieces.append((within[-1], depths[-1] > 0, text))
            within[-1].size += len(text.strip())

    def close(name: str) -> None:
        if opened[name]:
            first = _ended(names, within, name)
            for own in names[first:]:
                opened[own] -= 1
            del names[first:], within[first:], depths[first:]

    for token in TOKEN.finditer(page):
        keep(html.unescape(page[at : token.start()]))
        at = token.end()
        name = (token["name"] or "").lower()
        if not name:
            continue
        gap = "" if name in INLINE or name == "svg" else " "
        if token["end"]:
            keep(gap)
            close(name)
            keep(gap)
            continue
        for open_name in ENDED_BY.get(name, ()):
            close(open_name)
        keep(gap)
        if name in VOID or name in ("html", "body") or token["rest"].endswith("/"):
            continue
        part, depth = within[-1], depths[-1]
        if name in MAIN:
            depth += 1
            articles.append(part)
            around = part
            while around and not around.has_article:
                around.has_article = True
                around = around.around
            around = part
            while name == "main" and not around.read:
                around.read = True
                around = around.around
        else:
            marks = _marks(name, token["rest"]) if "=" in token["rest"] else []
            if marks or name in FURNITURE or name == "header" and not depth:
                part = Part(name, part, any("comment" in mark.lower() for mark in marks))
                parts.append(part)
        opened[name] += 1
        names.append(name)
        within.append(part)
        depths.append(depth)
    keep(html.unescape(page[at:]))

    _read_wrappers(parts, with_articles=False)
    found_main = any(part.read for part in articles)
    if articles and not found_main:
        _read_wrappers(parts, with_articles=True)
    return " ".join("".join(text for part, inside, text in pieces if part.read and (inside or not found_main)).split())


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Main text of every page, from its whole markup.

    Returns ``id_col``, ``url_col``, ``text`` (empty for null, empty and furniture-only pages)
    and ``n_chars``. Repeated rows give repeated results; other columns are ignored.
    """

    @F.pandas_udf("string")
    def read(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([page_text(page or "") for page in batch], dtype=object)

    texts = pages.select(id_col, url_col, read(F.col(html_col)).alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
