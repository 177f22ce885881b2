"""The main text of web pages, found by scoring their element trees.

A page is read into a tree whose leaves are blocks of text. Elements that never
hold an article are left out: by their kind (menus, forms, scripts), their role,
or a class or id that names their purpose. Each paragraph then passes points for
its length and commas to the elements around it, the nearer the more. An
element's points count less the more of its text is links. The best element is
kept, with those beside it that score well or read like its paragraphs; within
an ``article`` or ``main`` element all of it is.

A null or empty page, and one without text, has an empty text. Broken markup is
read as browsers read it: a new paragraph ends an open one, and unclosed
elements end with the page.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from lessonboard.llm.tables import map_arrow

# Elements whose text is never part of an article.
SKIPPED = {
    "aside", "audio", "button", "canvas", "dialog", "footer", "form", "head", "iframe", "menu", "nav", "noscript",
    "object", "script", "select", "style", "svg", "template", "textarea", "video",
}
# Elements inside a line of text; all others begin and end a block.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
    "u", "var", "wbr", "br",
}
# Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that a following one of the same group ends, up to the enclosing list or table.
SIBLINGS = [({"li"}, {"ul", "ol"}), ({"dt", "dd"}, {"dl"}), ({"tr"}, {"table"}), ({"td", "th"}, {"tr", "table"}), ({"option"}, {"select"})]
# Words in a class or id that name parts beside the article.
SIDE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "disqus", "footer", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
    "pagination", "popup", "promo", "promoted", "recommended", "related", "replies", "respond", "share", "sharing", "sidebar",
    "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
SIDE_ROLES = {"alert", "alertdialog", "banner", "complementary", "contentinfo", "dialog", "form", "menu", "menubar", "navigation", "search"}
# With one of these words, "header" names the page's header and not the article's.
PAGE_WORDS = {"global", "main", "page", "site", "top", "web"}
WHOLE = {"article", "main"}
# Elements around a paragraph that get points from it, with their shares.
SHARES = (1.0, 0.5, 1 / 6, 1 / 9, 1 / 12)


@dataclass(eq=False)
class Element:
    """An element with its text blocks and inner elements in page order."""

    tag: str
    parent: Element | None = None
    parts: list = field(default_factory=list)
    points: float = 0.0
    n_chars: int = 0
    n_linked: int = 0

    def score(self) -> float:
        return self.points * (1 - self.n_linked / self.n_chars) if self.n_chars else 0.0

    def inside(self, tags: set[str]) -> Element | None:
        """The outermost of this element and those around it that is one of ``tags``."""
        found, at = None, self
        while at:
            found = at if at.tag in tags else found
            at = at.parent
        return found


def _is_side(tag: str, attributes: dict[str, str | None], guess: bool) -> bool:
    if tag in SKIPPED or "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    if (attributes.get("role") or "").lower() in SIDE_ROLES or "display:none" in (attributes.get("style") or "").replace(" ", ""):
        return True
    names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}".lower().replace("-", " ").replace("_", " ").split()
    header = attributes.get("id") == "header" or ("header" in names and not PAGE_WORDS.isdisjoint(names))
    return guess and tag != "main" and (header or not SIDE_WORDS.isdisjoint(names))


class PageTree(HTMLParser):
    """Reads a page into ``root``; with ``guess`` also classes and ids tell what to leave out."""

    def __init__(self, page: str, guess: bool = True):
        super().__init__(convert_charrefs=True)
        self.guess = guess
        self.root = Element("html")
        self.open = [("html", self.root, False)]  # tag, element its text belongs to, whether it is left out
        self.text: list[str] = []
        self.linked = 0
        self.feed(page)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        """Adds the text read since the last block to the open element, and gives points for it."""
        text = " ".join("".join(self.text).split())
        element = self.open[-1][1]
        if text:
            element.parts.append(text)
            points = 1 + text.count(",") + min(len(text) // 100, 3)
            # A paragraph's own element is no container; text that stands directly in one counts for it.
            at, level = (element.parent if element.tag == "p" and element.parent else element), 0
            while at:
                at.points += points * SHARES[level] if level < len(SHARES) else 0
                at, level = at.parent, level + 1
            at = element
            while at:
                at.n_chars += len(text)
                at.n_linked += min(self.linked, len(text))
                at = at.parent
        self.text, self.linked = [], 0

    def _close_to(self, index: int) -> None:
        if any(tag not in INLINE for tag, _, _ in self.open[index:]):
            self._end_block()
        del self.open[index:]

    def _last(self, tags: set[str], within: set[str] = frozenset()) -> int | None:
        """Place of the innermost open element of ``tags`` that no element of ``within`` encloses further in."""
        for index in range(len(self.open) - 1, 0, -1):
            if self.open[index][0] in tags:
                return index
            if self.open[index][0] in within:
                return None
        return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if tag not in INLINE:
            for tags, within in [({"p"}, {"table", "button"}), *(s for s in SIBLINGS if tag in s[0])]:
                if (index := self._last(tags, within)) is not None:
                    self._close_to(index)
            self._end_block()
        if tag in VOID:
            self.text.append(" ")
            return
        _, element, left_out = self.open[-1]
        left_out = left_out or _is_side(tag, dict(attrs), self.guess)
        left_out = left_out or (tag == "header" and not element.inside(WHOLE))
        if tag not in INLINE and not left_out:
            inner = Element(tag, element)
            element.parts.append(inner)
            element = inner
        self.open.append((tag, element, left_out))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # browsers ignore the slash

    def handle_endtag(self, tag: str) -> None:
        if (index := self._last({tag})) is not None:
            self._close_to(index)

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.text.append(data)
            if any(tag == "a" for tag, _, _ in self.open):
                self.linked += len(data)


def _elements(root: Element) -> list[Element]:
    found = [root]
    for element in found:
        found.extend(part for part in element.parts if isinstance(part, Element))
    return found


def _blocks(parts: list) -> list[str]:
    """All text blocks under ``parts`` in page order."""
    found, waiting = [], parts[::-1]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            found.append(part)
        else:
            waiting.extend(reversed(part.parts))
    return found


def _belongs(part: str | Element, best: Element) -> bool:
    """Whether what stands beside the best element is part of its article."""
    if part is best:
        return True
    if isinstance(part, str):
        return part.endswith((".", "!", "?")) or len(part) > 80
    density = part.n_linked / part.n_chars if part.n_chars else 1.0
    return density < 0.25 and (part.score() >= 0.2 * best.score() or part.tag in ("p", "h1", "h2", "h3", "blockquote", "pre"))


def main_text(page: str | None) -> str:
    """The article of one page, its blocks joined by line feeds."""
    for guess in (True, False):
        root = PageTree(page or "", guess).root
        if root.n_chars:
            break
    else:
        return ""
    best = max(_elements(root), key=Element.score)
    if (whole := best.inside(WHOLE)) is not None:
        return "\n".join(_blocks(whole.parts))
    beside = best.parent.parts if best.parent else [best]
    return "\n".join(_blocks([part for part in beside if _belongs(part, best)]))


def extract_articles(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and its characters ``n_chars`` of every page."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [main_text(page) for page in batch["text"].to_pylist()]
        columns = {"page_id": batch["page_id"], "url": batch["url"], "text": pa.array(texts, pa.string())}
        return pa.RecordBatch.from_pydict(columns | {"n_chars": pa.array(map(len, texts), pa.int64())})

    kinds = dict(pages.dtypes)
    rows = pages.select("page_id", "url", pages["html"].alias("text"))
    return map_arrow(rows, run, f"page_id {kinds['page_id']}, url {kinds['url']}, text STRING, n_chars BIGINT")
