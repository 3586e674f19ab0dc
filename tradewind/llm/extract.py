"""Main text of web pages by scoring the element tree.

Paragraphs pass points for length and commas to their ancestors, discounted by
the share of linked text.  The container with most points is the article; its
siblings stay, however short, unless they are mostly links.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
SKIPPED_BLOCKS = set("aside dialog fieldset footer form head menu nav".split())
SKIPPED = SKIPPED_BLOCKS | set(
    "button canvas datalist iframe math noscript object option script select style svg template textarea title".split()
)
BLOCKS = SKIPPED_BLOCKS | set(
    "address article blockquote body center dd details div dl dt figcaption figure h1 h2 h3 h4 h5 h6 header hr "
    "html li main ol p pre section summary table tbody tfoot thead tr ul".split()
)
#: Inline elements that separate words.
GAPS = {"br", "td", "th", "img"}
#: Elements whose points go to their parent.
LEAVES = set("address blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary tr".split())
MAIN = {"article": 25.0, "main": 20.0}
#: Words in class, id or role that mark what isn't part of an article.
CHROME = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo promoted promotion related reply replies search share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split()
)
#: Words that go with those above without a meaning of their own, as in ``comment-list``.
LAYOUT = set(
    "area article articles bar block body bottom box button buttons container content form group inner item items left "
    "link links list main media module page panel post posts reader right row section site slot text top user wrapper".split()
)
#: From this share of linked text on, an element with one of the words above in a longer name isn't part of an article.
LINKED = 0.5
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
LAYOUT_NAME = re.compile(r"(^|\s)(has|with|no|without|js)[-_]\S*", re.I)
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


def chrome(tag: str, attrs: dict[str, str | None], in_main: bool) -> float:
    """How sure an element holds menus, notices, adverts, comments and the like: 1, 0, or between for a hint.

    A name such as ``comment-list`` says so; ``related-work`` may name a part of the article.
    """
    if tag in SKIPPED or tag == "header" and not in_main:
        return 1
    if tag in ("html", "body", *MAIN):
        return 0
    if "hidden" in attrs or HIDDEN.search(attrs.get("style") or ""):
        return 1
    sure = 0.0
    for name in LAYOUT_NAME.sub(" ", " ".join(attrs.get(k) or "" for k in ("class", "id", "role"))).split():
        parts = {w.lower() for w in NAME_PART.findall(name)}
        if parts & CHROME:
            sure = max(sure, 0.5 if parts - CHROME - LAYOUT else 1)
    return sure


class PageTree(HTMLParser):
    """Elements that hold text or are skipped, and the blocks' texts in page order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parents, self.tags, self.skipped, self.holders = [0], ["html"], [False], [0]
        self.hinted = [False]
        self.stack, self.open = [0], Counter(["html"])
        self.blocks: list[tuple[int, str, int]] = []  # element, text, linked characters
        self.text: list[str] = []
        self.linked, self.link = 0, False

    def end_block(self) -> None:
        """A block's white space, however it is made, becomes single spaces."""
        if text := " ".join("".join(self.text).split()):
            self.blocks.append((self.holders[self.stack[-1]], text, min(self.linked, len(text))))
        self.text, self.linked = [], 0

    def end_element(self, tags: set[str], bounds: set[str]) -> None:
        """Close the innermost open element of ``tags``, unless one of ``bounds`` is open inside it."""
        if not any(self.open[t] for t in tags):
            return
        for depth in range(len(self.stack) - 1, 0, -1):
            tag = self.tags[self.stack[depth]]
            if tag in tags:
                while len(self.stack) > depth:
                    if (last := self.tags[self.stack[-1]]) in BLOCKS:
                        self.end_block()
                        self.link = False
                    self.open[last] -= 1
                    self.stack.pop()
                return
            if tag in bounds:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.link = True
        elif tag in GAPS:
            self.text.append(" ")
        if tag in BLOCKS:
            self.end_element({"p"}, BLOCKS - {"p"})
            if tag == "li":
                self.end_element({"li"}, {"ul", "ol"})
            self.end_block()
        if tag in VOID:
            return
        above = self.stack[-1]
        sure = chrome(tag, dict(attrs), any(self.open[t] for t in MAIN))
        skipped = self.skipped[above] or sure == 1
        if tag in BLOCKS or skipped and not self.skipped[above]:
            self.parents.append(self.holders[above])
            self.tags.append(tag)
            self.skipped.append(skipped)
            self.hinted.append(0 < sure < 1)
            self.holders.append(len(self.holders) if tag in BLOCKS else self.holders[above])
            self.stack.append(len(self.tags) - 1)
            self.open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.link = False
        elif tag not in ("html", "body"):  # what follows them still belongs to the page
            self.end_element({tag}, set(MAIN) - {tag})

    def handle_data(self, data: str) -> None:
        if not self.skipped[self.stack[-1]]:
            self.text.append(data)
            self.linked += len(data) * self.link


def main_blocks(html: str) -> list[str]:
    """Texts of the blocks of the page's article, in page order."""
    page = PageTree()
    page.feed(html)
    page.close()
    page.end_block()
    size = len(page.tags)
    points, length, linked = [0.0] * size, [0] * size, [0] * size
    for element, text, links in page.blocks:
        own = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - links / len(text))
        at = page.parents[element] if page.tags[element] in LEAVES else element
        for share in (1, 0.5, 0.25):
            points[at] += own * share
            at = page.parents[at]
        length[element] += len(text)
        linked[element] += links
    for i in range(size - 1, 0, -1):  # children follow their parents
        length[page.parents[i]] += length[i]
        linked[page.parents[i]] += linked[i]
    density = [k / max(1, n) for k, n in zip(linked, length, strict=True)]
    score = [(p + MAIN.get(t, 0)) * (1 - d) if n else 0.0 for p, t, d, n in zip(points, page.tags, density, length, strict=True)]
    best = max(range(size), key=score.__getitem__)
    above = best
    while above and page.tags[above] not in MAIN:
        above = page.parents[above]
    if above:  # marked as the main part: whole
        kept = {above}
    else:
        around = page.parents[best]
        kept = {best} | {
            i
            for i in range(1, size)
            if best and page.parents[i] == around and density[i] < 0.25
        }
    inside = [False] * size
    for i in range(size):
        inside[i] = (i in kept or i > 0 and inside[page.parents[i]]) and not (page.hinted[i] and density[i] >= LINKED)
    return [text for element, text, _ in page.blocks if inside[element]]


def main_text(html: Column) -> Column:
    """The article of each whole page, a line for each block; empty if there is none or html is null."""

    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series(["\n".join(main_blocks(p or "")) for p in pages], dtype=object)

    return extracted(html)
