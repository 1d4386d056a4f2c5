"""Extract the main text of web pages by composite text density.

Main text comes in long runs with few tags and few links.  Every node of a page
gets a density, its characters per tag adjusted for the share of links (Sun,
Song and Liao, 2011), and the container whose children have the largest sum of
densities holds the main text.  Its neighbours on the path up to the body
belong to the text too if they are no less dense than that path.

Parts that are never main text, such as menus, footers and scripts, are left out
by their tag before densities are taken.  Elements with a telling role, class or
id, such as notices and sidebars, are left out too, however long they are, unless
they hold the page's article or nothing else has text.  Forms and widgets may also
be wrapped around a whole page; if they hold most of its text, their density
decides.  The headline belongs to the text even if it stands apart from it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is not main text.
LEFT_OUT = frozenset(
    "head title script style noscript template nav footer aside button select textarea iframe object svg canvas audio video dialog menu".split()
)
#: Names (class, id or role) of elements whose content is rarely main text; names made of several of these words count too.
LEFT_OUT_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer"
    " disqus footer header masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted"
    " related replies share sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that may stand beside those in a name.
PLACES = frozenset("area bar block bottom box left list main page right section site top".split())
#: Elements of ``head``; any other one ends it.
HEAD = frozenset("title base link meta style script noscript template".split())
#: Drawings and formulas, in which an element may end itself.
FOREIGN = frozenset(["svg", "math"])
#: Names that are also given to wrappers of whole pages.
WRAPPERS_NAMES = frozenset(["widget"])
#: Names of what readers wrote, which is never main text.
READERS_NAMES = frozenset("comment comments disqus replies".split())
CONTAINERS = frozenset("html body main article section div center td th table tbody blockquote".split())
BLOCKS = CONTAINERS | frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd pre tr thead tfoot caption figure figcaption address header footer nav aside form fieldset details summary hr".split()
) - {"td", "th"}
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An element of these kinds ends an open one of the same kind.
ALONE = {"li": "li", "tr": "tr", "td": "td", "th": "th", "dt": "dt", "dd": "dd", "option": "option"}

_NAME = re.compile(r"[a-z]+")


class _Page(HTMLParser):
    """The tree of a page as lists in page order, so that no depth of nesting matters."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.out = ["html"], [0], [False]
        self.doubtful: dict[int, str] = {}
        self.stack, self.open, self.block = [0], Counter(), 0
        self.texts: list[tuple[int, int, str]] = []

    def _close(self, tag: str) -> None:
        while self.stack[1:]:
            closed = self.tags[self.stack.pop()]
            self.open[closed] -= 1
            if closed == tag:
                return

    def _doubt(self, tag: str, attributes: list) -> None:
        """Note if the newest element is rarely main text: a wrapper of a page at times, a notice, or what readers wrote."""
        if tag in ("html", "body", "article", "main"):
            return
        names = " ".join(value for key, value in attributes if value and key in ("class", "id", "role"))
        words = [set(_NAME.findall(name)) for name in names.lower().split()]
        told = {word for some in words if some & LEFT_OUT_NAMES and some <= LEFT_OUT_NAMES | PLACES for word in some & LEFT_OUT_NAMES}
        if told or tag == "form" or tag == "header" and not self.open["article"]:
            self.doubtful[len(self.tags) - 1] = "readers" if told & READERS_NAMES else "wrapper" if told <= WRAPPERS_NAMES else "notice"

    def path(self, node: int) -> list[int]:
        """The elements from one up to the root, both included."""
        path = [node]
        while path[-1]:
            path.append(self.parents[path[-1]])
        return path

    def settle(self) -> None:
        """Leave out the doubtful elements that do not hold the main text.

        One stays if it has an article and no other article stands elsewhere or
        it has most of the text, too; or if it has most of the text, no article
        stands elsewhere and it may be a wrapper or nothing else has text.
        """
        if not self.doubtful:
            return
        chars, articles, inside = [0] * len(self.tags), [tag in ("article", "main") for tag in self.tags], [False] * len(self.tags)
        for node, parent in enumerate(self.parents):
            inside[node] = node in self.doubtful or inside[parent]
        others = 0
        for node, _, text in self.texts:
            chars[node] += len(text.strip())
            others += 0 if inside[node] else len(text.strip())
        has_article = any(article and not doubt for article, doubt in zip(articles, inside))
        for node in range(len(self.tags) - 1, 0, -1):
            if not self.out[node]:
                chars[self.parents[node]] += chars[node]
                articles[self.parents[node]] |= articles[node]
        for node in range(1, len(self.tags)):
            kind, most = self.doubtful.get(node), 2 * chars[node] > chars[0]
            stays = articles[node] and (most or not has_article) or most and not has_article and (kind == "wrapper" or not others)
            self.out[node] |= self.out[self.parents[node]] or kind == "readers" or kind is not None and not stays

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in HEAD and self.tags[self.stack[-1]] == "head":
            self._close("head")
        if tag in BLOCKS:
            self.block += 1
            if self.open["p"]:
                self._close("p")
        elif tag in VOID or tag in ("td", "th"):
            self.texts.append((self.stack[-1], self.block, " "))
        if tag in ALONE and self.open[tag] and not (self.open["ul"] + self.open["ol"] + self.open["table"] > 1):
            self._close(tag)
        self.tags.append(tag)
        self.parents.append(self.stack[-1])
        self.out.append(self.out[self.stack[-1]] or tag in LEFT_OUT)
        self._doubt(tag, attrs)
        if tag not in VOID:
            self.stack.append(len(self.tags) - 1)
            self.open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and (tag in FOREIGN or any(self.open[kind] for kind in FOREIGN)):
            self._close(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.block += 1
        if self.open[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if self.tags[self.stack[-1]] == "head" and data.strip():
            self._close("head")
        if not self.out[self.stack[-1]]:
            self.texts.append((self.stack[-1], self.block, data))


def _densities(page: _Page) -> tuple[list[float], list[float], list[int]]:
    """The composite text density of every node, the sum over its children, and its characters."""
    n = len(page.tags)
    chars, link_chars, tags, links = [0] * n, [0] * n, [0] * n, [0] * n
    for node, _, text in page.texts:
        chars[node] += len(text.strip())
    for node in range(n - 1, 0, -1):
        if page.out[node]:
            continue
        if page.tags[node] == "a":
            link_chars[node], links[node] = chars[node], links[node] + 1
        parent = page.parents[node]
        for counts, own in ((chars, 0), (link_chars, 0), (tags, 1), (links, 0)):
            counts[parent] += counts[node] + own
    density, sums = [0.0] * n, [0.0] * n
    share = link_chars[0] / max(1, chars[0])
    for node in range(n - 1, -1, -1):
        if page.out[node] or not chars[node]:
            continue
        c, lc, t, lt = chars[node], link_chars[node], max(1, tags[node]), max(1, links[node])
        base = math.log(c / max(1, c - lc) * lc + share * c + math.e)
        density[node] = c / t * math.log(max(1.0, c / max(1, lc) * t / lt) + 1) / math.log(base + 1)
        if node:
            sums[page.parents[node]] += density[node]
    return density, sums, chars


def main_text(html: str) -> str:
    """The main text of a page: one line for each block, white space made single blanks."""
    page = _Page()
    page.feed(html)
    page.close()
    page.settle()
    density, sums, chars = _densities(page)
    best = max((i for i, tag in enumerate(page.tags) if tag in CONTAINERS and not page.out[i]), key=lambda i: (sums[i], -i))
    articles = [i for i, tag in enumerate(page.tags) if tag in ("article", "main") and density[i]]
    path = page.path(next((i for i in articles if best in page.path(i) and 2 * chars[i] > chars[best]), best))
    best = next((i for i in reversed(path) if i in articles), best)
    path = path[path.index(best) :]
    threshold, above = min(density[i] for i in path), set(path[1:])
    kept = [False] * len(page.tags)
    for node, parent in enumerate(page.parents):
        kept[node] = node == best or node not in above and (kept[parent] or parent in above and density[node] >= threshold)
    if not best:
        kept = [True] * len(page.tags)
    headlines = [node for node, tag in enumerate(page.tags) if tag == "h1" and density[node]]
    if not any(kept[node] for node in headlines) and (before := [node for node in headlines if node < best]):
        for node, parent in enumerate(page.parents):
            kept[node] |= node == before[-1] or node > before[-1] and kept[parent]
    blocks: dict[int, list[str]] = {}
    for node, block, text in page.texts:
        if kept[node] and not page.out[node]:
            blocks.setdefault(block, []).append(text)
    return "\n".join(line for parts in blocks.values() if (line := " ".join("".join(parts).split())))


def extracted(pages: DataFrame) -> DataFrame:
    """The main text of every row of ``pages (page_id, url, html)``.

    Returns ``page_id``, ``url``, ``text`` (empty if the page has none or is
    missing) and ``n_chars``, its characters.
    """
    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [main_text(html) if html else "" for html in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.string())], ["page_id", "url", "text"])

    page_id = pages.schema["page_id"].dataType.simpleString()
    found = pages.select("page_id", "url", "html").mapInArrow(texts, f"page_id {page_id}, url string, text string")
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
