"""Extract the main text of web pages by minimum-cut labelling.

A page is cut into text blocks at its block-level tags.  A linear classifier rates
each block by its surroundings in the document tree, its links and its length; the
ratings become capacities to two terminals, content and boilerplate.  Neighbouring
blocks, and blocks of the same container, are tied by smoothness edges.  The
minimum cut then labels all blocks at once: a short paragraph inside an article
stays, and a wordy advert between paragraphs still goes.

An element marked as boilerplate passes its mark on to all it holds, unless it turns
out to wrap the page's content, as a form around the whole page does.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Elements whose content is never text of the page.
_HIDDEN = (
    "script|style|noscript|template|title|svg|annotation-xml|annotation|iframe|object|textarea|select|datalist|audio|video|canvas"
)
# What stands in a tag after its name.  A quote that never closes is an ordinary character.
# Possessive quantifiers never go back, so a page is read once, however broken it is.
_INSIDE = r"(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+"
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_HIDDEN})(?=[\s/>]){_INSIDE}>.*?(?:</\1\s*+>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_INSIDE})(>|\Z)|<[!?][^>]*+(?:>|\Z)",
    re.S | re.I,
)
_NAMED = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

# Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
EMPTY = frozenset(["hr"])

# Elements, and words in class, id or role, that hold a page's boilerplate or its content.
BOILERPLATE_TAGS = frozenset("nav footer aside form button dialog menu search label fieldset".split())
CONTENT_TAGS = frozenset(["article", "main"])
BOILERPLATE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|sidebar|side|footer|header|masthead|toolbar|cookies?|consent|gdpr|"
    r"notice|alert|popup|modal|overlay|newsletter|subscri\w*|signup|login|share|sharing|social|related|recommend\w*|trending|comments?|disqus|replies|"
    r"respond|widget|pagination|pager|copyright|legal|disclaimer|complementary|contentinfo|navigation|search)(?:$|[\s_-])",
    re.I,
)
# Names such as has-sidebar or no-menu tell what else is on the page, not what the element holds.
LAYOUT_NAMES = re.compile(r"(?:^|(?<=[\s_-]))(?:has|no|with|without)[_-]\S+", re.I)
CONTENT_NAMES = re.compile(r"(?:^|[\s_-])(?:article|content|main|post|entry|story|body|text)(?:$|[\s_-])", re.I)

# What marked an element: forms and names can also stand around a page's content.
BY_TAG, BY_FORM, BY_NAME = range(3)

# Weights of the classifier, in hundredths: positive speaks for content.
IN_CONTENT, IN_BOILERPLATE = 400, -1200
HEADING, LINKS, SHORT, PER_WORD, MOST_WORDS = 150, -500, -150, 15, 40
# Ties between blocks that follow each other, and more if they share a container.
ADJACENT, SAME_CONTAINER = 50, 150


class Block:
    """A run of text with its container and what the classifier looks at."""

    __slots__ = ("text", "linked", "container", "tag", "content", "mark", "boilerplate")

    def __init__(self, text, linked, container, tag, content, mark):
        self.text, self.linked, self.container = text, linked, container
        self.tag, self.content, self.mark, self.boilerplate = tag, content, mark, mark > 0

    def rating(self) -> int:
        return self.unmarked_rating() + IN_BOILERPLATE * self.boilerplate

    def unmarked_rating(self) -> int:
        words = self.text.count(" ") + 1
        rating = SHORT + PER_WORD * min(words, MOST_WORDS) + LINKS * self.linked // max(1, len(self.text))
        rating += HEADING * (self.tag[:1] == "h" and self.tag[1:].isdigit())
        return rating + IN_CONTENT * self.content


def clear_wrappers(found: list[Block], marks: list[tuple[int, int]]) -> None:
    """Clear the marks of elements that wrap the page's content.

    marks has (mark around it, what made it) for every marked element in order; mark 0
    is the page.  A form is a wrapper if it holds more that speaks for content than the
    page outside of it.  An element marked by its name is one only if nothing outside
    speaks for content and it holds an article or much prose: comments can be longer
    than the article above them.
    """
    own, article = [0] * len(marks), [False] * len(marks)
    for block in found:
        rating = block.unmarked_rating()
        if rating > 0:
            own[block.mark] += rating
            article[block.mark] |= block.content
    # What an element holds, also in possible wrappers inside it, and the fullest of these.
    held, fullest = list(own), [0] * len(marks)
    for mark in range(len(marks) - 1, 0, -1):
        around, kind = marks[mark]
        if kind != BY_TAG:
            held[around] += held[mark]
            article[around] |= article[mark]
            if not fullest[around] or held[mark] >= held[fullest[around]]:
                fullest[around] = mark
    outside, cleared, mark = own[0], {0}, fullest[0]
    while mark:
        if marks[mark][1] == BY_FORM:
            wraps = held[mark] > outside
        else:
            wraps = not outside and (article[mark] or held[mark] > -IN_BOILERPLATE)
        if not wraps:
            break
        cleared.add(mark)
        outside += own[mark]
        mark = fullest[mark]
    for block in found:
        block.boilerplate = block.mark not in cleared


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, white space and references resolved."""
    # Open elements: tag, number, inside content, innermost boilerplate mark.
    tree = [("", 0, False, 0)]
    names_open = Counter()
    marks = [(0, BY_TAG)]
    out: list[Block] = []
    parts: list[str] = []
    linked, link_from, opened, at = 0, None, 0, 0

    def end_block():
        nonlocal linked, link_from
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                if link_from is not None:
                    linked += sum(map(len, parts[link_from:]))
                # Paragraphs and the like belong to the element around them.
                tag, number, content, mark = tree[-1]
                container = tree[-2][1] if len(tree) > 2 else number
                out.append(Block(text, min(linked, len(text)), container, tag, content, mark))
            parts.clear()
        linked, link_from = 0, None if link_from is None else 0

    for match in _MARKUP.finditer(page):
        if match[5] == "":
            # This tag never ends, so what is left is text.
            break
        if match.start() > at:
            parts.append(page[at : match.start()])
        at = match.end()
        tag = (match[3] or "").lower()
        if tag in BLOCKS:
            end_block()
            if match[2]:
                # Elements left open inside this one end with it.
                while names_open[tag]:
                    closed = tree.pop()[0]
                    names_open[closed] -= 1
                    if closed == tag:
                        break
                continue
            # A block ends an open paragraph, and a list item the item before it.
            if tree[-1][0] == "p" or tag in ("li", "dt", "dd", "tr", "td", "th") and tree[-1][0] == tag:
                names_open[tree.pop()[0]] -= 1
            if tag in EMPTY:
                continue
            _, _, content, mark = tree[-1]
            names = " ".join(a or b or c for a, b, c in _NAMED.findall(match[4])) if match[4] else ""
            names = LAYOUT_NAMES.sub(" ", names)
            by_tag = tag in BOILERPLATE_TAGS or tag == "header" and not content
            against = by_tag
            if names and tag not in ("html", "body", "article", "main"):
                against = against or bool(BOILERPLATE_NAMES.search(names))
            content = content or tag in CONTENT_TAGS or bool(names and not against and CONTENT_NAMES.search(names))
            if against:
                marks.append((mark, BY_FORM if tag in ("form", "fieldset") else BY_TAG if by_tag else BY_NAME))
                mark = len(marks) - 1
            elif tag == "main":
                # A page's main element is never part of its boilerplate.
                mark = 0
            opened += 1
            tree.append((tag, opened, content, mark))
            names_open[tag] += 1
        elif tag == "br":
            parts.append(" ")
        elif tag == "a":
            if link_from is not None:
                linked += sum(map(len, parts[link_from:]))
            link_from = None if match[2] else len(parts)
    parts.append(page[at:])
    end_block()
    clear_wrappers(out, marks)
    return out


def minimum_cut(ratings: list[int], ties: list[tuple[int, int, int]]) -> list[bool]:
    """Label nodes so that overruled ratings and cut ties cost least; True is content.

    The maximum flow from positive to negative nodes over the ties (a, b, capacity)
    is found in phases of shortest paths.  A node is content if flow could still
    reach it in the end.
    """
    left = list(ratings)
    edges: list[list[int]] = [[] for _ in left]
    to, room = [], []
    for a, b, capacity in ties:
        edges[a].append(len(to))
        edges[b].append(len(to) + 1)
        to += [b, a]
        room += [capacity, capacity]
    while True:
        level = [0 if x > 0 else -1 for x in left]
        queue, sinks = deque(v for v, x in enumerate(left) if x > 0), False
        while queue:
            v = queue.popleft()
            for e in edges[v]:
                if room[e] and level[to[e]] < 0:
                    level[to[e]] = level[v] + 1
                    sinks = sinks or left[to[e]] < 0
                    queue.append(to[e])
        if not sinks:
            return [x >= 0 for x in level]
        turn = [0] * len(left)
        for source in [v for v, x in enumerate(left) if x > 0]:
            path, v = [], source
            while left[source] > 0:
                if left[v] < 0:
                    flow = min(left[source], -left[v], *(room[e] for e in path))
                    for e in path:
                        room[e] -= flow
                        room[e ^ 1] += flow
                    left[source] -= flow
                    left[v] += flow
                    path, v = [], source
                elif turn[v] < len(edges[v]):
                    e = edges[v][turn[v]]
                    if room[e] and level[to[e]] == level[v] + 1:
                        path.append(e)
                        v = to[e]
                    else:
                        turn[v] += 1
                elif path:
                    v = to[path.pop() ^ 1]
                    turn[v] += 1
                else:
                    break


def main_text(page: str | None) -> str:
    """The article of a page, one line per block; empty if there is none."""
    found = blocks(page or "")
    ties, last = [], {}
    for i, block in enumerate(found):
        before = last.get(block.container)
        if i:
            ties.append((i - 1, i, ADJACENT + SAME_CONTAINER * (before == i - 1)))
        if before is not None and before != i - 1:
            ties.append((before, i, SAME_CONTAINER))
        last[block.container] = i
    keep = minimum_cut([b.rating() for b in found], ties)
    return "\n".join(b.text for b, kept in zip(found, keep) if kept)


def _extracted(batches):
    for batch in batches:
        texts = [main_text(page) for page in batch.column(2).to_pylist()]
        yield pa.record_batch(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            ["page_id", "url", "text", "n_chars"],
        )


def extract_text(pages: DataFrame) -> DataFrame:
    """Return (page_id, url, text, n_chars) per row of pages (page_id, url, html).

    A null html counts as empty.  Repeated rows come back repeated; other columns
    are ignored.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    return pages.mapInArrow(_extracted, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of the stored pages."""
    return extract_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
