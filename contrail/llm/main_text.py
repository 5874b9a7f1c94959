"""Main text of web pages by minimum-cut labelling.

A page becomes a sequence of text blocks. A small linear classifier gives each
block a cost of being called boilerplate and a cost of being called content.
Those costs are the capacities to the two terminals of a flow network; blocks
that follow each other and blocks that share a parent element are joined by
smoothness edges. The minimum cut is the labelling with the least total cost,
so a short paragraph inside an article stays with its neighbours.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = "page_id long, url string, text string, n_chars long"

#: Elements that begin a new block.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre search section summary table tbody td tfoot "
    "th thead tr ul".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as page text; ``title`` repeats the heading, and ``annotation`` a formula.
HIDDEN_TAGS = frozenset(
    "script style noscript template title textarea select option button svg canvas iframe object audio video head annotation annotation-xml".split()
)
RAW_TAGS = frozenset("script style title textarea noscript iframe".split())
#: Evidence for content (positive) or boilerplate (negative) from enclosing elements.
TAG_EVIDENCE = {
    "article": 4.0, "main": 3.0, "p": 0.7, "blockquote": 0.7, "pre": 0.7, "h1": 1.0, "h2": 0.4, "h3": 0.4,
    "nav": -12.0, "footer": -12.0, "aside": -12.0, "form": -12.0, "menu": -12.0, "dialog": -12.0, "search": -12.0,
    "header": -12.0,
}
#: Words in class, id or role attributes that name boilerplate, and those that name content.
CLUTTER = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|byline|captcha|comments?|commentlist|consent|contentinfo|cookies?|"
    r"complementary|copyright|disclaimer|disqus|dialog|footer|form|gdpr|header|login|masthead|menu|modal|nav|navbar|navigation|"
    r"newsletter|notices?|pagination|pager|popup|promos?|promoted|promotion|recommend\w*|related|replies|respond|search|"
    r"share|sharing|sidebar|signup|skip|social|sponsor\w*|subscribe|subscription|tags|toolbar|topbar|warning|widgets?)(?=$|[\s_-])",
    re.IGNORECASE,
)
#: Words that say what kind of part a name is for, not what it is about: ``site-footer``, ``related-posts``.
PART = re.compile(
    r"(?:area|articles?|bar|block|bottom|box|btn|buttons?|col|column|container|content|entry|form|global|icons?|inner|items?|js|"
    r"left|links?|list|main|media|module|outer|page|panel|posts?|primary|right|secondary|section|site|slot|stories|top|unit|"
    r"wrap|wrapper|\d+)",
    re.IGNORECASE,
)
#: First words of names that file an article under a topic.
TOPIC = frozenset(("category", "tag", "topic"))
#: Elements of an article whose id is often made from their heading.
HEADED = frozenset("h1 h2 h3 h4 h5 h6 section".split())
CONTENT = re.compile(
    r"(?:^|[\s_-])(?:article|articlebody|body|content|entry|main|post|story|text)(?=$|[\s_-])", re.IGNORECASE
)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:$|[\s=>/])|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.IGNORECASE)
IDS = re.compile(r"\bid\s*=\s*(?:\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
MARKUP = re.compile(
    # A quote opens a value only after an equals sign. A tag that nothing closes takes the rest of the page, as in browsers.
    r"<!--.*?(?:--!?>|\Z)|<(/?)([A-Za-z][^\s/>]*+)((?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^>])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL,
)
SPACE = re.compile(r"\s+")

NEIGHBOUR = 0.6
SIBLING = 0.4


def clutter(names: str) -> float:
    """Evidence against content in class, id and role names.

    A name made of nothing but clutter and part words is boilerplate. One that has other words too may be a topic,
    as in ``tag-search``, and weighs less than a paragraph.
    """
    found = 0.0
    for name in names.split():
        if CLUTTER.search(name):
            words = [w for w in re.split(r"[_-]+", name) if w]
            if words[0].lower() not in TOPIC and all(CLUTTER.fullmatch(w) or PART.fullmatch(w) for w in words):
                return -12.0
            found = -0.5
    return found


class Block:
    """One block of text with the evidence of its elements."""

    __slots__ = ("evidence", "linked", "parent", "text")

    def __init__(self, text: str, linked: int, evidence: float, parent: int):
        self.text, self.linked, self.evidence, self.parent = text, linked, evidence, parent


def blocks(html: str) -> list[Block]:
    """Text blocks in page order. Unclosed elements end with the element around them."""
    found: list[Block] = []
    # Open elements: name, evidence so far, hidden, number.
    stack: list[tuple[str, float, bool, int]] = [("", 0.0, False, 0)]
    parts: list[str] = []
    linked = links = count = 0

    def close_block() -> None:
        nonlocal linked
        if parts:
            if text := SPACE.sub(" ", unescape("".join(parts))).strip():
                level = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] in BLOCK_TAGS), 0)
                found.append(Block(text, linked, stack[-1][1], stack[max(level - 1, 0)][3]))
            parts.clear()
        linked = 0

    at = 0
    while at < len(html):
        tag = MARKUP.search(html, at)
        text = html[at : tag.start() if tag else len(html)]
        if text and not stack[-1][2]:
            parts.append(text)
            linked += len(text) if links else 0
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in BLOCK_TAGS:
            close_block()
        elif name == "br":
            parts.append(" ")
        if tag[1]:
            level = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == name), 0)
            if level:
                links -= sum(e[0] == "a" for e in stack[level:])
                del stack[level:]
            continue
        if name in VOID_TAGS:
            continue
        if name in ("p", "li", "dt", "dd", "tr", "td", "th") or name in BLOCK_TAGS:
            # A new block element ends an open paragraph, and an item ends the item before it.
            level = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] in BLOCK_TAGS), 0)
            if level and (stack[level][0] == "p" or stack[level][0] == name and name in ("li", "dt", "dd", "tr", "td", "th")):
                links -= sum(e[0] == "a" for e in stack[level:])
                del stack[level:]
        _, evidence, hidden, _ = stack[-1]
        inside_article = any(e[0] in ("article", "main") for e in stack)
        evidence += 0.0 if name == "header" and inside_article else TAG_EVIDENCE.get(name, 0.0)
        attributes = tag[3]
        if attributes and name not in ("html", "body"):
            own = IDS.sub("", attributes) if name in HEADED and any(e[0] == "article" for e in stack) else attributes
            named = " ".join(a or b or c for a, b, c in NAMES.findall(own))
            if against := clutter(named):
                evidence += against
            elif CONTENT.search(named):
                evidence += 2.0
            hidden = hidden or bool(HIDDEN.search(NAMES.sub("", attributes)))
        count += 1
        if not attributes.endswith("/") or name not in ("svg", "path"):
            stack.append((name, evidence, hidden or name in HIDDEN_TAGS, count))
            links += name == "a"
        if name in RAW_TAGS:
            end = re.compile(rf"</{name}\b", re.IGNORECASE).search(html, at)
            at = end.start() if end else len(html)
    close_block()
    return found


def score(block: Block) -> float:
    """Linear classifier: above zero speaks for content."""
    words = block.text.count(" ") + 1
    links = block.linked / max(len(block.text), 1)
    return block.evidence + min(words, 40) / 20 - 0.4 - 3.0 * min(links, 1.0)


def content_side(scores: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Minimum cut between content and boilerplate, by shortest augmenting paths (Dinic).

    Node k has capacity ``scores[k]`` from the content terminal if positive and
    ``-scores[k]`` to the boilerplate terminal if negative. Nodes that the content
    terminal still reaches when the flow is at its largest are content.
    """
    near: list[dict[int, float]] = [{} for _ in scores]
    for (a, b), capacity in edges.items():
        near[a][b] = near[a].get(b, 0.0) + capacity
        near[b][a] = near[b].get(a, 0.0) + capacity
    supply = [max(s, 0.0) for s in scores]
    demand = [max(-s, 0.0) for s in scores]
    tiny = 1e-9
    while True:
        depth = {k: 0 for k, s in enumerate(supply) if s > tiny}
        queue = deque(depth)
        reached = False
        while queue:
            a = queue.popleft()
            reached = reached or demand[a] > tiny
            for b, room in near[a].items():
                if room > tiny and b not in depth:
                    depth[b] = depth[a] + 1
                    queue.append(b)
        if not reached:
            return [k in depth for k in range(len(scores))]
        tries = {k: iter(list(near[k])) for k in depth}
        for source in [k for k, d in depth.items() if not d]:
            path = [source]
            while path and supply[source] > tiny:
                a = path[-1]
                if demand[a] > tiny:
                    flow = min([supply[source], demand[a], *(near[x][y] for x, y in zip(path, path[1:], strict=False))])
                    supply[source] -= flow
                    demand[a] -= flow
                    for x, y in zip(path, path[1:], strict=False):
                        near[x][y] -= flow
                        near[y][x] += flow
                    path = [source]
                    tries |= {k: iter(list(near[k])) for k in path}
                    continue
                for b in tries[a]:
                    if near[a][b] > tiny and depth.get(b) == depth[a] + 1:
                        path.append(b)
                        break
                else:
                    path.pop()
                    depth[a] = -2  # a dead end in this round


def main_text(html: str) -> str:
    """The content blocks of a page, one to a line."""
    found = blocks(html)
    scores = [score(b) for b in found]
    if found and min(scores) < 0 < max(scores):
        edges: dict[tuple[int, int], float] = {}
        last: dict[int, int] = {}
        for k, block in enumerate(found):
            if k:
                edges[k - 1, k] = NEIGHBOUR
            before = last.get(block.parent)
            if before is not None:
                edges[before, k] = edges.get((before, k), 0.0) + SIBLING
            last[block.parent] = k
        content = content_side(scores, edges)
    else:
        content = [s > 0 for s in scores]
    return "\n".join(b.text for b, keep in zip(found, content, strict=True) if keep)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Main text of every page, from its whole html.

    Returns ``page_id``, ``url``, ``text`` (blocks in page order, one to a line, white
    space inside a block made one space) and ``n_chars``. A null or empty page, and
    one without content, gives an empty text. Null ids and urls and repeated rows
    are passed on as they come; an empty table gives no rows; other columns are
    ignored.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "") for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    columns = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    return columns.mapInArrow(task, SCHEMA)
