"""Main text of web pages by a minimum cut.

A page becomes a row of text blocks.  What surrounds a block in the page (its
ancestors' tags, classes and ids, the share of linked text, its length) gives a
cost for calling it content and one for calling it boilerplate.  Blocks that
follow each other or share a parent are tied by smoothness edges: parting them
costs something too.  The cheapest labelling is a minimum cut between content
and boilerplate, so a one-word paragraph inside an article stays with it.
"""

from __future__ import annotations

import html
import re
from collections import deque
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.texts import per_text, table

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)>|<[!?/][^>]*>""",
                     re.DOTALL)
_HINT = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"\bhidden\b|display\s*:\s*none", re.IGNORECASE)

#: Elements whose content is never text of the page.
UNSEEN = frozenset("script style noscript template title textarea select option button iframe object svg math canvas".split())
#: Elements that hold plain characters up to their own end tag, whatever looks like markup in between.
RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.IGNORECASE) for tag in "script style title textarea iframe".split()}
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr img".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Evidence for content (above zero) or boilerplate (below) from an enclosing element.
TAGS = {"article": 4.0, "main": 3.0, "nav": -8.0, "menu": -8.0, "aside": -8.0, "footer": -8.0, "header": -6.0,
        "form": -8.0, "dialog": -8.0, "head": -9.0}
CLASSES = (
    (re.compile(r"(?:^|[\s_-])(?:comments?|disqus|replies|respond|discussion|ads?|advert\w*|banner|promo\w*|sponsor\w*|"
                r"cookies?|consent|gdpr|notice|popup|modal|overlay|newsletter|subscribe|signup|login|"
                r"nav\w*|menu|breadcrumbs?|pagination|pager|toolbar|sidebar|side|widget|related|recommended|"
                r"share|sharing|social|footer|foot|copyright|legal|complementary|contentinfo|search|skip)(?:$|[\s_-])",
                re.IGNORECASE), -8.0),
    (re.compile(r"(?:^|[\s_-])(?:header|masthead|banner)(?:$|[\s_-])", re.IGNORECASE), -6.0),
    (re.compile(r"(?:^|[\s_-])(?:article|content|main|post|entry|story|body|text)(?:$|[\s_-])", re.IGNORECASE), 2.5),
)
NEIGHBOUR, SIBLING = 0.4, 1.2


@dataclass
class Block:
    text: str
    parent: int
    score: float


def _evidence(tag: str, attributes: str, inside: float) -> float:
    """What an element adds to the score of the blocks in it; ``inside`` is what encloses it."""
    value = TAGS.get(tag, 0.0)
    if tag == "header" and inside > 0:
        value = 0.0  # the heading of an article, not of the page
    if attributes:
        names = " ".join(x for m in _HINT.finditer(attributes) for x in m.groups() if x)
        value += next((v for rx, v in CLASSES if tag not in ("html", "body") and rx.search(names)), 0.0) if names else 0.0
        if _HIDDEN.search(attributes):
            value -= 8.0
    return value


def blocks(page: str) -> list[Block]:
    """Text blocks in page order, with the element they lie in and their own score."""
    out: list[Block] = []
    stack: list[tuple[str, int, float]] = [("", 0, 0.0)]  # tag, number, evidence so far
    parts: list[str] = []
    linked = in_link = 0
    number, at, unseen = 0, 0, ""
    in_option: list[str] = []  # elements open within an option

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            long = min(1.0, len(text) / 200)
            out.append(Block(text, stack[-1][1], stack[-1][2] + 1.5 * long - 0.3 - 3.0 * min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    while m := _MARKUP.search(page, at):
        if not unseen and m.start() > at:
            piece = page[at:m.start()]
            parts.append(piece)
            linked += len(piece) * (in_link > 0)
        at, tag = m.end(), (m[2] or "").lower()
        if tag in RAW_END and not m[1] and not m[3].endswith("/"):
            end = RAW_END[tag].search(page, at)
            at = end.end() if end else len(page)
            parts.append(" ")
            continue
        if unseen == "option" and tag != "option":  # its end tag may be left out
            if not m[1]:
                in_option += [tag] * (tag != "" and tag not in VOID)
            elif tag in in_option:
                del in_option[in_option.index(tag):]
            elif any(tag == name for name, _, _ in stack):
                unseen = ""
        elif unseen and m[1] and tag == unseen:
            unseen = ""
            continue
        if unseen:
            continue
        if not tag:
            continue
        if tag in INLINE:
            in_link = max(0, in_link + (-1 if m[1] else 1)) if tag == "a" else in_link
            continue
        if tag in UNSEEN:
            unseen = "" if m[1] or m[3].endswith("/") else tag
            in_option.clear()
            parts.append(" ")
            continue
        close()
        if tag in VOID:
            continue
        if m[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                del stack[depth:]
            in_link = 0
        elif tag not in ("p", "html"):  # paragraphs are often left open
            if tag in ("li", "tr", "td", "th", "dt", "dd") and stack[-1][0] == tag:
                stack.pop()
            number += 1
            stack.append((tag, number, stack[-1][2] + _evidence(tag, m[3], stack[-1][2])))
    if not unseen:
        parts.append(page[at:])
    close()
    return out


def content_side(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Minimum cut: which nodes stay with the content terminal.

    A positive score is the capacity from the content terminal, a negative one
    that to the other terminal.  Flow is sent along shortest paths until none is left.
    """
    n = len(scores)
    room: list[dict[int, float]] = [{} for _ in range(n)]
    for a, b, w in edges:
        room[a][b] = room[a].get(b, 0.0) + w
        room[b][a] = room[b].get(a, 0.0) + w
    left = list(scores)
    while True:
        seen = {i: i for i in range(n) if left[i] > 1e-9}
        queue, end = deque(seen), -1
        while queue and end < 0:
            a = queue.popleft()
            for b, w in room[a].items():
                if w > 1e-9 and b not in seen:
                    seen[b] = a
                    if left[b] < -1e-9:
                        end = b
                        break
                    queue.append(b)
        if end < 0:
            return [i in seen for i in range(n)]
        path, b = [], end
        while seen[b] != b:
            path.append((seen[b], b))
            b = seen[b]
        flow = min(left[b], -left[end], *(room[x][y] for x, y in path))
        left[b] -= flow
        left[end] += flow
        for x, y in path:
            room[x][y] -= flow
            room[y][x] += flow


def main_text(page: str) -> str:
    """Content blocks joined by one space; '' if the page has none."""
    found = blocks(page)
    edges, last = [], {}
    for i, b in enumerate(found):
        if i:
            edges.append((i - 1, i, NEIGHBOUR))
        if b.parent in last:
            edges.append((last[b.parent], i, SIBLING))
        last[b.parent] = i
    keep = content_side([b.score for b in found], edges)
    return " ".join(b.text for b, k in zip(found, keep) if k)


def extracted(page: Column) -> Column:
    """Main text of a column of pages; null and empty pages give ''."""
    return per_text(lambda t: (main_text(t),), {"text": "string"})(page)["text"]


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every stored page with its length in code points."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url", extracted(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))
