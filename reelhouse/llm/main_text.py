"""The main text of web pages: a tree-structured graphical model over the page's elements.

Each element is one of three things: a frame around the main text and other parts, main text, or
something else (menus, footers, adverts, forms, comments). A probability for each pair of parent and
child, and for what an element looks like, is counted on labelled pages. On a new page, sum-product
messages run up the tree and down again and give each element's probability of being main text.

Siblings that look alike are one node of the model, with their children taken together. So a
thousand comments weigh as much as one, and a page of any length has a small tree.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.storage import bound_batches

FRAME, MAIN, OTHER = range(3)
LABEL = "data-main"  # on labelled pages: "true" and "false" hold for an element and all below it

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements within a line of text; all others begin and end a block.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup "
                   "time tt u var wbr".split())
#: Elements whose content is not markup, and those whose content is no text at all.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
DROPPED = frozenset("script style iframe noembed noframes template noscript svg object".split())
#: Elements that end an open one of the second list, unless one of the third lies between.
BLOCKS = ("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section "
          "table ul").split()
SCOPES = frozenset("table td th button object".split())
CLOSES = {t: (frozenset(["p"]), SCOPES) for t in BLOCKS} | {
    "li": (frozenset(["li"]), frozenset(["ul", "ol", *SCOPES])), "dt": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "dd": (frozenset(["dt", "dd"]), frozenset(["dl"])), "tr": (frozenset(["tr"]), frozenset(["table"])),
    "td": (frozenset(["td", "th"]), frozenset(["table", "tr"])), "th": (frozenset(["td", "th"]), frozenset(["table", "tr"])),
    "option": (frozenset(["option"]), frozenset(["select"]))}

MARKUP = re.compile(r"<!--(?:-?>|.*?(?:--!?>|\Z))"                       # a comment
                    r"|<[!?][^>]*(?:>|\Z)|</[^a-zA-Z][^>]*(?:>|\Z)"       # a declaration, a bogus comment
                    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*(?:\"[^\"]*\"|'[^']*')?)*+)(?:>|\Z)", re.S)
ATTRIBUTE = re.compile(r"(?i)(?<![^\s\"'/])(class|id|role|" + LABEL + r")\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))")
LONG_TEXT = 80  # characters outside links that make a part look like running text


class Page(NamedTuple):
    """The elements and pieces of text of a page, parents before their children."""
    parents: list[int]
    looks: list[tuple]  # tag and words of an element; ("#text",) for text
    texts: list[str | None]  # None for an element
    gaps: list[bool]  # whether white space, or the edge of a block, lies between this text and the last
    labels: list[str | None]


def parse(html: str) -> Page:
    """Read a page as browsers do: missing and stray end tags are no errors. Elements that never
    hold text, such as scripts, are left out."""
    page = Page([-1], [("#page",)], [None], [False], [None])
    stack, opened = [("#page", 0)], Counter()
    at, gap, end = 0, True, len(html)

    def add(parent: int, look: tuple, text: str | None, label: str | None = None) -> int:
        for column, value in zip(page, (parent, look, text, gap, label)):
            column.append(value)
        return len(page.parents) - 1

    def close(tags, scopes=frozenset()) -> None:
        if not any(opened[t] for t in tags):
            return
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] in tags:
                for tag, _ in stack[i:]:
                    opened[tag] -= 1
                del stack[i:]
                return
            if stack[i][0] in scopes:
                return

    while at < end:
        found = MARKUP.search(html, at)
        text = html[at:found.start() if found else end]
        if text:
            text = unescape(text) if "&" in text else text
            if text.strip():
                add(stack[-1][1], ("#text",), text)
                gap = False
            else:
                gap = True
        if not found:
            break
        at = found.end()
        closing, tag, attributes = found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        gap = gap or tag not in INLINE
        if closing:
            close((tag,))
            continue
        if tag in CLOSES:
            close(*CLOSES[tag])
        raw = None
        if tag in RAW or tag in DROPPED:
            stop = re.compile(rf"</{re.escape(tag)}(?=[\s/>])", re.I).search(html, at)
            raw, at = html[at:stop.start() if stop else end], stop.start() if stop else end
            if tag in DROPPED:
                continue
        if tag in VOID:
            continue
        words, label = [], None
        for name, *values in ATTRIBUTE.findall(attributes):
            value = "".join(values)
            if name.lower() == LABEL:
                label = value
            else:
                words += (w.lower().rstrip("s") for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", value))
        if tag in ("html", "body"):  # the page itself, with or without these tags
            page.labels[0] = label or page.labels[0]
            continue
        node = add(stack[-1][1], (tag, *sorted({w for w in words if w})), None, label)
        if raw and raw.strip():
            add(node, ("#text",), unescape(raw))
        elif raw is None:
            stack.append((tag, node))
            opened[tag] += 1
    return page


def _kinds(page: Page) -> Iterator[tuple[str, bool]]:
    """What each part's text is like: mostly links, running text, short, or none; with ``+`` if some of it stands
    in the part itself, or in its inline elements. And whether it is all the text of the part around it."""
    linked = [False] * len(page.parents)
    own = [False] * len(page.parents)
    total, outside = [0] * len(page.parents), [0] * len(page.parents)
    for i, parent in enumerate(page.parents):
        linked[i] = page.looks[i][0] == "a" or (parent >= 0 and linked[parent])
        if page.texts[i] is not None:
            total[i] = len(page.texts[i].strip())
            outside[i] = 0 if linked[i] else total[i]
            own[i] = True
    for i in range(len(page.parents) - 1, 0, -1):
        parent = page.parents[i]
        total[parent] += total[i]
        outside[parent] += outside[i]
        own[parent] = own[parent] or (own[i] and (page.texts[i] is not None or page.looks[i][0] in INLINE))
    for t, o, has, parent in zip(total, outside, own, page.parents):
        kind = "none" if not t else "links" if 2 * o < t else "long" if o >= LONG_TEXT else "short"
        yield kind + "+" * has, parent >= 0 and t == total[parent]


def model_tree(page: Page, words: frozenset | None = None) -> tuple[tuple, list[int]]:
    """The nodes of the model as (parent, (tag, kind of text, *words)), and the node of each part of the page.
    Words outside ``words`` don't count. Text, and nameless elements that are inline or a div around all the text,
    belong to the block around them."""
    nodes: dict[tuple, int] = {}
    members = []
    for parent, (tag, *names), text, (kind, whole) in zip(page.parents, page.looks, page.texts, _kinds(page)):
        known = names if words is None else [w for w in names if w in words]
        if text is not None or (not known and (tag in INLINE or (tag == "div" and whole))):
            members.append(members[parent])
        else:
            members.append(nodes.setdefault((members[parent] if parent >= 0 else -1, (tag, kind, *known)), len(nodes)))
    return tuple(nodes), members


class ContentModel:
    """Counts of labelled pages as potentials of parent and child. ``counts`` has a number for each
    ``(feature, parent's state, state, value)``; what a child looks like depends on both states, since
    it is where one thing begins within another that elements are named for it."""

    def __init__(self, counts: dict[tuple, int]):
        tables = defaultdict(Counter)
        for (feature, parent, state, value), n in counts.items():
            tables[feature][parent, state, value] += n
        self.words = frozenset(v for *_, v in tables["word"])
        children = [[sum(n for (a, b, _), n in tables["tag"].items() if (a, b) == (p, s)) for s in range(3)] for p in range(3)]
        self.looks = {f: self._rates(tables[f]) for f in ("tag", "kind")}
        # The share of such children that carry the word.
        self.worded = {w: [[(tables["word"][p, s, w] + 0.05) / (children[p][s] + 1) for s in range(3)] for p in range(3)] for w in self.words}
        self.edges = [[(n + 0.05) / (sum(row) + 0.15) for n in row] for row in children]

    @staticmethod
    def _rates(table: Counter) -> dict:
        values = {v for *_, v in table} | {None}
        totals = [[sum(table[p, s, v] for v in values) for s in range(3)] for p in range(3)]
        return {v: [[(table[p, s, v] + 0.5) / (totals[p][s] + 0.5 * len(values)) for s in range(3)] for p in range(3)] for v in values}

    def _potential(self, look: tuple) -> list[list[float]]:
        """For each state of the parent, how likely each state and this look are together."""
        tag, kind, *words = look
        factors = [self.edges, self.looks["tag"].get(tag, self.looks["tag"][None]),
                   self.looks["kind"].get(kind, self.looks["kind"][None]), *[self.worded[w] for w in words]]
        return [[math.prod(f[p][s] for f in factors) for s in range(3)] for p in range(3)]

    def main_probabilities(self, nodes: tuple) -> list[float]:
        """Each node's probability of being main text: messages run up the tree, then down. The page
        itself counts as part of a frame."""
        potentials = [self._potential(look) for _, look in nodes]
        inside = [[1.0] * 3 for _ in nodes]
        upward = [[1.0] * 3 for _ in nodes]
        for i in range(len(nodes) - 1, 0, -1):  # children come after their parents
            parent = nodes[i][0]
            upward[i] = _normal([sum(a * b for a, b in zip(potentials[i][p], inside[i])) for p in range(3)])
            inside[parent] = _normal([a * m for a, m in zip(inside[parent], upward[i])])
        potentials[0][FRAME][OTHER] = 0.0  # a page is a frame or main text itself
        beliefs = [_normal([a * b for a, b in zip(potentials[0][FRAME], inside[0])])]
        for i in range(1, len(nodes)):
            without = [b / m for b, m in zip(beliefs[nodes[i][0]], upward[i])]
            beliefs.append(_normal([sum(without[p] * potentials[i][p][s] for p in range(3)) * inside[i][s] for s in range(3)]))
        return [b[MAIN] for b in beliefs]


def _normal(weights: list[float]) -> list[float]:
    total = math.fsum(weights)
    return [max(w / total, 1e-200) for w in weights] if total else [1 / len(weights)] * len(weights)


def _labelled_counts(html: str) -> Iterator[tuple[str, int, int, str]]:
    page = parse(html)
    nodes, members = model_tree(page)
    own, states = [], {}
    for label, parent, member in zip(page.labels, page.parents, members):
        own.append({"true": MAIN, "false": OTHER}.get(label, own[parent] if parent >= 0 else FRAME))
        states.setdefault(member, own[-1])
    for i, (parent, (tag, kind, *words)) in enumerate(nodes):
        above = states[parent] if parent >= 0 else FRAME
        for feature, value in [("tag", tag), ("kind", kind), *(("word", w) for w in words)]:
            yield feature, above, states[i], value


def train(labelled: DataFrame) -> ContentModel:
    """A model from ``labelled(html)``, pages whose elements carry ``data-main="true"`` (main text) or
    ``"false"`` where that changes. What is collected is one count for each tag and word of the labels' pages."""
    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = Counter()
        for batch in batches:
            for html in batch["html"].dropna():
                total.update(_labelled_counts(html))
        yield pd.DataFrame([(*k, n) for k, n in total.items()], columns=["feature", "parent", "state", "value", "n"])

    rows = labelled.select("html").mapInPandas(counts, "feature string, parent int, state int, value string, n long")
    found = rows.groupBy("feature", "parent", "state", "value").agg(F.sum("n").alias("n")).collect()
    return ContentModel({(r.feature, r.parent, r.state, r.value): r.n for r in found})


def extract_text(html: str | None, model: ContentModel, known: dict | None = None) -> str:
    """The main text of one page. ``known`` keeps the probabilities of trees seen before, since the pages of a
    site share few."""
    page = parse(html or "")
    nodes, members = model_tree(page, model.words)
    known = {} if known is None else known
    if nodes not in known:
        if len(known) >= 10_000:
            known.clear()
        known[nodes] = model.main_probabilities(nodes)
    main = known[nodes]
    parts, skipped = [], False
    for text, gap, member in zip(page.texts, page.gaps, members):
        if text is not None:
            keep = main[member] >= 0.5
            if keep:
                parts.append(f" {text}" if gap or skipped else text)
            skipped = not keep
    return " ".join("".join(parts).split())


def extract(pages: DataFrame, model: ContentModel, html: str = "html") -> DataFrame:
    """``pages`` with a column ``text`` (replacing one of that name): the main text, in page order. White space,
    also between blocks, becomes one space; character references are decoded.

    A page that is NULL, empty or has no main text gives an empty text. Pages of any length are read whole.
    Repeated pages give the same text, and an empty table no rows.
    """
    bound_batches(pages.sparkSession)

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = {}
        for batch in batches:
            yield pd.Series([extract_text(page, model, known) for page in batch], dtype=object)

    return pages.withColumn("text", texts(pages[html]))
