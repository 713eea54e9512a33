"""Main text of web pages by a tree-structured graphical model.

The block elements of a page form a tree.  Each is either part of the region
that holds the article or of something else: a menu, an advert, comments.  An
element's own features (tag, class names, share of linked text ...) give its
potential; a potential between parent and child makes children follow their
parents.  Sum-product messages, passed upward and then downward, give each
element's exact probability of being content.

Weights start from prior values and are fitted to labelled pages.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark picture q rp rt ruby s samp "
    "small source span strike strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never text of the page.
SILENT = set("script style noscript template title textarea select button iframe object svg math canvas audio video head".split())
#: Elements whose content the parser takes as it is, up to their end tag.
RAW = set("script style noscript template title textarea iframe".split())
#: Start tags that may stand in a head; any other one ends it, as text does.
IN_HEAD = set("html head base link meta title script style noscript template".split())
#: Start tags that end an open element of these names, and the containers that keep it open.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
MAIN = {"article", "main"}
ASIDE = {"nav", "footer", "aside", "form", "menu", "dialog"}
#: Words in class, id and role that name something beside the article, or the article.
BESIDE_WORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer "
    "discussion disqus footer gdpr header hidden legal login masthead menu modal nav navbar navigation newsletter notice overlay "
    "pager pagination popup promo promotion recommended related reply replies respond search share sharing sidebar signup social "
    "sponsor sponsored subscribe tags toolbar widget".split()
)
#: Those that inside an article name a part of it, such as a subheading or a paragraph on the law.
PART_WORDS = {"discussion", "header", "legal", "response", "search"}
#: Words of names that describe a layout, such as "with-sidebar", and not the element itself.
LAYOUT_WORDS = {"has", "no", "with", "without"}
#: Topics that blogs add to an article's class names.
TOPICS = re.compile(r"\b(?:category|tag)-[^\s\"'>]+", re.I)
MAIN_WORDS = set("article articlebody body content entry main post story text".split())
#: A quote counts only after an equals sign; what the page's end cuts off is no text.  Time grows in step with the page.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:=\s*+\"[^\"]*\"|=\s*+'[^']*'|[^>])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.S,
)
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
HIDDEN = re.compile(r"\shidden(?=[\s>=/])|aria-hidden\s*=\s*\"?true|display\s*:\s*none", re.I)
CAMEL = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Prior weights: log-odds that each feature adds.
PRIOR = {
    "bias": 0.5,
    "tag main": 3.0,
    "tag aside": -5.0,
    "tag header": -4.0,
    "words beside": -5.0,
    "words main": 1.5,
    "hidden": -5.0,
    "outside main": -5.0,
    "linked": -3.0,
    "prose": 1.0,
    "short": -0.3,
    # Between parent and child: leaving the article's region is easy, entering it from elsewhere is not.
    "leaves": -1.5,
    "enters": -7.0,
}


@dataclass(slots=True)
class Block:
    """A block element: its place in the tree, its features and its own text between child blocks."""

    tag: str
    parent: int
    words: set = field(default_factory=set)
    hidden: bool = False
    letters: int = 0
    linked: int = 0
    stops: int = 0


def parse(html: str) -> tuple[list[Block], list[tuple[int, str]]]:
    """Blocks of a page in document order (parents first) and its runs of text as ``(block, text)``."""
    blocks, runs, held, stack = [Block("html", -1)], [], [], [0]
    link_depth, at = 0, 0
    places: dict[str, list[int]] = {}  # depths of the open elements of each name

    def flush() -> None:
        if not held:
            return
        text = " ".join("".join(held).split())
        held.clear()
        if text:
            runs.append((stack[-1], text))

    def close(depth: int) -> None:
        nonlocal link_depth
        flush()
        for block in stack[depth:]:
            places[blocks[block].tag].pop()
        del stack[depth:]
        link_depth = link_depth if link_depth <= depth else 0

    def open_depth(names: set, barriers: set) -> int:
        depth = max((places[n][-1] for n in names if places.get(n)), default=0)
        return depth if all(places[n][-1] <= depth for n in barriers if places.get(n)) else 0

    def leave_head() -> None:
        if blocks[stack[-1]].tag == "head":
            close(len(stack) - 1)

    def add(text: str) -> None:
        if not text.isspace():
            leave_head()
        text = unescape(text) if "&" in text else text
        held.append(text)
        block, letters = blocks[stack[-1]], len(text)
        block.letters += letters
        block.linked += letters if link_depth else 0
        block.stops += text.count(".") + text.count(",")

    while match := TOKEN.search(html, at):
        if match.start() > at:
            add(html[at : match.start()])
        at = match.end()
        tag = (match["tag"] or "").lower()
        if not tag:
            continue
        if match["end"]:
            if tag == "a":
                link_depth = 0
            elif tag not in INLINE and places.get(tag):
                close(places[tag][-1])
            continue
        if tag not in IN_HEAD:
            leave_head()
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            if tag not in ("noscript", "template", "iframe", "textarea"):
                continue
            flush()
            continue
        if tag in INLINE:
            if tag == "br":
                held.append(" ")
            link_depth = len(stack) if tag == "a" else link_depth
            continue
        if tag == "html":
            continue
        if places.get("p") and (depth := open_depth({"p"}, {"table", "td", "th", "li", "button", "object"})):
            close(depth)
        if tag in CLOSES:
            names, barriers = CLOSES[tag]
            while depth := open_depth(names, barriers):
                close(depth)
        flush()
        if tag in VOID:
            continue
        rest = TOPICS.sub("", match["rest"]) if tag in MAIN else match["rest"]
        found = {w.lower() for groups in NAMES.findall(rest) for w in CAMEL.findall(" ".join(groups))} if "=" in rest else set()
        blocks.append(Block(tag, stack[-1], found, bool(HIDDEN.search(" " + rest)) if len(rest) > 6 else False))
        places.setdefault(tag, []).append(len(stack))
        stack.append(len(blocks) - 1)
    if at < len(html):
        add(html[at:])
    flush()
    return blocks, runs


def main_regions(blocks: list[Block]) -> list[bool]:
    """Which blocks mark the page's main region: main elements, and articles that are no comments, teasers or the like.

    Those are known by their own name or that of an element around them.
    """
    beside, regions = [], []
    for block in blocks:
        named = block.tag not in ("html", "body", "main") and bool(block.words & BESIDE_WORDS) and not block.words & LAYOUT_WORDS
        beside.append(named or (block.parent >= 0 and beside[block.parent]))
        regions.append(block.tag == "main" or (block.tag == "article" and not beside[-1]))
    return regions


def beside_words(block: Block, inside: bool) -> set:
    """Words in the block's name that set it apart from the article; ``inside`` one, parts of it may have such names."""
    return block.words & BESIDE_WORDS - (PART_WORDS if inside else set())


def features(blocks: list[Block], landmarks: bool = True) -> list[dict[str, float]]:
    """Features of each block; without ``landmarks``, as if the page had no article or main element."""
    count, main = len(blocks), main_regions(blocks)
    inside, leads = [False] * count, [False] * count
    letters, linked = [b.letters for b in blocks], [b.linked for b in blocks]
    for i, block in enumerate(blocks):
        inside[i] = landmarks and (main[i] or (block.parent >= 0 and inside[block.parent]))
    for i in range(count - 1, 0, -1):
        parent = blocks[i].parent
        letters[parent] += letters[i]
        linked[parent] += linked[i]
        leads[parent] |= leads[i] or inside[i]
    out = []
    for i, block in enumerate(blocks):
        f = {"bias": 1.0}
        if landmarks and main[i]:
            f["tag main"] = 1.0
        if block.tag in ASIDE:
            f["tag aside"] = 1.0
        if block.tag == "header" and not inside[i]:
            f["tag header"] = 1.0
        if block.tag not in ("html", "body") and not main[i]:
            if beside_words(block, inside[i]):
                f["words beside"] = 1.0
            elif block.words & MAIN_WORDS:
                f["words main"] = 1.0
            elif not inside[i]:
                f |= {f"name {word}": 1.0 for word in block.words}
        if block.hidden:
            f["hidden"] = 1.0
        if leads[0] and not inside[i] and not leads[i]:
            f["outside main"] = 1.0
        if letters[i] and not leads[i] and not inside[i]:
            f["linked"] = linked[i] / letters[i]
        if block.letters:
            f["prose" if block.stops and block.letters > 80 else "short"] = 1.0
        out.append(f)
    return out


def _soft(a: float, b: float) -> float:
    """log(exp(a) + exp(b))"""
    high, low = (a, b) if a > b else (b, a)
    return high + math.log1p(math.exp(low - high))


def marginals(
    parents: list[int], own: list[float], leaves: float, enters: float, edges: bool = True
) -> tuple[list[float], list[tuple[float, float]]]:
    """Sum-product on a tree whose parents precede their children.

    ``own`` holds log-odds; ``leaves`` weighs a child outside a parent inside,
    ``enters`` the reverse.  Returns each node's log-odds, and for each edge
    the probabilities of the two mixed states, which only fitting needs: without
    ``edges`` they are left at 0.
    """
    count = len(parents)
    up, sent = list(own), [0.0] * count
    for i in range(count - 1, 0, -1):
        sent[i] = _soft(leaves, up[i]) - _soft(0.0, enters + up[i])
        up[parents[i]] += sent[i]
    belief, mixed = [0.0] * count, [(0.0, 0.0)] * count
    belief[0] = up[0]
    for i in range(1, count):
        rest = belief[parents[i]] - sent[i]
        belief[i] = up[i] + _soft(enters, rest) - _soft(0.0, leaves + rest)
        if edges:
            total = _soft(_soft(0.0, rest + up[i]), _soft(rest + leaves, enters + up[i]))
            mixed[i] = (math.exp(rest + leaves - total), math.exp(enters + up[i] - total))
    return belief, mixed


def _odds(weights: dict[str, float], rows: list[dict[str, float]]) -> list[float]:
    return [sum(weights.get(k, 0.0) * v for k, v in f.items()) for f in rows]


def landmark_labels(blocks: list[Block]) -> list[int]:
    """Labels that a page's author gave: 1 for blocks in or around its article or main element, without asides."""
    labels, main = [0] * len(blocks), main_regions(blocks)
    for i, block in enumerate(blocks):
        inside = main[i] or (block.parent >= 0 and labels[block.parent] == 1)
        labels[i] = int(inside and block.tag not in ASIDE and not beside_words(block, True))
    for i in range(len(blocks) - 1, 0, -1):
        if labels[i]:
            labels[blocks[i].parent] = 1
    return labels


def fit_weights(pages: list[str], rounds: int = 30, rate: float = 0.5, pull: float = 0.02) -> dict[str, float]:
    """Fit the weights to pages whose authors marked the article.

    Each page counts twice, the second time with the marks hidden from the
    features, so that text, links and the names that sites give their elements
    are learned too.  Gradient ascent on the likelihood, with steps scaled by
    each weight's earlier slopes; ``pull`` holds the weights near their priors,
    those of names near 0, so that names on few pages count little.
    """
    cases = []
    for html in pages:
        blocks, _ = parse(html)
        if any(main_regions(blocks)):
            labels, parents = landmark_labels(blocks), [b.parent for b in blocks]
            cases += [(parents, features(blocks, marks), labels) for marks in (True, False)]
    weights = dict.fromkeys((k for _, rows, _ in cases for f in rows for k in f), 0.0) | PRIOR
    squares = dict.fromkeys(weights, 1e-12)
    for _ in range(rounds if cases else 0):
        slope = {k: pull * (PRIOR.get(k, 0.0) - w) for k, w in weights.items()}
        for parents, rows, labels in cases:
            belief, mixed = marginals(parents, _odds(weights, rows), weights["leaves"], weights["enters"])
            share = 1 / len(cases)
            for i, (f, odds, label) in enumerate(zip(rows, belief, labels)):
                gap = (label - 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))) * share
                for k, v in f.items():
                    slope[k] += gap * v
                if i:
                    above = labels[parents[i]]
                    slope["leaves"] += (float(above > label) - mixed[i][0]) * share
                    slope["enters"] += (float(above < label) - mixed[i][1]) * share
        for k, steep in slope.items():
            squares[k] += steep * steep
            weights[k] += rate * steep / math.sqrt(squares[k])
    return weights


def main_text(html: str | None, weights: dict[str, float]) -> str:
    """Text of the blocks that are content with a probability over one half, one line each."""
    blocks, runs = parse(html or "")
    if not runs:
        return ""
    belief, _ = marginals([b.parent for b in blocks], _odds(weights, features(blocks)), weights["leaves"], weights["enters"], edges=False)
    silent = [b.tag in SILENT for b in blocks]
    for i, block in enumerate(blocks[1:], 1):
        silent[i] |= silent[block.parent]
    return "\n".join(text for block, text in runs if belief[block] > 0 and not silent[block])


def train_weights(pages: DataFrame, sample: int = 200) -> dict[str, float]:
    """Weights fitted to the ``sample`` pages with an article or main element whose ``html`` has the smallest hashes."""
    marked = pages.where(F.col("html").rlike("(?i)<(article|main)[\\s>]"))
    keys = marked.select(F.xxhash64("html").alias("h")).distinct().orderBy("h").limit(sample).agg(F.max("h")).first()[0]
    if keys is None:
        return dict(PRIOR)
    chosen = marked.where(F.xxhash64("html") <= keys).select("html").distinct()
    return fit_weights(sorted(r["html"] for r in chosen.collect()))


def extract_main_text(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Add ``text`` (the article, a line for each block) and ``n_chars`` to ``pages (html, ...)`` in place of ``html``.

    White space in a block becomes one blank and character references are
    decoded.  A null or empty page, or one without an article, gives an empty
    text.  Pages are read whole, in time that grows in step with their length.
    Columns named ``text`` or ``n_chars`` are replaced.
    """

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(html, weights) for html in batch], dtype=object)

    found = pages.withColumn("text", extract(F.col("html").cast("string")))
    return found.withColumn("n_chars", F.length("text").cast("long")).drop("html")
