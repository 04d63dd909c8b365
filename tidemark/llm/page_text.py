"""Main text of web pages from a tree-structured graphical model.

The block elements of a page form a tree.  Each is content or not; its own
features (tag, class words, text, links) speak for one or the other, and a
potential on every parent-child pair ties neighbours together.  Sum-product
messages, once up and once down the tree, give each block's exact probability
of being content.  The weights are learned from labelled pages by maximum
likelihood, using the same messages.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable
from dataclasses import dataclass, field
from math import exp, log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.workers import ship_by_value

# Attribute that marks labelled pages: "yes" for the main text, "no" for what is not part of it.
LABEL = "data-main"
MARKUP = r"""(?xs) <!--.*?(?:-->|\Z) | <[!?][^>]*> |
    <(?P<end>/?) (?P<tag>[a-zA-Z][^\s/>]*) (?P<more>(?:[^>"']++ | "[^"]*+" | '[^']*+' | ["'])*+) >"""
ATTRIBUTE = r"""(?s)\b(class|id|role|data-main)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))"""
# Elements whose content is not page text: up to the closing tag whatever stands there, or markup that ends with its parent.
RAW = frozenset("script style textarea title".split())
HIDDEN = frozenset("template noscript iframe object svg select button".split())
# Elements that stand within a line of text; all others end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark "
                   "q ruby rp rt s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base col embed hr link meta param source track".split())
# An opening tag also closes an open element of these kinds, looked for up to the nearest enclosing one.
CLOSES = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr", "table"),
          "td": ("td th", "tr table"), "th": ("td th", "tr table")}
PARAGRAPH_STAYS_IN = frozenset("table td th li body html div section article".split())
LIMIT = 30.0
# Bound of a pair potential, so that a block can always differ from what surrounds it.
STRONGEST = 4.0


@dataclass
class Page:
    """Block elements in page order (a parent before its children) and the text blocks they hold."""

    tag: list[str] = field(default_factory=list)
    parent: list[int] = field(default_factory=list)
    words: list[list[str]] = field(default_factory=list)
    label: list[int] = field(default_factory=list)
    linked: list[int] = field(default_factory=list)
    blocks: list[tuple[int, str]] = field(default_factory=list)


def parse(source: str) -> Page:
    """Read a page's block elements; tags may be missing, unclosed or out of order."""
    markup, attribute = re.compile(MARKUP), re.compile(ATTRIBUTE)
    page, stack, run, links, at = Page(), [], [], 0, 0
    hidden: list[str] = []  # open hidden element and the elements open in it

    def open_element(tag: str, more: str) -> None:
        given = {m[1]: m[2] or m[3] or m[4] or "" for m in attribute.finditer(more)} if "=" in more else {}
        above = stack[-1] if stack else -1
        inherited = page.label[above] if stack else 0
        page.tag.append(tag)
        page.parent.append(above)
        page.words.append(re.findall("[a-z]+", " ".join(v for k, v in given.items() if k != LABEL).lower()))
        page.label.append({"yes": 1, "no": 0}.get(given.get(LABEL), inherited))
        page.linked.append(0)
        stack.append(len(page.tag) - 1)

    def end_block() -> None:
        text = " ".join(html.unescape("".join(run)).split()) if run else ""
        if text:
            page.blocks.append((stack[-1], text))
        run.clear()

    def close(tags: str, within: Iterable[str] = ()) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            if page.tag[stack[depth]] in tags.split():
                del stack[depth:]
                return
            if page.tag[stack[depth]] in within:
                return

    open_element("html", "")
    last = source.rfind(">") + 1  # no tag ends behind this, so none is looked for there
    tail = source.find("<!--", last)
    if tail >= 0:
        source = source[:tail]
    while at < len(source):
        found = markup.search(source, at, last)
        text = source[at: found.start() if found else len(source)]
        if text and not hidden:
            run.append(text)
            if links:
                page.linked[stack[-1]] += len(text)
        if not found:
            break
        at = found.end()
        if found[0].startswith("<!--") and not found[0].endswith("-->"):
            break  # a comment without an end hides the rest
        if not found["tag"]:
            continue
        tag = found["tag"].lower()
        if tag in INLINE:
            if tag == "a":
                links = 0 if found["end"] else 1
            elif tag == "br":
                run.append(" ")
            continue
        if tag in RAW:
            if not found["end"] and not found["more"].endswith("/"):
                past = re.compile(f"</{re.escape(tag)}[^>]*>", re.I).search(source, at)
                at = past.end() if past else len(source)
            continue
        if hidden and found["end"] and tag not in hidden and any(page.tag[i] == tag for i in stack[1:]):
            hidden.clear()  # its parent ends
        if hidden or tag in HIDDEN:
            if not found["end"]:
                if tag not in EMPTY and not found["more"].endswith("/"):
                    hidden.append(tag)
            elif tag in hidden:
                del hidden[len(hidden) - 1 - hidden[::-1].index(tag):]
            continue
        end_block()
        links = 0
        if found["end"]:
            close(tag)
        elif tag not in EMPTY and tag != "html":
            close("p", PARAGRAPH_STAYS_IN)
            if tag in CLOSES:
                kinds, within = CLOSES[tag]
                close(kinds, within.split())
            open_element(tag, found["more"])
    end_block()
    return page


def features(page: Page) -> list[list[str]]:
    """What speaks for or against each element being content."""
    size, sentences, children = ([0] * len(page.tag) for _ in range(3))
    for node, text in page.blocks:
        size[node] += len(text)
        sentences[node] += text.endswith((".", "!", "?", ":", "…", "。"))
    for above in page.parent[1:]:
        children[above] += 1
    out = []
    for i, tag in enumerate(page.tag):
        above = page.parent[i]
        own = ["tag " + tag, f"in {page.tag[above]}" if above >= 0 else "top", *("word " + w for w in page.words[i]),
               f"size {min(size[i], 4000).bit_length()}", f"children {min(children[i], 64).bit_length()}"]
        if size[i]:
            own += [f"links {min(4, 4 * page.linked[i] // size[i])}", f"sentence {sentences[i] > 0}"]
        out.append(own)
    return out


@dataclass
class PageModel:
    """Weights of features, and potentials of (parent, child) pairs next to "neither is content"."""

    weights: dict[str, float] = field(default_factory=dict)
    pairs: dict[tuple[int, int], float] = field(default_factory=lambda: {(0, 1): -1.0, (1, 0): -1.0, (1, 1): 1.0})

    def beliefs(self, page: Page, seen: list[list[str]]) -> tuple[list[float], list[float], list[float]]:
        """Log odds of each element being content, and per child: without its parent, and its parent without it."""
        get = self.weights.get
        e01, e10, e11 = (exp(self.pairs[p]) for p in ((0, 1), (1, 0), (1, 1)))
        below = [max(-LIMIT, min(LIMIT, sum(get(f, 0.0) for f in own))) for own in seen]
        upward = [0.0] * len(below)
        for i in range(len(below) - 1, 0, -1):
            odds = exp(max(-LIMIT, min(LIMIT, below[i])))
            upward[i] = log((e10 + e11 * odds) / (1 + e01 * odds))
            below[page.parent[i]] += upward[i]
        belief, rest = list(below), [0.0] * len(below)
        for i in range(1, len(below)):
            rest[i] = belief[page.parent[i]] - upward[i]
            odds = exp(max(-LIMIT, min(LIMIT, rest[i])))
            belief[i] = below[i] + log((e01 + e11 * odds) / (1 + e10 * odds))
        return belief, below, rest

    def main_text(self, source: str | None) -> str:
        """Blocks that are more likely content than not, in page order, two line ends between them."""
        page = parse(source or "")
        belief, _, _ = self.beliefs(page, features(page))
        return "\n\n".join(text for node, text in page.blocks if belief[node] > 0)


def chance(log_odds: float) -> float:
    return 1 / (1 + exp(-max(-LIMIT, min(LIMIT, log_odds))))


def fit_pages(labelled: Iterable[str], epochs: int = 12, rate: float = 0.1, decay: float = 1e-3) -> PageModel:
    """Learn from pages whose main text is marked with ``data-main`` attributes.

    Steps follow the exact gradient of the likelihood: what the labels say
    minus what the messages expect, for features and for pairs.
    """
    pages = [parse(source) for source in labelled]
    seen = [features(page) for page in pages]
    model = PageModel()
    for epoch in range(epochs):
        step = rate / (1 + epoch / 3)
        for page, own in zip(pages, seen):
            belief, below, rest = model.beliefs(page, own)
            for i, names in enumerate(own):
                change = step * (page.label[i] - chance(belief[i]))
                if abs(change) > 1e-4:
                    for name in names:
                        model.weights[name] = model.weights.get(name, 0.0) * (1 - step * decay) + change
            change = dict.fromkeys(model.pairs, 0.0)
            for i in range(1, len(own)):
                joint = {(a, b): exp(max(-LIMIT, min(LIMIT, a * rest[i] + b * below[i] + model.pairs.get((a, b), 0.0))))
                         for a in (0, 1) for b in (0, 1)}
                total = sum(joint.values())
                for pair in change:
                    change[pair] += (pair == (page.label[page.parent[i]], page.label[i])) - joint[pair] / total
            for pair, value in change.items():
                model.pairs[pair] = max(-STRONGEST, min(STRONGEST, model.pairs[pair] + step * value / len(own)))
    return model


def main_text_column(source: Column | str, model: PageModel) -> Column:
    """Main text of a column of HTML pages; empty for null and for pages without any."""
    ship_by_value()

    @F.arrow_udf("string")
    def text(pages: pa.Array) -> pa.Array:
        return pa.array([model.main_text(page.as_py()) for page in pages], pa.string())

    return text(source)


def extract_pages(pages: DataFrame, model: PageModel) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` for every page."""
    text = pages.select("page_id", "url", main_text_column("html", model).alias("text"))
    return text.withColumn("n_chars", F.length("text").cast("long"))
