"""Main text of web pages, by boosted trees over the nodes of the document tree.

Every element is scored from its own markup and from the text below it. The
scores are turned into one consistent choice per page: a rejected element takes
its whole subtree along.
"""

from __future__ import annotations

import html
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadpulse.llm.trees import Trees, fit_trees

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head script style noscript template title iframe object svg canvas select textarea button".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code del dfn em font i img ins kbd label mark q s samp small span strike strong sub "
                   "sup time tt u var wbr".split())
RAW = frozenset("script style textarea title".split())
# An opening tag of the first kind ends an open element of the second kinds.
ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"},
        "th": {"td", "th", "p"}, "option": {"option"}, "body": {"head"}}
WALLS = frozenset("ul ol dl table div article section main body aside nav header footer form".split())
TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)", re.S)
# The rest of a tag. As in browsers, quotes count only at the start of a value; a value that never ends takes the rest of the page.
REST = re.compile(r"""((?>[^>=]+|=\s*+(?>"[^"]*"|'[^']*'|(?!["'])[^\s>]*))*+)>""")
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
NAMING = frozenset(["class", "id", "role", "aria-label"])
INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
PARAGRAPH, LIGHT = frozenset(["p"]), INLINE | {"p", "li"}
TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Words in class, id, role and label attributes that speak against and for main text.
AGAINST = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs byline comment comments complementary "
                    "consent contentinfo cookie cookies disclaimer disqus feedback foot footer form head header login masthead menu modal nav "
                    "navbar navigation newsletter notice notification outbrain overlay pager pagination popup privacy promo promoted "
                    "promotion recommended related replies reply respond search share sharing sidebar signup social sponsor sponsored "
                    "subscribe taboola tags toolbar topbar widget".split())
FOR = frozenset("article body content entry main post story text".split())
BAD_TAGS = frozenset("nav footer aside form header menu dialog".split())
GOOD_TAGS = frozenset("article main section".split())
FEATURES = ["bad_tag", "good_tag", "against", "for", "log_text", "link_share", "tag_density", "depth", "sibling_share", "siblings",
            "prose_share", "inside_article", "heading", "page_share", "holds_article", "holds_title", "holds_surroundings", "form"]
MONOTONE = {0: -1, 2: -1}
PAGES_AT_ONCE = 256
# Natural logarithm of 2: elements are chosen from a chance of one half.
LEAST_CHANCE = 0.6931


class Node:
    __slots__ = ("tag", "parent", "block", "children", "attributes", "words", "hidden", "chars", "linked", "marks", "tags")

    def __init__(self, tag: str, parent: Node | None, attributes: str) -> None:
        self.tag, self.parent, self.attributes = tag, parent, attributes
        self.children: list[Node | str] = []
        self.chars = self.linked = self.marks = self.tags = 0
        self.block: Node | None = None      # the nearest element around it that isn't inline
        self.words, self.hidden = frozenset(), tag in HIDDEN
        if attributes and not self.hidden:
            found = {name.lower(): a or b or c for name, a, b, c in ATTRIBUTE.findall(attributes)}
            self.hidden = "hidden" in found or bool(INVISIBLE.search(found.get("style", "")))
            # Names on the page as a whole tell about its layout, not about its text.
            if tag not in ("html", "body"):
                self.words = frozenset(w.lower() for k in NAMING & found.keys() for w in TOKEN.findall(found[k]))


def parse(page: str) -> Node:
    """The element tree of a page, with text as strings. Unclosed elements end where their parent does."""
    root = node = Node("", None, "")
    at, low, opened = 0, None, Counter()

    def leave(last: Node) -> Node:
        """Close all elements up to ``last``."""
        up = node
        while up is not last.parent:
            opened[up.tag] -= 1
            up = up.parent
        return up

    while found := TAG.search(page, at):
        if found.start() > at:
            node.children.append(page[at:found.start()])
        at = found.end()
        closing, tag = found.groups()
        if not tag:
            continue
        if not (rest := REST.match(page, at)):
            return root
        at, tag, rest = rest.end(), tag.lower(), rest[1]
        if closing:
            if opened[tag]:
                up = node
                while up.parent and up.tag != tag and not (tag in LIGHT and up.tag in WALLS):
                    up = up.parent
                if up.parent and up.tag == tag:
                    node = leave(up)
            continue
        ends = ENDS.get(tag, ()) if tag in ENDS else () if tag in INLINE else PARAGRAPH
        if left := sum(opened[t] for t in ends):
            up, last = node, None
            while left and up.parent and up.tag not in WALLS:
                if up.tag in ends:
                    last, left = up, left - 1
                up = up.parent
            if last:
                node = leave(last)
        child = Node(tag, node, rest)
        node.children.append(child)
        if tag in RAW:
            low = low or page.lower()
            end, first = low.find(f"</{tag}", at), at
            at = len(page) if end < 0 else end
            if tag not in HIDDEN:
                child.children.append(page[first:at])
        if tag not in VOID and not rest.endswith("/"):
            node = child
            opened[tag] += 1
    if at < len(page):
        node.children.append(page[at:])
    return root


def elements(root: Node) -> list[Node]:
    """Visible block elements with text, in page order, with the text statistics of their subtrees filled in."""
    found, todo = [], [root]
    while todo:
        node = todo.pop()
        found.append(node)
        around = node.block if node.tag in INLINE else node
        for child in reversed(node.children):
            if isinstance(child, Node) and not child.hidden:
                child.block = around
                todo.append(child)
    for node in reversed(found):
        node.tags += 1
        for text in node.children:
            if isinstance(text, str) and (text := text.strip()):
                node.chars += len(text)
                node.marks += text.count(".") + text.count(",")
        if node.tag == "a":
            node.linked = node.chars
        if up := node.parent:
            up.chars, up.linked, up.marks, up.tags = up.chars + node.chars, up.linked + node.linked, up.marks + node.marks, up.tags + node.tags
    return [n for n in found if n.chars and n.tag not in INLINE]


def features(nodes: list[Node]) -> np.ndarray:
    """FEATURES of each element."""
    rows, depth, inside, held = [], {}, {}, {id(n): [False, False, 0] for n in nodes}
    for node in reversed(nodes):
        own, up = held[id(node)], node.block
        if up is not None:
            around, off = held[id(up)], len(node.words & AGAINST)
            around[0] |= own[0] or node.tag in ("article", "main") or bool(node.words & FOR) and not off
            around[1] |= own[1] or node.tag == "h1"
            around[2] += own[2] + (node.tag in BAD_TAGS or off > 0)
    for node in nodes:
        up = node.block
        depth[id(node)] = depth[id(up)] + 1 if up else 0
        inside[id(node)] = bool(up and inside[id(up)]) or node.tag in ("article", "main")
        chars = max(node.chars, 1)
        article, title, surroundings = held[id(node)]
        rows.append((node.tag in BAD_TAGS and node.tag != "form", node.tag in GOOD_TAGS, len(node.words & AGAINST), len(node.words & FOR), np.log1p(node.chars),
                     node.linked / chars, node.tags / chars, depth[id(node)], node.chars / max(up.chars, 1) if up else 1,
                     len(up.children) if up else 1, node.marks / chars, inside[id(node)], node.tag in ("h1", "h2", "h3", "h4", "h5", "h6"),
                     node.chars / max(nodes[0].chars, 1), article, title, min(surroundings, 5), node.tag == "form"))
    return np.array(rows, dtype=np.float64).reshape(-1, len(FEATURES))


def consistent(nodes: list[Node], score: np.ndarray) -> set[int]:
    """Ids of the chosen elements.

    A score is the log-odds that an element is main text, given that its parent
    is. The chance that it and all its ancestors are can only fall on the way
    down, so choosing by it never keeps a part of something rejected.
    """
    chance, chosen = {}, set()
    for node, own in zip(nodes, (-np.logaddexp(0, -score)).tolist()):
        up = node.block
        chance[id(node)] = total = own + (chance[id(up)] if up else 0.0)
        if total > -LEAST_CHANCE:
            chosen.add(id(node))
    return chosen


def blocks(root: Node, known: set[int], chosen: set[int]) -> list[str]:
    """Texts of the chosen elements in page order, cut at block elements, with white space made single."""
    out, parts, todo = [], [], [root]
    while todo:
        item = todo.pop()
        if isinstance(item, str):
            parts.append(item)
        elif item is None or item.tag not in INLINE:
            if text := " ".join(html.unescape("".join(parts)).split()):
                out.append(text)
            parts = []
        elif item.tag == "br":
            parts.append(" ")
        if isinstance(item, Node) and not item.hidden and (id(item) not in known or id(item) in chosen):
            if item.tag not in INLINE:
                todo.append(None)
            todo.extend(reversed(item.children))
    if text := " ".join(html.unescape("".join(parts)).split()):
        out.append(text)
    return out


def extract(pages: list[str], model: Trees) -> list[str]:
    """The main text of each page; the elements of all pages are scored together."""
    roots = [parse(page) for page in pages]
    nodes = [elements(root) for root in roots]
    score = model.score(np.concatenate([features(n) for n in nodes])) if pages else np.empty(0)
    cuts = np.cumsum([len(n) for n in nodes])[:-1]
    return ["\n\n".join(blocks(root, {id(n) for n in own}, consistent(own, part)))
            for root, own, part in zip(roots, nodes, np.split(score, cuts))]


def sample_page(chance: random.Random) -> str:
    """A made-up page in markup of varied style, whose elements carry ``keep`` or ``drop`` as the last attribute.

    What lies within a dropped element is unmarked: it is never judged on its own.
    """
    word = lambda: "".join(chance.choice("aeiou") + chance.choice("bdklmnrst") for _ in range(chance.randint(1, 4)))
    words = lambda n: " ".join(word() for _ in range(n))
    prose = lambda: ". ".join(words(chance.randint(2, 14)).capitalize() for _ in range(chance.randint(1, 9))) + "."
    links = lambda n, tag: "".join(f"<{tag}><a href='/x'>{words(chance.randint(1, 3))}</a></{tag}>" for _ in range(n))

    def off() -> str:
        name = chance.choice(sorted(AGAINST))
        tag, attributes = chance.choice([
            (chance.choice(sorted(BAD_TAGS)), ""), ("div", f' class="{name}"'), ("div", f' id="{name}-{word()}"'),
            ("section", f' class="{word()} {name}"'), ("ul", f' class="{name}"'), ("p", f' class="{name}"')])
        card = lambda: f"<article><h3><a href='/z'>{words(4)}</a></h3><p>{words(9)}</p></article>"
        inner = chance.choice([lambda: links(chance.randint(1, 9), chance.choice(["li", "span"])), lambda: words(chance.randint(2, 12)), prose,
                               lambda: "".join(card() for _ in range(chance.randint(2, 6))),
                               lambda: "".join(f"<p>{prose()}</p>" for _ in range(chance.randint(1, 5)))])()
        return f"<{tag}{attributes} drop>{inner}</{tag}>"

    text = [f"<h1 keep>{words(6)}</h1>"] * chance.randint(0, 1)
    for _ in range(chance.choice([1, 2, 4, 8, 14])):
        text.append(chance.choice([f"<p keep>{prose()}</p>"] * 6 + [f"<h2 keep>{words(3)}</h2>", f"<p keep>{words(2)} <a href='/y'>{words(3)}</a></p>",
                    f"<ul keep><li keep>{words(5)}</li><li keep>{prose()}</li></ul>", f"<blockquote keep><p keep>{prose()}</p></blockquote>"]))
    for _ in range(chance.choice([0, 0, 1, 2])):
        text.insert(chance.randint(0, len(text)), off())
    around = [off() for _ in range(chance.randint(1, 6))]
    where = chance.randint(0, len(around))
    bad, good = (lambda: chance.choice(sorted(AGAINST))), chance.choice(sorted(FOR))
    tag, attributes = chance.choice([("article", ""), ("article", ""), ("main", ""), ("div", f' class="{good}"'), ("div", ""),
                                     ("article", f' class="{good} tag-{bad()} {word()}-{bad()}"'), ("div", f' class="{good} tag-{bad()}"')])
    article = f"<{tag}{attributes} keep>{''.join(text)}</{tag}>"
    if "<h1" in article and chance.random() < 0.3:
        # A title tells an article from what the name would say.
        article = chance.choice([f"<form id='{word()}Form' keep>{article}</form>", f"<div class='tag-{bad()}' keep>{''.join(text)}</div>"])
    around.insert(where, article)
    # Elements around article and surroundings alike; their names often tell of the latter.
    body = "".join(around)
    for _ in range(chance.choice([0, 0, 1, 1, 2])):
        outer, names = chance.choice([("div", ""), ("div", f' class="{good}-with-{bad()}"'), ("div", f' class="has-{bad()} {word()}"'),
                                      ("form", f' id="{word()}"'), ("div", f' id="{word()}-{bad()}"')])
        body = f"<{outer}{names} keep>{body}</{outer}>"
    return f"<html keep><body keep>{body}</body></html>"


def train_extractor(pages: int = 600, seed: int = 7) -> Trees:
    """Trees fitted on the elements of ``pages`` made-up pages, for which the right choice is known."""
    chance, x, y = random.Random(seed), [], []
    for _ in range(pages):
        nodes = [n for n in elements(parse(sample_page(chance)))]
        marked = np.array([n.attributes.endswith(("keep", "drop")) for n in nodes])
        x.append(features(nodes)[marked])
        y.append(np.array([n.attributes.endswith("keep") for n in nodes])[marked])
    return fit_trees(np.concatenate(x), np.concatenate(y), MONOTONE)


def extract_main_text(pages: DataFrame, model: Trees) -> DataFrame:
    """page_id, url and ``text`` of every page: the chosen blocks, joined by an empty line.

    Pages without main text, and null html, give an empty text. Repeated rows
    are treated each; other columns are ignored.
    """
    def run(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, PAGES_AT_ONCE):
                ids, urls, pages_html = (c.slice(first, PAGES_AT_ONCE) for c in batch.columns)
                texts = extract(pages_html.fill_null("").to_pylist(), model)
                yield pa.RecordBatch.from_arrays([ids, urls, pa.array(texts, pa.string())], names=["page_id", "url", "text"])
    return pages.selectExpr("cast(page_id as long) page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string")
