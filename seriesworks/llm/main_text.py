"""The main text of web pages.

Boosted trees judge every block element of a page by features of its subtree,
attributes, depth and siblings. The best consistent choice over the whole tree
follows: the article is one region below page furniture, and what is furniture
inside the article stays out with all it holds.

The trees learn from layouts drawn at random from the vocabulary below, since
pages come without marks of their own. That sample has a fixed size.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from seriesworks.llm.boosting import BoostedTrees

TRAINING_PAGES = 300

# Elements whose content is never text of the page. The head is none of them: its end
# tag may be left out, and what it holds is hidden by itself.
HIDDEN = {name: re.compile(rf"</{name}\s*>", re.I) for name in "script style template noscript noframes textarea select iframe svg title".split()}
MARKUP = re.compile(r"<(?:(!--)|[!?]|(/?)([a-zA-Z][a-zA-Z0-9]*))")
ATTRIBUTE_TEXT = re.compile(r"(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+")
VALUE = re.compile(r"=\s*(?:\"[^\"]*\"|'[^']*'|[^\s\"']+)")
BLOCKS = frozenset("html body main article section header footer nav aside form div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table tr td th blockquote pre figure figcaption address details summary fieldset hr button label".split())
VOID = frozenset({"hr"})
# An opening block tag closes an open element of these kinds.
CLOSES = {"p": {"p", "h1", "h2", "h3", "h4", "h5", "h6"}, "li": {"li", "p"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}}
ENDS_PARAGRAPH = BLOCKS - {"button", "label"}

# Words in tag names, classes, ids and roles, by what they tell.
ARTICLE_WORDS = "article main content post entry story body text blog page".split()
FURNITURE_WORDS = ("nav menu header footer foot sidebar aside side ad ads advert advertisement sponsor promo banner cookie consent notice alert popup modal "
                   "comment comments reply disqus form search login signup subscribe newsletter share social related recommended breadcrumb pagination widget legal copyright").split()
WORDS = re.compile(r"[a-z]+")
ATTRIBUTES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


@dataclass(slots=True)
class Node:
    """A block element: its place in the tree and what its own text adds up to."""

    tag: str
    parent: int
    depth: int
    place: int
    article: int = 0
    furniture: int = 0
    texts: list[tuple[int, str]] = field(default_factory=list)
    size: int = 0
    linked: int = 0
    marks: int = 0
    blocks: int = 1
    children: int = 0


def markup(page: str) -> Iterator[tuple[int, int, bool, str, str]]:
    """Start, end, whether it is an end tag, name and attributes of every piece of markup.

    Comments, declarations and hidden elements with their content have no name. The
    end of each piece is sought once, so the time grows with the page alone. A quote
    that is never closed does not hide the end of its tag.
    """
    at, last = 0, page.rfind(">")
    while (found := MARKUP.search(page, at)) and (found.start() < last or found[1]):
        start, name, attributes = found.start(), (found[3] or "").lower(), ""
        if found[1]:
            at = page.find("-->", found.end())
            at = at + 3 if at >= 0 else len(page)
        elif not name:
            at = page.find(">", start) + 1
        else:
            end = page.find(">", ATTRIBUTE_TEXT.match(page, found.end()).end())
            end = end if end >= 0 else page.find(">", start)
            attributes, at = page[found.end():end], end + 1
            if name in HIDDEN and not found[2] and (not attributes or attributes[0] in "/ \t\n\r\f\v"):
                # A slash may close the tag, or end an unquoted value.
                if not VALUE.sub("", attributes).endswith("/"):
                    close = HIDDEN[name].search(page, at)
                    at = close.end() if close else len(page)
                name = ""
        yield start, at, bool(found[2]), name, attributes


def parse_page(page: str) -> list[Node]:
    """Block elements in page order; the first is the page itself.

    Each text block is kept at its element with its number in page order. Inline
    tags and line breaks act as nothing and as a blank.
    """
    nodes, open_nodes, links, order = [Node("", -1, 0, 0)], [0], 0, 0
    at, parts, linked = 0, [], 0

    def flush() -> None:
        nonlocal order, parts, linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            node = nodes[open_nodes[-1]]
            node.texts.append((order, text))
            node.size += len(text)
            node.linked += min(linked, len(text))
            node.marks += text.count(". ") + text.count(", ") + (text[-1] in ".!?")
            order += 1
        parts, linked = [], 0

    for start, end, closing, tag, attributes in markup(page):
        if start > at:
            parts.append(page[at:start])
            if links:
                linked += start - at
        at = end
        if tag == "a":
            links = 0 if closing else 1
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCKS:
            flush()
            if closing:
                depth = next((i for i in range(len(open_nodes) - 1, 0, -1) if nodes[open_nodes[i]].tag == tag), 0)
                if depth:
                    del open_nodes[depth:]
                continue
            while nodes[open_nodes[-1]].tag in CLOSES.get(tag, ()) or nodes[open_nodes[-1]].tag == "p" and tag in ENDS_PARAGRAPH:
                open_nodes.pop()
            if tag in VOID:
                continue
            parent = nodes[open_nodes[-1]]
            node = Node(tag, open_nodes[-1], parent.depth + 1, parent.children)
            parent.children += 1
            words = WORDS.findall(" ".join("".join(m) for m in ATTRIBUTES.findall(attributes)).lower()) if "=" in attributes else []
            for word in (*words, tag):
                node.article += word in ARTICLE_WORDS
                node.furniture += word in FURNITURE_WORDS
            nodes.append(node)
            open_nodes.append(len(nodes) - 1)
    # What follows the last tag; an unfinished tag at the end is no text.
    parts.append(re.sub(r"<[a-zA-Z/!][^>]*$", "", page[at:]))
    flush()
    return nodes


def node_features(nodes: list[Node]) -> np.ndarray:
    """Features of each node: subtree density, attribute words, depth and siblings."""
    own = np.array([(n.size, n.linked, n.marks, n.blocks) for n in nodes], float)
    inside, above, parent = own.copy(), np.zeros((len(nodes), 2)), np.array([max(n.parent, 0) for n in nodes])
    for i in range(len(nodes) - 1, 0, -1):
        inside[nodes[i].parent] += inside[i]
    words = np.array([(n.article, n.furniture) for n in nodes], float)
    for i in range(1, len(nodes)):
        above[i] = above[nodes[i].parent] + words[nodes[i].parent]
    size, linked, marks, blocks = inside.T
    place = np.array([(n.depth, n.place / max(1, nodes[max(n.parent, 0)].children), n.children) for n in nodes])
    return np.column_stack([
        np.log1p(size), linked / np.maximum(size, 1), marks / np.maximum(size, 1) * 100, size / blocks, size / max(size[0], 1),
        size / np.maximum(size[parent], 1), own[:, 0] / np.maximum(size, 1), np.minimum(words, 2), np.minimum(above, 2), place])


def article_nodes(nodes: list[Node], margins: np.ndarray) -> list[bool]:
    """The best consistent choice of article nodes.

    Below a node outside the article, the article may begin; below one inside it,
    furniture may begin; below such furniture nothing is article again.
    """
    outside, article, furniture = (np.zeros(len(nodes)) for _ in range(3))
    for i in range(len(nodes) - 1, -1, -1):
        outside[i] -= margins[i]
        article[i] += margins[i]
        furniture[i] -= margins[i]
        if i:
            up = nodes[i].parent
            outside[up] += max(outside[i], article[i])
            article[up] += max(article[i], furniture[i])
            furniture[up] += furniture[i]
    state = [int(article[0] > outside[0])]
    for i in range(1, len(nodes)):
        above = state[nodes[i].parent]
        state.append((int(article[i] > outside[i]), 1 if article[i] >= furniture[i] else 2, 2)[above])
    return [s == 1 for s in state]


def _layout(draws: np.random.Generator) -> str:
    """A made-up page for training; its article words are in capitals."""
    words = lambda n: " ".join("".join(draws.choice(list("aeinorst"), draws.integers(2, 9))) for _ in range(n))
    prose = lambda n: ". ".join(words(draws.integers(2, 15)) for _ in range(n)) + "."
    pick = lambda *options: str(draws.choice(options))
    links = lambda n: "<ul>" + "".join(f'<li><a href="/x">{words(draws.integers(1, 3))}</a></li>' for _ in range(n)) + "</ul>"

    def furniture(*kinds: str) -> str:
        kind = pick(*kinds)
        tag = kind if kind in ("nav", "header", "footer", "aside", "form") and draws.random() < 0.7 else "div"
        name = "" if tag == kind and draws.random() < 0.6 else f' {pick("class", "id")}="{kind}"'
        inner = links(draws.integers(2, 9)) if kind in ("nav", "menu", "related", "share") else pick("<p>", "") + prose(draws.integers(1, 5))
        return f"<{tag}{name}>{inner}</{tag}>"

    tag, name = pick("article", "article", "main", "div", "div", "section"), pick("content", "post", "entry", "story", "article")
    body = f"<h1>{words(5)}</h1>" * int(draws.random() < 0.8)
    if draws.random() < 0.2:
        body = f"<header>{body}</header>" if body else ""
    for _ in range(draws.integers(1, 9)):
        body += pick("<p>{}</p>", "<p>{}</p>", "<p><b>{}<br></p>", "<blockquote>{}</blockquote>", "<ul><li>{}</li></ul>", "<div>{}</div>", "<h2>{}</h2>").format(prose(draws.integers(1, 9)))
        if draws.random() < 0.05:
            body += "<i>!</i>" + furniture("ad", "share", "newsletter", "related", "aside") + "<i>!</i>"
        if draws.random() < 0.03:
            body += f'<i>!</i><p><a href="/x">{words(draws.integers(1, 3))}</a></p><i>!</i>'
    main = f'<{tag} class="{name}">' if tag == "div" or draws.random() < 0.4 else f"<{tag}>"
    if draws.random() < 0.1:
        main = tag = ""
    parts = ["".join(furniture("nav", "menu", "header", "banner", "cookie", "notice", "ad", "search") for _ in range(draws.integers(1, 5))),
             main, body, f"</{tag}>" if tag else "",
             "".join(furniture("comments", "footer", "aside", "sidebar", "related", "form", "ad", "legal") for _ in range(draws.integers(1, 5)))]
    inner = "".join(part.upper() if i % 2 == 0 else part for i, part in enumerate(body.split("<i>!</i>")))
    return f"<html><body>{parts[0]}{main}<i></i>{inner}{parts[3]}{parts[4]}</body></html>"


def fit_block_model(pages: int = TRAINING_PAGES) -> BoostedTrees:
    """Trees that tell elements of an article from all others, from made-up layouts."""
    draws, x, y = np.random.default_rng(11), [], []
    for _ in range(pages):
        nodes = parse_page(_layout(draws))
        upper, size = np.zeros(len(nodes)), np.zeros(len(nodes))
        for i in range(len(nodes) - 1, -1, -1):
            upper[i] += sum(len(t) for _, t in nodes[i].texts if t.isupper())
            size[i] += nodes[i].size
            if i:
                upper[nodes[i].parent] += upper[i]
                size[nodes[i].parent] += size[i]
        inside = upper > 0.6 * np.maximum(size, 1)
        for i, node in enumerate(nodes):  # page and body hold the article but are not in it
            inside[i] &= node.tag not in ("", "html", "body")
        x.append(node_features(nodes))
        y.append(inside)
    return BoostedTrees(np.vstack(x), np.concatenate(y).astype(float))


def main_texts(pages: list[str | None], model: BoostedTrees) -> list[str]:
    """The text blocks of each page's article, joined by line ends."""
    parsed = [parse_page(p or "") for p in pages]
    if not parsed:
        return []
    margins = model.margins(np.vstack([node_features(nodes) for nodes in parsed]))
    texts, at = [], 0
    for nodes in parsed:
        kept = article_nodes(nodes, margins[at:at + len(nodes)])
        at += len(nodes)
        texts.append("\n".join(t for _, t in sorted(t for node, keep in zip(nodes, kept) if keep for t in node.texts)))
    return texts


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The article of every page without menus, notices, adverts, forms and comments.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.
    Returns ``page_id, url, text, n_chars`` for every row, repeated ones too. Blocks
    are in page order, one per line, with single blanks. A null or empty page, or
    one without an article, gives an empty text.
    """
    model = fit_block_model()

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            source = batch.pop("html").tolist()
            texts = [t for i in range(0, len(source), 200) for t in main_texts(source[i:i + 200], model)]
            yield batch.assign(text=texts, n_chars=[len(t) for t in texts])

    return pages.select("page_id", "url", "html").mapInPandas(extract, "page_id bigint, url string, text string, n_chars bigint")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of all pages."""
    return extract_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
