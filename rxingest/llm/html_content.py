"""The main text of web pages, by belief propagation over their element trees.

A page becomes a tree: block elements, with each run of text between them as a leaf.
An inline element is part of its run, unless it is hidden or marked as an advert or notice.
Every node is content or not.  Its own features (tag, class names, length, links) speak
for one or the other, and each pair of parent and child has a potential, so a paragraph
inherits doubt from a comment section and trust from an article.  Messages passed up to
the root and down again give the exact probability of each leaf; leaves above one half
are the page's text.  Features and potentials are fitted to labelled pages.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from math import exp, log
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LABELLED_PAGES = Path(__file__).with_name("labelled_pages.html")

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style textarea title noscript template iframe svg select object math".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q ruby rb rp rt s samp"
    " small span strike strong sub sup time tt u var".split()
)
# A start tag ends an open element of these kinds, up to the nearest of the second set.
_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}
_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>|<!--|<[!?]")
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(r"\bhidden\b|display\s*:\s*none", re.I)

# Parts of class names and ids by the role they usually mark.
_ROLES = {
    "navigation": "nav navigation navbar menu breadcrumb breadcrumbs pagination pager tabs toc skip",
    "header": "header masthead banner topbar logo",
    "footer": "footer copyright legal colophon",
    "side": "sidebar aside side widget rail related recommended recommendations trending popular more complementary",
    "advert": "ad ads advert adverts advertisement adsense sponsor sponsored promo promotion banner",
    "notice": "cookie cookies consent gdpr notice alert warning popup modal overlay newsletter subscribe subscription paywall",
    "comments": "comment comments commentlist disqus reply replies respond discussion feedback reviews",
    "form": "form search login signup register contact",
    "sharing": "share sharing social follow tags meta byline author date tools toolbar",
    "content": "article content main post entry story body text prose blog page",
}
_ROLE = {name: role for role, names in _ROLES.items() for name in names.split()}


@dataclass
class Page:
    """Nodes in page order, each after its parent: parent, features, and the text of leaves."""

    parents: list[int] = field(default_factory=list)
    features: list[list[str]] = field(default_factory=list)
    texts: list[str | None] = field(default_factory=list)
    labels: list[bool] = field(default_factory=list)
    blocks: list[int] = field(default_factory=list)  # leaves of one run of text have one number

    def add(self, parent: int, features: list[str], text: str | None = None, label: bool = False, block: int = -1) -> int:
        self.parents.append(parent)
        self.features.append(features)
        self.texts.append(text)
        self.labels.append(label)
        self.blocks.append(block)
        return len(self.parents) - 1


def _element_features(tag: str, attributes: str) -> list[str]:
    features = [f"tag {tag}"]
    if attributes:
        names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes))
        features += {f"role {_ROLE[p]}" for x in _NAME_PART.findall(names) if (p := x.lower()) in _ROLE}
        if _HIDDEN.search(attributes):
            features.append("hidden")
    return features


def _stands_apart(features: list[str]) -> bool:
    return not {"hidden", "role advert", "role notice"}.isdisjoint(features)


def parse(source: str) -> Page:
    """The tree of a whole page, with references in its texts decoded."""
    page = Page()
    open_tags, open_nodes, keeps = ["html"], [page.add(-1, ["root"])], [False]
    depths: dict[str, list[int]] = defaultdict(list)  # where each tag is open
    apart: list[list] = []  # open inline nodes: depth, tag, and elements of that tag open inside
    text: list[str] = []
    linked = in_link = block = 0

    def end_leaf(ends_block: bool = True) -> None:
        nonlocal linked, block
        if text:
            said = html.unescape("".join(text))
            words = said.split()
            if words:
                n, share = len(words), linked / max(1, sum(map(len, text)))
                size = "1" if n < 4 else "4" if n < 12 else "12" if n < 40 else "40"
                links = "none" if not share else "some" if share < 0.5 else "most"
                features = [f"words {size}", f"links {links}", f"in {open_tags[-1]}"]
                page.add(open_nodes[-1], features, said, keeps[-1], block)
            text.clear()
        linked = 0
        block += ends_block

    def open_node(tag: str, attributes: str, features: list[str]) -> None:
        keep = (keeps[-1] or "data-keep" in attributes) and "data-drop" not in attributes
        depths[tag].append(len(open_tags))
        open_nodes.append(page.add(open_nodes[-1], features, None, keep))
        open_tags.append(tag)
        keeps.append(keep)

    def close(depth: int, ends_block: bool = True) -> None:
        end_leaf(ends_block)
        for tag in open_tags[depth:]:
            depths[tag].pop()
        while apart and apart[-1][0] >= depth:
            apart.pop()
        del open_tags[depth:], open_nodes[depth:], keeps[depth:]

    def deepest(tags: set[str]) -> int:
        return max((depths[t][-1] for t in tags if depths[t]), default=0)

    def say(part: str) -> None:
        nonlocal linked
        if part:
            text.append(part)
            linked += len(part) * (in_link > 0)

    # No tag ends after the last ">".  Up to there every tag does, so no search runs on in vain.
    at, last = 0, source.rfind(">") + 1
    while found := _TAG.search(source, at, last):
        say(source[at : found.start()])
        at = found.end()
        if not found[2]:
            # A comment or declaration; one without an end takes the rest of the page.
            mark = "-->" if found[0] == "<!--" else ">"
            stop = source.find(mark, at)
            at = len(source) if stop < 0 else stop + len(mark)
            continue
        ends, tag, attributes = found[1], found[2].lower(), found[3]
        if tag in _INLINE:
            if tag == "a":
                in_link = 0 if ends else 1
            if apart and apart[-1][1] == tag:
                apart[-1][2] += -1 if ends else 1
                if apart[-1][2] < 0:
                    close(apart[-1][0], ends_block=False)
            elif attributes and not ends and _stands_apart(features := _element_features(tag, attributes)):
                end_leaf(ends_block=False)
                apart.append([len(open_tags), tag, 0])
                open_node(tag, attributes, features)
        elif tag == "br" or tag == "wbr":
            say(" " if tag == "br" else "")
        elif ends:
            if depths[tag]:
                close(depths[tag][-1])
        elif tag in _RAW and not attributes.endswith("/"):
            stop = re.compile(f"</{re.escape(tag)}[^>]*>", re.I).search(source, at)
            at = stop.end() if stop else len(source)
        elif tag not in _VOID:
            end_leaf()
            paragraph = deepest({"p"})
            if paragraph and len(open_tags) - 1 - paragraph == sum(depth > paragraph for depth, *_ in apart):
                close(paragraph)
            if tag in _ENDS:
                same, outer = map(deepest, _ENDS[tag])
                if same > outer:
                    close(same)
            open_node(tag, attributes, _element_features(tag, attributes))
            in_link = 0
        elif tag == "hr":
            end_leaf()
    # A comment or declaration in the rest has no end.
    say(re.split("<[!?]", source[at:], maxsplit=1)[0])
    end_leaf()
    return page


@dataclass
class Model:
    """Log-potentials: for a node being content by feature, and for each pair of parent and child."""

    weights: dict[str, float]
    # [leaf or element][parent is content][child is content]
    pairs: list[list[list[float]]]


def _log_add(a: float, b: float) -> float:
    return a + log(1 + exp(b - a)) if a > b else b + log(1 + exp(a - b))


def beliefs(page: Page, model: Model) -> tuple[list[float], list[float]]:
    """The log-odds of being content for each node, given all others; and without its parent's message.

    Upward each node tells its parent how well its subtree fits either state of the
    parent; downward each parent passes on what it has heard from all others.
    """
    weight, n = model.weights.get, len(page.parents)
    own = [sum([weight(f, 0.0) for f in fs]) for fs in page.features]
    up = [0.0] * n
    for i in range(n - 1, 0, -1):
        (p00, p01), (p10, p11) = model.pairs[page.texts[i] is not None]
        up[i] = _log_add(p10, p11 + own[i]) - _log_add(p00, p01 + own[i])
        own[page.parents[i]] += up[i]
    full = own[:]
    for i in range(1, n):
        (p00, p01), (p10, p11) = model.pairs[page.texts[i] is not None]
        above = full[page.parents[i]] - up[i]
        full[i] += _log_add(p01, p11 + above) - _log_add(p00, p10 + above)
    return full, own


def train(pages: Iterable[str], rounds: int = 150, rate: float = 0.3, decay: float = 0.002) -> Model:
    """Fit a model to labelled pages, by gradient steps on the exact likelihood of their labels.

    ``data-keep`` marks elements whose text is content, ``data-drop`` exceptions in them.
    """
    trees = [parse(source) for source in pages]
    for page in trees:
        for i in range(len(page.parents) - 1, 0, -1):  # what holds content is content
            page.labels[page.parents[i]] |= page.labels[i]
    model = Model({f: 0.0 for page in trees for fs in page.features for f in fs}, [[[0.0, 0.0], [0.0, 0.0]] for _ in range(2)])
    for _ in range(rounds):
        slope = dict.fromkeys(model.weights, 0.0)
        pair_slope = [[[0.0, 0.0], [0.0, 0.0]] for _ in range(2)]
        for page in trees:
            full, below = beliefs(page, model)
            for i, (features, label) in enumerate(zip(page.features, page.labels)):
                miss = label - 1 / (1 + exp(-full[i]))
                for f in features:
                    slope[f] += miss
                if i:
                    kind, parent = page.texts[i] is not None, page.parents[i]
                    pair = model.pairs[kind]
                    told = _log_add(pair[1][0], pair[1][1] + below[i]) - _log_add(pair[0][0], pair[0][1] + below[i])
                    above = full[parent] - told
                    scores = [[pair[a][b] + a * above + b * below[i] for b in (0, 1)] for a in (0, 1)]
                    top = max(map(max, scores))
                    total = sum(exp(s - top) for row in scores for s in row)
                    for a in (0, 1):
                        for b in (0, 1):
                            pair_slope[kind][a][b] -= exp(scores[a][b] - top) / total
                    pair_slope[kind][page.labels[parent]][label] += 1
        step = rate / len(trees)
        for f, s in slope.items():
            model.weights[f] += step * s - decay * model.weights[f]
        for kind in range(2):
            for a in (0, 1):
                for b in (0, 1):
                    model.pairs[kind][a][b] += step * pair_slope[kind][a][b] / 4 - decay * model.pairs[kind][a][b]
    return model


def labelled_pages(path: Path = LABELLED_PAGES) -> list[str]:
    """The labelled pages of a file, which are separated by lines of ``=``."""
    return re.split(r"^=+\n", path.read_text(encoding="utf-8"), flags=re.M)


def main_text(source: str | None, model: Model) -> str:
    """The main text of one page, a line per block; empty if there is none."""
    page = parse(source or "")
    odds, _ = beliefs(page, model)
    runs: dict[int, list[str]] = defaultdict(list)
    for text, block, o in zip(page.texts, page.blocks, odds):
        if text and o > 0:
            runs[block].append(text)
    return "\n".join(" ".join("".join(run).split()) for run in runs.values())


def extract(source: Column, model: Model) -> Column:
    """The main text of a column of pages; a null page has an empty one."""

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array([main_text(p.as_py(), model) for p in pages], pa.string())

    return texts(source)


def content_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    found = pages.select("page_id", "url", extract(F.col("html"), train(labelled_pages())).alias("text"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
