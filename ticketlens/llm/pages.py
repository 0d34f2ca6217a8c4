"""Extract the main text of web pages with a tree-structured graphical model.

Every element of a page is a node that is either part of the article or not. What the element looks
like (its tag, the words of its class and id, how much text and how many links it holds) weighs the
two states, and a potential between parent and child makes neighbours agree. As the graph is a tree,
one pass of sum-product messages up and one down give exact marginals. The text directly inside
elements that are more likely part of the article than not is the main text.

Words such as ``sidebar`` or ``comments`` in a class speak against an element and all below it, but the
less the more of the page's text it holds: on a page's body they tell of its layout. Words that are also
written about, such as ``login``, only do so where they are what the class names: ``login-box``, not ``login-guide``.

Weights are trained by counting on labelled pages: those that mark their article and the parts
around it with the elements made for that. Other pages profit through what the elements share.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm.common import read

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe xmp noembed noframes template".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rt rp s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
#: Elements that a new one of the second set closes when it opens.
CLOSED_BY = {
    "p": frozenset("address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 "
                   "h5 h6 header hgroup hr main menu nav ol p pre search section table ul".split()),
    "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]), "option": frozenset(["option", "optgroup"]),
    "tr": frozenset(["tr", "tbody", "tfoot"]), "td": frozenset(["td", "th", "tr", "tbody", "tfoot"]),
    "th": frozenset(["td", "th", "tr", "tbody", "tfoot"]), "head": frozenset(["body"]),
}
#: The same from the other side: which elements a new one closes.
CLOSES = {tag: tuple(old for old, by in CLOSED_BY.items() if tag in by) for tag in frozenset().union(*CLOSED_BY.values())}
#: An element that closes another does so only inside these.
SCOPE = {"li": frozenset(["ul", "ol", "menu"]), "dt": frozenset(["dl"]), "dd": frozenset(["dl"]), "tr": frozenset(["table"]),
         "td": frozenset(["table"]), "th": frozenset(["table"]), "option": frozenset(["select"]),
         "p": frozenset(["td", "th", "button", "object", "caption"])}

#: Elements and words of a class, id or role that name parts around an article, and those that name it.
AROUND_TAGS = frozenset("nav header footer aside button select menu dialog".split())
AROUND_WORDS = frozenset("ad ads advert advertisement aside banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
                         "cookies disclaimer discussion footer form header login menu modal nav navbar navigation newsletter notice pagination popup "
                         "promo promotion related reply replies respond search share sharing sidebar signup social sponsor sponsored subscribe "
                         "toolbar widget".split())
#: Those of them that are also written about. They count where only words for the shape or place of a box follow.
TOPIC_WORDS = frozenset("banner cookie cookies consent disclaimer discussion form header login menu navigation newsletter notice search share "
                        "sharing signup social subscribe widget".split())
SHAPE_WORDS = frozenset("area bar block bottom box button buttons col column container content group icon icons inner item items left link links "
                        "list main outer overlay panel right row section slot text top unit wrap wrapper".split())
#: The most that names can say against an element; as much as looks can say for it.
AGAINST = 12.0
ARTICLE_TAGS = frozenset("article main".split())
ARTICLE_WORDS = frozenset("article articlebody body content entry main post story".split())
#: Never text of a page.
HIDDEN = frozenset("head script style noscript template iframe textarea select svg math object noembed noframes".split())

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+[^>]*)>|<[!?][^>]*>""", re.S)
_NAMES = re.compile(r"""\b(class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SPACE = re.compile(r"\s+")


@dataclass
class Element:
    tag: str
    parent: int
    names: tuple[str, ...] = ()
    pieces: list[tuple[int, str]] = field(default_factory=list)
    chars: int = 0
    linked: int = 0
    around: bool = False   # a name says it is a part around an article
    article: bool = False  # and yet one whole name says it is the article


def speaks_against(name: str) -> bool:
    """Whether one class, id or role names a part around an article."""
    words = [w.lower() for w in _WORDS.findall(name)]
    if AROUND_WORDS.intersection(words) - TOPIC_WORDS:
        return True
    while words and (words[-1] in SHAPE_WORDS or len(words[-1]) == 1):
        words.pop()
    return bool(words) and words[-1] in TOPIC_WORDS


class OpenElements:
    """The elements that are open at a place of the page, with the depths at which each tag stands.

    Finding the one to close takes no walk through the others, so nesting of any depth is parsed in linear time.
    """

    def __init__(self) -> None:
        self.path = [0]
        self.tags = [""]
        self.depths: dict[str, list[int]] = {"": [0]}
        self.firm = [0]  # depths of elements that no other closes by opening

    def push(self, element: int, tag: str) -> None:
        self.depths.setdefault(tag, []).append(len(self.path))
        if tag not in CLOSED_BY:
            self.firm.append(len(self.path))
        self.path.append(element)
        self.tags.append(tag)

    def deepest(self, tags) -> int:
        return max((self.depths[t][-1] for t in tags if self.depths.get(t)), default=0)

    def close(self, depth: int) -> bool:
        """Close the element at ``depth`` and all inside it; the page itself, at depth 0, stays open."""
        if not depth:
            return False
        while len(self.path) > depth:
            self.path.pop()
            self.depths[self.tags.pop()].pop()
        while self.firm[-1] >= depth:
            self.firm.pop()
        return True

    def make_room(self, tag: str) -> bool:
        """Close the element that one with ``tag`` ends by opening, if there is one in reach."""
        closed = self.deepest(CLOSES.get(tag, ()))
        return closed > (self.deepest(SCOPE[tag]) if tag in SCOPE else self.firm[-1]) and self.close(closed)


def parse(page: str) -> list[Element]:
    """Elements in page order; the first is the page itself. ``pieces`` are (place, text) directly inside.

    Tolerates unclosed, unopened and wrongly nested tags. Inline elements belong to their block: their
    text is a piece of it. A line break and the edge of a block separate texts. Takes time linear in the page.
    """
    elements, open_ = [Element("", -1)], OpenElements()
    links, place, last = 0, 0, 0
    tags_end = page.rfind(">") + 1  # no tag ends behind it, so none is looked for there

    def text(raw: str) -> None:
        nonlocal place
        if raw:
            block = open_.path[-1]
            elements[block].pieces.append((place, html.unescape(raw)))
            n = len(raw.strip())
            elements[block].chars += n
            elements[block].linked += n if links else 0

    at = 0
    while at < tags_end and (m := _TOKEN.search(page, at, tags_end)):
        text(page[last:m.start()])
        at = last = m.end()
        if not m[2]:
            if m[0].startswith("<!--") and not m[0].endswith("-->"):
                at = last = len(page)  # a comment without an end hides the rest
            continue
        closing, tag = m[1], m[2].lower()
        if tag == "a":
            links = 0 if closing else 1
        if tag in INLINE and tag not in RAW:
            continue
        place += 1
        if tag in VOID:
            continue
        if closing:
            if open_.close(open_.deepest([tag])):
                links = 0
            continue
        while open_.make_room(tag):
            links = 0
        names = tuple(w.lower() for x in _NAMES.finditer(m[3]) for w in _WORDS.findall(x[2] or x[3] or x[4] or "")) if m[3] else ()
        elements.append(Element(tag, open_.path[-1], names))
        if tag == "form" or AROUND_WORDS.intersection(names):
            whole = [name for x in _NAMES.finditer(m[3]) for name in (x[2] or x[3] or x[4] or "").split()]
            elements[-1].around = tag == "form" or any(map(speaks_against, whole))
            sets = [{w.lower() for w in _WORDS.findall(name)} for name in whole]
            elements[-1].article = any(words and words <= ARTICLE_WORDS for words in sets)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}[\s/>]", re.I).search(page, at)
            stop = end.start() if end else len(page)
            at = last = (page.find(">", stop) + 1 or len(page)) if end else len(page)
        elif not m[3].endswith("/") or tag not in ("svg", "math"):
            open_.push(len(elements) - 1, tag)
    text(page[last:].partition("<!--")[0])
    return elements


def looks(e: Element) -> list[str]:
    """What an element shows of itself: the names of its features."""
    seen = [f"tag:{e.tag}", *{f"name:{w}" for w in e.names}]
    if e.chars:
        seen.append(f"text:{min(4, len(str(e.chars)))}:{2 * e.linked // e.chars}")
    return seen


def marked(e: Element) -> int | None:
    """1 if markup names the element an article, 0 if its tag is for parts around one."""
    if e.tag in AROUND_TAGS or e.tag in HIDDEN:
        return 0
    return 1 if e.tag in ARTICLE_TAGS or e.article or ARTICLE_WORDS.issuperset(e.names) and e.names else None


def objections(elements: list[Element]) -> tuple[list[bool], list[float], list[bool]]:
    """Per element: whether a tag shuts it out, how much names speak against it, and whether they set it apart from its parent.

    What speaks against an element also does so against those below it, unless it is named an article too.
    """
    shut, size = [False] * len(elements), [0] * len(elements)
    for i, e in enumerate(elements):
        shut[i] = i > 0 and (shut[e.parent] or marked(e) == 0)
        size[i] = 0 if shut[i] else e.chars - e.linked
    for i in range(len(elements) - 1, 0, -1):
        size[elements[i].parent] += size[i]
    against, handed, apart = [0.0] * len(elements), [0.0] * len(elements), [False] * len(elements)
    for i, e in enumerate(elements[1:], 1):
        handed[i] = against[i] = handed[e.parent]
        if e.around and size[0]:
            own = AGAINST * max(0.0, 1 - size[i] / (0.75 * size[0]))  # what holds most of the text is not around it
            if marked(e):
                against[i] += own / 8
            else:
                handed[i] = against[i] = max(handed[i], own)
                apart[i] = own > 0
    return shut, against, apart


def labels(elements: list[Element]) -> list[int] | None:
    """The states of a page's elements if it marks its article, else null."""
    if not any(e.tag in ARTICLE_TAGS for e in elements):
        return None
    shut, against, _ = objections(elements)
    states = [0]
    for i, e in enumerate(elements[1:], 1):
        states.append(0 if shut[i] or against[i] > AGAINST / 2 else marked(e) or states[e.parent])
    return states


@dataclass(frozen=True)
class Model:
    """Log odds of article against not: ``weights`` per feature, ``edges[parent][child]`` log potentials."""

    weights: dict[str, float]
    edges: tuple[tuple[float, float], tuple[float, float]]

    def evidence(self, e: Element) -> float:
        """How much an element's looks speak for the article. What any element may look like counts for little."""
        named = sum(self.weights.get(f, 0.0) for f in looks(e) if f.startswith("name:"))
        common = sum(self.weights.get(f, 0.0) for f in looks(e) if not f.startswith("name:"))
        return min(3.0, max(-3.0, common)) + min(8.0, max(-8.0, named)) + (8.0 if marked(e) else 0.0)

    def marginals(self, elements: list[Element]) -> np.ndarray:
        """Each element's probability of belonging to the article, by sum-product on the tree.

        An element whose tag or name is for parts around an article says nothing of its parent, as articles
        hold such parts too.
        """
        n = len(elements)
        shut, against, apart = objections(elements)
        (stay_out, go_in), (go_out, stay_in) = (tuple(map(math.exp, x)) for x in self.edges)
        odds = lambda x: math.exp(min(30.0, max(-30.0, x)))
        up, below = [0.0] * n, [-60.0 if no else self.evidence(e) - x for e, no, x in zip(elements, shut, against, strict=True)]
        for i in range(n - 1, 0, -1):  # children follow their parents, so one backward pass sends every message up
            if not shut[i] and not apart[i]:
                up[i] = math.log((go_out + stay_in * odds(below[i])) / (stay_out + go_in * odds(below[i])))
                below[elements[i].parent] += up[i]
        all_ = below[:]
        all_[0] -= 6.0  # the page as a whole is not the article
        for i in range(1, n):  # and one forward pass sends them down
            if not shut[i] and not apart[i]:
                rest = odds(all_[elements[i].parent] - up[i])
                all_[i] = below[i] + math.log((go_in + stay_in * rest) / (stay_out + go_out * rest))
        return 1 / (1 + np.exp(-np.clip(all_, -30, 30)))


def prior() -> Counter:
    """What is known before any page is seen, as counts of (feature, state)."""
    return Counter({("edge:0", 0): 990, ("edge:0", 1): 10, ("edge:1", 1): 990, ("edge:1", 0): 10, ("tag:p", 1): 20, ("tag:p", 0): 4,
                    ("text:3:0", 1): 40, ("text:3:0", 0): 4, ("text:2:2", 0): 20, ("text:1:2", 0): 20})


def fit(counts: Counter) -> Model:
    """Smoothed log odds of each feature, and of each state below each."""
    total = [1 + sum(n for (f, s), n in counts.items() if s == state and f.startswith("tag:")) for state in (0, 1)]
    weights = {f: math.log((counts[f, 1] + 1) / (total[1] + 2)) - math.log((counts[f, 0] + 1) / (total[0] + 2))
               for f in {f for f, _ in counts} if not f.startswith("edge:")}
    edges = tuple(tuple(math.log((counts[f"edge:{p}", c] + 1) / (counts[f"edge:{p}", 0] + counts[f"edge:{p}", 1] + 2)) for c in (0, 1))
                  for p in (0, 1))
    return Model(weights, edges)


def count_page(page: str, counts: Counter) -> None:
    """Add a page's features and edges to ``counts`` if it marks its article."""
    elements = parse(page)
    if states := labels(elements):
        for e, state in zip(elements[1:], states[1:], strict=True):
            counts.update((f, state) for f in looks(e))
            counts[f"edge:{states[e.parent]}", state] += 1


def main_text(page: str | None, model: Model) -> str:
    """Blocks of the article in page order, joined by a space, each with single spaces inside."""
    if not page:
        return ""
    elements = parse(page)
    pieces = sorted((place, i, n, text) for i, (e, p) in enumerate(zip(elements, model.marginals(elements), strict=True))
                    if p > 0.5 and e.tag not in HIDDEN for n, (place, text) in enumerate(e.pieces))
    blocks = ("".join(text for *_, text in block) for _, block in groupby(pieces, key=lambda piece: piece[:2]))
    return " ".join(b for x in blocks if (b := _SPACE.sub(" ", x).strip()))


def train(pages: DataFrame, sample: int = 2_000) -> Model:
    """Fit the model to about ``sample`` pages chosen by a hash; features seen on fewer than three pages are left out."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for page in batch.column(0):
                count_page(page.as_py(), counts)
        yield pa.RecordBatch.from_pylist([{"feature": f, "state": s, "n": n} for (f, s), n in counts.items()],
                                         schema=pa.schema([("feature", pa.string()), ("state", pa.int32()), ("n", pa.int64())]))

    share = min(1.0, sample / max(1, pages.count()))
    chosen = pages.where(F.shiftrightunsigned(F.xxhash64("page_id", "url"), 11) < F.lit(int(share * (1 << 53)))).where("html is not null")
    found = (chosen.select("html").mapInArrow(counted, "feature string, state int, n long")
             .groupBy("feature", "state").agg(F.sum("n").alias("n")).where("n >= 3").toPandas())
    return fit(prior() + Counter({(r.feature, r.state): r.n for r in found.itertuples()}))


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for each row of ``pages``.

    A null or empty page and one without an article give an empty text. Repeated rows each keep a row;
    an empty table gives an empty one; other columns are not looked at.
    """
    model = train(pages)

    @F.pandas_udf("string")
    def extracted(found: pd.Series) -> pd.Series:
        return found.map(lambda page: main_text(page, model))

    return (pages.select("page_id", "url", extracted("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page of the folder."""
    return extract(read(spark, folder, "pages"))
