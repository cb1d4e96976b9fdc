"""Extracting the main text of web pages with a conditional random field.

A page is a sequence of leaf blocks: stretches of text between block-level
tags.  Each block is described by its ancestor tags, the words in their class
and id attributes, and its own text.  A linear-chain conditional random field
weighs these features and whether neighbours are main text too; Viterbi
decoding finds the best labelling of the whole page.

The field is trained on a bounded sample of pages that label themselves: what
stands in an ``article`` or ``main`` element, outside its asides, is main text.
In half of the training pages these two tags are hidden, so that pages without
them are understood as well.  Training starts from general weights and is drawn
back to them, so that they decide where the sample teaches nothing.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkgrid.llm.tables import made_once

#: Pages on which the field is trained, at most: those with the smallest hashes.
TRAINING_PAGES = 200
#: Longer pages, in characters, are not used for training, and of each page only so many first blocks.
TRAINING_LENGTH = 50_000
TRAINING_BLOCKS = 400

#: What speaks for main text before anything is learned, by feature.
GENERAL_WEIGHTS = {
    "in aside": -8.0, "in article": 4.0, "copyright": -4.0, "sentence": 1.5, "links 1": -1.0, "links 2": -3.0, "links 3": -4.0,
    "tag h1": 2.0, "tag h2": 1.0, "tag h3": 1.0, "tag p": 1.5, "tag blockquote": 1.0, "tag pre": 1.0, "tag li": -0.5, "tag title": -8.0,
    "size 1": -1.0, "size 2": -1.0, "size 3": -0.5, "size 6": 0.5, "size 7": 1.0, "size 8": 1.5, "size 9": 2.0,
}
#: The same for two neighbours with equal labels, against different ones.
GENERAL_STEP = 0.5

# Tags that never end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
# Tags without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is no markup; without an end tag they go on to the page's end.
RAW = frozenset("script style textarea".split())
# Elements whose content is not text, if they have an end tag.
HIDDEN = frozenset("template noscript iframe svg math select object".split())
# An open element of the first kind ends where one of its second kind begins.
CLOSED_BY = {
    "p": frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()),
    "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]), "tr": frozenset(["tr"]),
    "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]), "option": frozenset(["option"]),
}
# Elements that are not the article, wherever they stand.
ASIDES = frozenset("nav footer aside form header head button dialog menu".split())
# Words in class and id attributes of what is not the article.
ASIDE_WORDS = (
    "ad ads advert advertisement banner breadcrumb comment comments consent cookie disqus footer header menu modal nav navbar navigation newsletter "
    "notice pagination popup promo promoted related reply replies share sharing sidebar social sponsor sponsored subscribe toolbar widget"
).split()
_ASIDE = re.compile(rf"(?<![a-z])(?:{'|'.join(ASIDE_WORDS)})(?![a-z])", re.I)
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[(?P<cdata>.*?)\]\]>|<[!?][^>]*>|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_SPACE = re.compile(r"\s+")


class Block:
    """A leaf block: its text, its open elements, and how many of its characters are links."""

    __slots__ = ("asides", "linked", "tags", "text")

    def __init__(self, text: str, tags: tuple[str, ...], asides: int, linked: int):
        self.text, self.tags, self.asides, self.linked = text, tags, asides, linked


def leaf_blocks(page: str) -> list[Block]:
    """The page's blocks with text, in order.

    Markup errors never lose text, except behind a script, style or textarea
    element without an end, where browsers show nothing either.
    """
    blocks: list[Block] = []
    open_: list[tuple[str, bool]] = []
    parts: list[str] = []
    # Open hidden elements: name, number of elements around, and what there was before.
    hidden: list[tuple[str, int, int, list[str], int, int]] = []
    linked = in_link = at = 0

    def end_block() -> None:
        nonlocal linked
        text = _SPACE.sub(" ", html.unescape("".join(parts))).strip()
        if text:
            blocks.append(Block(text, tuple(tag for tag, _ in open_), sum(a for _, a in open_), linked))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        if in_link:
            linked += len(text)

    while found := _TOKEN.search(page, at):
        add(page[at : found.start()])
        at = found.end()
        if found["cdata"] is not None:
            add(html.escape(found["cdata"], quote=False))
        if not found["tag"]:
            continue
        tag = found["tag"].lower()
        if tag in RAW:
            if not found["end"] and not found["rest"].endswith("/"):
                closing = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
                at = closing.end() if closing else len(page)
            continue
        if tag in HIDDEN:
            if not found["end"]:
                if not found["rest"].endswith("/"):
                    hidden.append((tag, len(open_), len(blocks), parts.copy(), linked, in_link))
            elif tag in (names := [h[0] for h in hidden]):
                own = len(names) - 1 - names[::-1].index(tag)
                _, depth, count, parts[:], linked, in_link = hidden[own]
                del hidden[own:], open_[depth:], blocks[count:]
            continue
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            elif tag == "a":
                in_link = not found["end"]
            continue
        end_block()
        in_link = 0
        if found["end"]:
            names = [name for name, _ in open_]
            if tag in names:
                del open_[len(names) - 1 - names[::-1].index(tag) :]
                while hidden and hidden[-1][1] > len(open_):
                    hidden.pop()
        elif tag not in VOID:
            while len(open_) > (hidden[-1][1] if hidden else 0) and tag in CLOSED_BY.get(open_[-1][0], ()):
                open_.pop()
            named = " ".join(_NAMED.findall(found["rest"])) if found["rest"] else ""
            open_.append((tag, bool(named and _ASIDE.search(named))))
    add(page[at:])
    end_block()
    return blocks


def features(block: Block, hidden: bool = False) -> list[str]:
    """What the field knows of a block; ``hidden`` leaves out article and main tags."""
    size = len(block.text)
    out = ["any", f"size {min(int(np.log2(size + 1)), 9)}", f"links {4 * block.linked // (size + 1)}"]
    if not hidden and ("article" in block.tags or "main" in block.tags):
        out.append("in article")
    if block.tags:
        out.append(f"tag {block.tags[-1]}")
    if block.asides or not ASIDES.isdisjoint(block.tags):
        out.append("in aside")
    if block.text[-1] in ".!?…»”\"":
        out.append("sentence")
    if "©" in block.text:
        out.append("copyright")
    return out


def own_label(block: Block) -> int:
    """1 for main text by the page's own markup."""
    inside = "article" in block.tags or "main" in block.tags
    return int(inside and not block.asides and not ASIDES.intersection(block.tags))


class BlockField:
    """A linear-chain conditional random field with the labels other (0) and main (1)."""

    def __init__(self, weights: dict[str, tuple[float, float]], steps: list[list[float]]):
        self.weights, self.steps = weights, steps

    def labels(self, page: list[list[str]]) -> list[int]:
        """The best labelling, by Viterbi's algorithm."""
        (stay0, to1), (to0, stay1) = self.steps
        other = main = 0.0
        back = []
        for names in page:
            known = [self.weights[n] for n in names if n in self.weights]
            from0, from1 = other + stay0 >= main + to0, other + to1 >= main + stay1
            other, main = (
                (other + stay0 if from0 else main + to0) + sum(w[0] for w in known),
                (other + to1 if from1 else main + stay1) + sum(w[1] for w in known),
            )
            back.append((0 if from0 else 1, 0 if from1 else 1))
        label, out = int(main > other), []
        for before in reversed(back):
            out.append(label)
            label = before[label]
        return out[::-1]


def train(pages: list[tuple[list[list[str]], list[int]]], rounds: int = 60, rate: float = 0.5, decay: float = 1e-3) -> BlockField:
    """Fit the field to labelled pages by gradient ascent on their conditional likelihood.

    ``decay`` draws the weights towards the general ones; without pages, these are the result.
    """
    names = sorted({n for page, _ in pages for block in page for n in block} | set(GENERAL_WEIGHTS))
    number = {n: i for i, n in enumerate(names)}
    coded = [(np.array([[number[n] for n in b] + [len(names)] * (12 - len(b)) for b in page]), np.array(labels)) for page, labels in pages if page]
    general = np.array([[0.0, GENERAL_WEIGHTS.get(n, 0.0)] for n in names] + [[0.0, 0.0]])
    general_steps = GENERAL_STEP * np.eye(2)
    weights, steps = general.copy(), general_steps.copy()
    squares, step_squares = np.full_like(weights, 1e-6), np.full_like(steps, 1e-6)
    for _ in range(rounds if coded else 0):
        slope, step_slope = decay * (general - weights), decay * (general_steps - steps)
        for ids, labels in coded:
            scores = weights[ids].sum(axis=1)
            n = len(scores)
            ahead, behind = np.zeros((n, 2)), np.zeros((n, 2))
            ahead[0] = scores[0]
            for i in range(1, n):
                ahead[i] = scores[i] + np.logaddexp(ahead[i - 1][0] + steps[0], ahead[i - 1][1] + steps[1])
            for i in range(n - 2, -1, -1):
                after = scores[i + 1] + behind[i + 1]
                behind[i] = np.logaddexp(steps[:, 0] + after[0], steps[:, 1] + after[1])
            total = np.logaddexp(*ahead[-1])
            error = np.eye(2)[labels] - np.exp(ahead + behind - total)
            np.add.at(slope, ids, error[:, None, :] / len(coded))
            if n > 1:
                joint = np.exp(ahead[:-1, :, None] + steps + (scores[1:] + behind[1:])[:, None, :] - total).sum(axis=0)
                seen = np.zeros((2, 2))
                np.add.at(seen, (labels[:-1], labels[1:]), 1)
                step_slope += (seen - joint) / len(coded)
        squares += slope**2
        step_squares += step_slope**2
        weights += rate * slope / np.sqrt(squares)
        steps += rate * step_slope / np.sqrt(step_squares)
        weights[-1] = 0
    return BlockField({n: tuple(weights[i].tolist()) for n, i in number.items()}, steps.tolist())


def _training_pages(pages: list[str]) -> Iterator[tuple[list[list[str]], list[int]]]:
    for k, page in enumerate(pages):
        blocks = leaf_blocks(page)[:TRAINING_BLOCKS]
        labels = [own_label(b) for b in blocks]
        if any(labels):
            # Every third page has one of its paragraphs as a comment or an advert.
            if k % 3 == 0:
                blocks[-1 - k % len(blocks)].asides = 1
                labels[-1 - k % len(blocks)] = 0
            yield [features(b, hidden=bool(k % 2)) for b in blocks], labels


def fit_field(pages: DataFrame, content: str = "html", most: int = TRAINING_PAGES) -> BlockField:
    """Train on at most ``most`` pages of moderate length that have an article or main element."""
    marked = pages.where(F.col(content).rlike("(?i)<(article|main)[ >]") & (F.length(content) < TRAINING_LENGTH)).select(F.col(content).alias("page"))
    # Hashes first: only the chosen pages themselves travel.
    chosen = [r.hash for r in marked.select(F.xxhash64("page").alias("hash")).distinct().orderBy("hash").limit(most).collect()]
    rows = marked.withColumn("hash", F.xxhash64("page")).where(F.col("hash").isin(chosen)).dropDuplicates(["hash"]).orderBy("hash").collect()
    return train(list(_training_pages([r.page for r in rows])))


def extract_text(pages: DataFrame, content: str = "html", text: str = "text") -> DataFrame:
    """Add each whole page's main text: its blocks joined by two line breaks.

    A null or empty page, or one without main text, gives an empty text.  If no
    page marks its article, the general weights decide.
    A column already named like ``text`` is replaced.
    """
    field = fit_field(pages, content)
    shared = pages.sparkSession.sparkContext.broadcast({"weights": field.weights, "steps": field.steps})

    @F.pandas_udf("string")
    def main_text(column: pd.Series) -> pd.Series:
        trained = made_once(shared, BlockField)
        out = []
        for page in column:
            blocks = leaf_blocks(page) if page else []
            labels = trained.labels([features(b) for b in blocks])
            out.append("\n\n".join(b.text for b, main in zip(blocks, labels, strict=True) if main))
        return pd.Series(out, dtype=object)

    return pages.withColumn(text, main_text(F.col(content)))
