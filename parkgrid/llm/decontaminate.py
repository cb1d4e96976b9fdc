"""Finding benchmark questions in documents, also with other numbers or names.

Words are reduced to templates: a number, a unit behind a number and a name
(a capital inside a sentence) become typed placeholders.  Windows of template
words are joined by hash.  Where a document shares a window with a question,
their words are aligned, so that an edited word costs one word.  It is a match
if enough of the question's words are there and its placeholders are filled
consistently: the same value in the question always meets the same value in the
document.  Questions that are short or mostly placeholders are compared by their
exact words instead.
"""

from __future__ import annotations

from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkgrid.llm.arrays import SubstringHashes, combine_words, mix, row_tiles, text_bytes, word_spans
from parkgrid.llm.tables import made_once

#: Words in a window; half as many for questions of up to two windows.
WINDOW = 8
#: Bytes of questions that are held in memory at a time; more are searched in further passes.
BLOCK_BYTES = 16 << 20

# Words that count as units when they follow a number.
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces oz lb lbs pound pounds "
    "ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks month months year years "
    "cent cents dollar dollars euro euros percent degree degrees mph kmh watt watts volt volts"
).split()

_DIGIT = np.array([0x30 <= b <= 0x39 for b in range(256)])
_WORD = np.array([_DIGIT[b] or 0x41 <= b <= 0x5A or 0x61 <= b <= 0x7A or b >= 0x80 for b in range(256)])
_STOP = np.array([chr(b) in ".!?:\n" for b in range(256)])
_FOLDED = mix(np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint64) + np.uint64(7))
_NUMBER, _UNIT, _NAME = (np.uint64(x) for x in (1, 2, 3))


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return SubstringHashes(data, _FOLDED)(starts, ends)


def _unit_hashes() -> np.ndarray:
    data, bounds = text_bytes(pa.array(UNITS))
    return np.sort(_hash_words(data, bounds[:-1], bounds[1:]))


class Templates:
    """The words of some texts, and their templates."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        digit, inside = _DIGIT[data], _WORD[data]
        # A point or comma between digits belongs to the number.
        inside[1:-1] |= digit[:-2] & digit[2:] & ((data[1:-1] == 0x2E) | (data[1:-1] == 0x2C))
        starts, ends, self.firsts = word_spans(inside, bounds)
        self.values = _hash_words(data, starts, ends)
        number = digit[starts]
        follows = np.zeros(len(starts), bool)
        follows[1:] = True
        follows[self.firsts[:-1][self.firsts[:-1] < len(starts)]] = False
        after_number = follows & np.concatenate(([False], number[:-1])) if len(starts) else number
        units = _unit_hashes()
        unit = after_number & (units[np.minimum(np.searchsorted(units, self.values), len(units) - 1)] == self.values)
        lead = data[starts]
        second = data[np.minimum(starts + 1, max(len(data) - 1, 0))] if len(starts) else lead
        capital = (lead >= 0x41) & (lead <= 0x5A) | (lead == 0xC3) & (second >= 0x80) & (second <= 0x9E)
        stops = np.concatenate(([0], np.cumsum(_STOP[data])))
        in_sentence = follows.copy()
        in_sentence[1:] &= stops[starts[1:]] == stops[ends[:-1]]
        name = capital & in_sentence
        self.slots = number | unit | name
        self.codes = np.select([number, unit, name], [_NUMBER, _UNIT, _NAME], self.values)

    def windows(self, length: int, exact: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hash, first word and row of every window of ``length`` words, and whether at least half are plain words.

        With ``exact``, the hashes are those of the words themselves.
        """
        hashes, rows = combine_words(self.values if exact else self.codes, self.firsts, length, short=False)
        starts_before = np.concatenate(([0], np.cumsum(np.maximum(np.diff(self.firsts) - length + 1, 0))))
        at = np.arange(len(rows)) - starts_before[rows] + self.firsts[rows]
        filled = np.concatenate(([0], np.cumsum(self.slots)))
        return hashes, at, rows, filled[at + length] - filled[at] <= length // 2


class _Index:
    """Windows of questions by their hashes."""

    def __init__(self, hashes: np.ndarray, at: np.ndarray, rows: np.ndarray):
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.at, self.rows = hashes[order], at[order], rows[order]
        # Most windows of a document are turned away by one look at this table.
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self._low_bits(self.hashes)] = True

    def _low_bits(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes & np.uint64(len(self.maybe) - 1)).astype(np.int64)

    def places(self, hashes: np.ndarray, at: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Row, question and distance between their words, for each window that both have."""
        some = self.maybe[self._low_bits(hashes)]
        hashes, at, rows = hashes[some], at[some], rows[some]
        low = np.searchsorted(self.hashes, hashes)
        counts = np.searchsorted(self.hashes, hashes, "right") - low
        which = np.repeat(np.arange(len(hashes)), counts)
        posting = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts) + low[which]
        return np.stack([rows[which], self.rows[posting], at[which] - self.at[posting]])


def _aligned(asked: list[int], given: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Places of equal words in both lists, around their longest common run.

    The next run on either side belongs to it if it is at least as long as the gap.
    """
    runs = SequenceMatcher(None, given, asked, autojunk=False).get_matching_blocks()[:-1]
    if not runs:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    first = last = max(range(len(runs)), key=lambda k: runs[k].size)
    gap = lambda k: max(runs[k + 1].a - runs[k].a, runs[k + 1].b - runs[k].b) - runs[k].size
    while first and runs[first - 1].size >= gap(first - 1):
        first -= 1
    while last + 1 < len(runs) and runs[last + 1].size >= gap(last):
        last += 1
    kept = runs[first : last + 1]
    return np.concatenate([np.arange(r.b, r.b + r.size) for r in kept]), np.concatenate([np.arange(r.a, r.a + r.size) for r in kept])


class Questions:
    """Benchmark questions, indexed by the hashes of their windows."""

    def __init__(self, ids: pa.Array, texts: pa.Array):
        self.ids = ids
        self.words = Templates(*text_bytes(texts))
        sizes = np.diff(self.words.firsts)
        _, _, rows, plain = self.words.windows(WINDOW, False)
        # Too short, or too full of placeholders, to be known by a template.
        self.exact = np.bincount(rows[plain], minlength=len(ids)) == 0
        # Half of the windows of an unbroken copy cover so many words.
        self.needed = np.where(sizes < WINDOW, sizes, WINDOW - 1 + (sizes - WINDOW + 2) // 2)
        # One edited word leaves a whole window on one side of it.
        lengths = np.where(sizes < WINDOW, sizes, np.where(sizes > 2 * WINDOW, WINDOW, WINDOW // 2))
        self.indexes = {}
        for length in np.unique(lengths[sizes > 0]).tolist():
            for exact in (False, True):
                hashes, at, rows, plain = self.words.windows(length, exact)
                chosen = (lengths[rows] == length) & ((self.exact[rows] | ~plain) == exact)
                if chosen.any():
                    self.indexes[length, exact] = _Index(hashes[chosen], at[chosen], rows[chosen])

    def matches(self, texts: pa.Array) -> list[tuple[int, int, float, bool]]:
        """Row, question, share of its words, and whether values were replaced, for every match."""
        data, bounds = text_bytes(texts)
        found = []
        for first, last in row_tiles(bounds):
            part = bounds[first : last + 1]
            words = Templates(data[part[0] : part[-1]], part - part[0])
            places = [np.empty((3, 0), np.int64)]
            for (length, exact), index in self.indexes.items():
                hashes, at, rows, plain = words.windows(length, exact)
                places.append(index.places(hashes, at, rows) if exact else index.places(hashes[plain], at[plain], rows[plain]))
            row, question, shift = np.concatenate(places, axis=1)
            # Words that were put in or left out move the rest by a few places.
            start = shift + self.words.firsts[question]
            for r, q, region in np.unique(np.stack([row, question, start // WINDOW]), axis=1).T.tolist():
                match = self._compare(words, r, q, region * WINDOW)
                if match:
                    found.append((first + r, q, *match))
        return found

    def _compare(self, words: Templates, row: int, question: int, start: int) -> tuple[float, bool] | None:
        """How much of a question stands near the word ``start``, and whether values were replaced."""
        own = slice(self.words.firsts[question], self.words.firsts[question + 1])
        size = int(own.stop - own.start)
        near = slice(max(start - WINDOW, words.firsts[row]), min(start + size + 2 * WINDOW, words.firsts[row + 1]))
        asked, given = self.words.values[own], words.values[near]
        if self.exact[question]:
            here, there = _aligned(asked.tolist(), given.tolist())
        else:
            # A question's first word can look like a name inside a document's sentence.
            plain = np.isin(given, asked[~self.words.slots[own]])
            here, there = _aligned(self.words.codes[own].tolist(), np.where(plain, given, words.codes[near]).tolist())
        if len(here) < self.needed[question]:
            return None
        slots = self.words.slots[own][here]
        before, after = asked[here][slots], given[there][slots]
        if not len(set(zip(before.tolist(), after.tolist(), strict=True))) == len(np.unique(before)) == len(np.unique(after)):
            return None
        return len(here) / size, bool((before != after).any())


def _question_blocks(benchmark: DataFrame, id_column: str, text: str):
    """The questions in blocks of about ``BLOCK_BYTES``, each sent to every executor in turn."""
    items = benchmark.select(F.col(id_column).alias("id"), F.col(text).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        if rows.num_rows:
            questions = {"ids": pa.concat_arrays(rows.column("id").chunks), "texts": pa.concat_arrays(rows.column("text").chunks)}
            yield benchmark.sparkSession.sparkContext.broadcast(questions), items.schema["id"].dataType


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text: str = "text",
    item_column: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """One row for each benchmark question found in a document.

    Returns the document's and the question's id, ``covered`` (the largest
    share of the question's words that line up) and ``reworded`` (whether
    numbers, units or names were replaced).  Null texts contain nothing.  A
    question of fewer than ``WINDOW`` words is found wherever all its words
    stand in a row.  A repeated document or question gives repeated rows.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text")).where("text is not null")
    kind = texts.schema["id"].dataType.simpleString()
    result = None
    for questions, item_type in _question_blocks(benchmark, item_column, item_text):
        found = texts.mapInArrow(_leak_rows(questions), f"id {kind}, item {item_type.simpleString()}, covered double, reworded boolean")
        result = found if result is None else result.unionByName(found)
    if result is None:
        result = texts.where("false").select("id", F.lit(None).cast("bigint").alias("item"), F.lit(0.0).alias("covered"), F.lit(False).alias("reworded"))
    return result.withColumnsRenamed({"id": id_column, "item": item_column})


def _leak_rows(questions):
    def find(batches):
        searched = made_once(questions, Questions)
        for batch in batches:
            best: dict[tuple[int, int], tuple[float, bool]] = {}
            for row, item, share, reworded in searched.matches(batch.column("text")):
                best[row, item] = max(best.get((row, item), (0.0, False)), (share, reworded))
            rows = [row for row, _ in best]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(rows, pa.int64())),
                    searched.ids.take(pa.array([item for _, item in best], pa.int64())),
                    pa.array([share for share, _ in best.values()], pa.float64()),
                    pa.array([reworded for _, reworded in best.values()], pa.bool_()),
                ],
                ["id", "item", "covered", "reworded"],
            )

    return find


def drop_leaks(documents: DataFrame, benchmark: DataFrame, text: str = "text", item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """The documents that contain no benchmark question, with all their columns."""
    kept = documents
    for questions, _ in _question_blocks(benchmark, item_column, item_text):
        kept = kept.mapInArrow(_clean_rows(questions, text), kept.schema)
    return kept


def _clean_rows(questions, text: str):
    def keep(batches):
        searched = made_once(questions, Questions)
        for batch in batches:
            clean = np.ones(batch.num_rows, bool)
            clean[[row for row, *_ in searched.matches(batch.column(text))]] = False
            yield batch.filter(pa.array(clean))

    return keep
