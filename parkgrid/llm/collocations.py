"""Phrases whose words stand together more often than chance would have it.

Two passes over the texts find every phrase that occurs at least ``min_count``
times.  The first deals hashes of all phrases to slots and keeps one
Misra-Gries summary for each slot.  A summary with more counters than the
slot's phrases divided by ``min_count`` never loses a phrase that frequent, so
what survives holds them all.  The second pass counts the survivors exactly, as
text.  Scores, overlaps and ranks are then joins over frequent phrases only.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parkgrid.llm.arrays import SubstringHashes, mix, text_bytes, word_spans
from parkgrid.llm.tables import stored

LONGEST = 5
#: Bytes of text whose phrases are counted together before they leave a task.
TILE = 1 << 20
#: Bits of the filter that the second pass reads; its size never grows with the corpus.
FILTER_BITS = 26
#: Bytes of text behind one summary; it then needs 100 MB or so at 100 occurrences.
SLOT_BYTES = 1 << 30

_U = np.uint64
_ENDS_PIECE = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
_IN_WORD = ~_ENDS_PIECE & ~np.isin(np.arange(256), list(b" \t"))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Phrases:
    """All phrases of up to ``longest`` words in one stretch of text.

    ``text`` holds the words with one space behind each, so every phrase is a
    contiguous part of it: from ``starts`` of its first word to ``ends`` of its
    last.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, seeds: np.ndarray, longest: int):
        data = _LOWER[data]
        inside = _IN_WORD[data]
        starts, ends, firsts = word_spans(inside, bounds)
        self.rows = np.repeat(np.arange(len(bounds) - 1), np.diff(firsts))
        sizes = ends - starts
        self.starts = np.cumsum(sizes + 1) - sizes - 1
        self.ends = self.starts + sizes
        self.text = np.full(int(sizes.sum() + len(sizes)), 0x20, np.uint8)
        self.text[np.flatnonzero(inside) + np.repeat(self.starts - starts, sizes)] = data[inside]
        words = SubstringHashes(data)(starts, ends)
        # Equal for words of one piece of one row only.
        piece = np.cumsum(_ENDS_PIECE[data])[starts] + self.rows
        self.first, self.words, self.hashes = [], [], []
        total = seeds[self.rows]
        for more in range(min(longest, len(words))):
            n = len(words) - more
            total = total[:n] * _U(0x9E3779B97F4A7C15) + words[more:]
            first = np.flatnonzero(piece[more:] == piece[:n])
            self.first.append(first)
            self.words.append(np.full(len(first), more + 1, np.int32))
            self.hashes.append(mix(total[first]))
        self.first, self.words, self.hashes = (np.concatenate(x) if x else np.empty(0, t) for x, t in ((self.first, np.int64), (self.words, np.int32), (self.hashes, _U)))

    def as_text(self, chosen: np.ndarray) -> pa.Array:
        """The chosen phrases as strings."""
        start = self.starts[self.first[chosen]]
        sizes = self.ends[self.first[chosen] + self.words[chosen] - 1] - start
        offsets = np.concatenate(([0], np.cumsum(sizes)))
        body = self.text[np.repeat(start - offsets[:-1], sizes) + np.arange(offsets[-1])]
        return pa.Array.from_buffers(pa.large_string(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(body)])


def _stretches(batch: pa.RecordBatch, longest: int) -> Iterator[Phrases]:
    """The phrases of a batch, about ``TILE`` bytes at a time; a long text is cut between pieces."""
    data, bounds = text_bytes(batch.column("text"))
    seeds = batch.column("seed").to_numpy().view(_U)
    cuts = np.union1d(np.flatnonzero(_ENDS_PIECE[data]) + 1, bounds)
    at = 0
    while at < len(data):
        end = int(cuts[max(np.searchsorted(cuts, at + TILE, "right") - 1, np.searchsorted(cuts, at, "right"))])
        first, last = np.searchsorted(bounds, at, "right") - 1, np.searchsorted(bounds, end, "left")
        found = Phrases(data[at:end], np.clip(bounds[first : last + 1], at, end) - at, seeds[first:last], longest)
        found.rows += first
        yield found
        at = end


class Summary:
    """A Misra-Gries summary of weighted 32-bit keys that takes whole arrays.

    ``lost`` is the most that any key's count can be too low by.  With more
    than mass / n counters it stays below n.
    """

    def __init__(self, counters: int):
        self.counters, self.lost = counters, 0
        self.keys, self.counts = np.empty(0, np.uint32), np.empty(0, np.int64)
        self.held: list[tuple[np.ndarray, np.ndarray]] = []
        self.waiting = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.held.append((keys, counts))
        self.waiting += len(keys)
        if self.waiting > max(self.counters, 1 << 20):
            self.merge()

    def merge(self) -> None:
        keys = np.concatenate([self.keys, *[k for k, _ in self.held]])
        counts = np.concatenate([self.counts, *[c for _, c in self.held]], dtype=np.int64)
        self.held, self.waiting = [], 0
        if not len(keys):
            return
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        new = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        keys, counts = keys[new], np.add.reduceat(counts, new)
        if len(keys) > self.counters:
            # Taking the first excess count off all frees at least that counter.
            excess = np.partition(counts, len(counts) - self.counters - 1)[len(counts) - self.counters - 1]
            self.lost += int(excess)
            keys, counts = keys[counts > excess], counts[counts > excess] - excess
        self.keys, self.counts = keys, counts

    def at_least(self, count: int) -> np.ndarray:
        """The keys that can have occurred ``count`` times or more."""
        self.merge()
        return self.keys[self.counts + self.lost >= count]


def _survivors(texts: DataFrame, min_count: int, longest: int, filter_bits: int, slot_bytes: int) -> np.ndarray:
    """A bit for each range of phrase hashes: whether a phrase there can be frequent."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slot_bits = max(8, (size // slot_bytes).bit_length())

    def summarise(batches):
        for batch in batches:
            for found in _stretches(batch, longest):
                # The upper bits name the slot, the next 32 the phrase within it.
                keys, counts = np.unique(found.hashes >> _U(32 - slot_bits), return_counts=True)
                slots = (keys >> _U(32)).astype(np.int64)
                cuts = np.concatenate(([0], np.flatnonzero(np.diff(slots)) + 1, [len(slots)])) if len(slots) else [0]
                keys = keys.astype(np.uint32)
                rows = []
                for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                    once = counts[a:b] == 1
                    # A slot's mass comes first: the size of its summary follows from it.
                    rows.append((int(slots[a]), int(counts[a:b].sum()), None, None, None))
                    rows.append((int(slots[a]), None, keys[a:b][once].tobytes(), keys[a:b][~once].tobytes(), counts[a:b][~once].astype(np.uint32).tobytes()))
                yield pa.RecordBatch.from_pylist([dict(zip(packed.names, row, strict=True)) for row in rows], packed)

    packed = pa.schema([("slot", pa.int64()), ("mass", pa.int64()), ("once", pa.binary()), ("more", pa.binary()), ("counts", pa.binary())])
    dealt = texts.mapInArrow(summarise, "slot bigint, mass bigint, once binary, more binary, counts binary")
    dealt = dealt.repartition("slot").sortWithinPartitions("slot", F.col("mass").isNull())

    def bits(slot: int, summary: Summary) -> dict:
        keys = summary.at_least(min_count).astype(_U) | _U(slot << 32)
        low, high = (slot << filter_bits) >> slot_bits, ((slot + 1) << filter_bits) >> slot_bits
        marks = np.zeros(max(high - low, 1), np.uint8)
        marks[(keys >> _U(32 + slot_bits - filter_bits)).astype(np.int64) - low] = 1
        return {"start": low, "marks": zlib.compress(np.packbits(marks).tobytes())}

    def merge(batches):
        slot, mass, summary = None, 0, None
        for batch in batches:
            once, more, counts = (batch.column(c) for c in ("once", "more", "counts"))
            for row, (at, size) in enumerate(zip(batch.column("slot").to_pylist(), batch.column("mass").to_pylist(), strict=True)):
                if at != slot:
                    if summary:
                        yield pa.RecordBatch.from_pylist([bits(slot, summary)])
                    slot, mass, summary = at, 0, None
                if size is not None:
                    mass += size
                    continue
                summary = summary or Summary(mass // min_count + 1)
                keys = np.frombuffer(once[row].as_buffer(), np.uint32)
                summary.add(keys, np.ones(len(keys), np.uint32))
                summary.add(np.frombuffer(more[row].as_buffer(), np.uint32), np.frombuffer(counts[row].as_buffer(), np.uint32))
        if summary:
            yield pa.RecordBatch.from_pylist([bits(slot, summary)])

    # Together the parts are as long as the filter, whatever the corpus.
    passes = np.zeros(1 << filter_bits, bool)
    for part in dealt.mapInArrow(merge, "start bigint, marks binary").toLocalIterator():
        marks = np.unpackbits(np.frombuffer(zlib.decompress(part.marks), np.uint8))[: len(passes) - part.start]
        passes[part.start : part.start + len(marks)] |= marks.astype(bool)
    return np.packbits(passes)


def count_phrases(
    documents: DataFrame, min_count: int = 100, longest: int = LONGEST, text: str = "text", lang: str = "lang",
    filter_bits: int = FILTER_BITS, slot_bytes: int = SLOT_BYTES,
) -> DataFrame:
    """Every phrase of up to ``longest`` words that occurs ``min_count`` times or more in its language.

    Returns ``lang``, ``phrase``, ``words`` and the exact count ``f``; the row
    of an empty phrase counts all word occurrences of the language, whatever
    their number.  Phrases never cross one of ``.,;:!?`` or a line's end.
    ``filter_bits`` only decides how many rare phrases are counted in vain.
    """
    named = F.coalesce(F.col(lang).cast("string"), F.lit("und"))
    texts = documents.select(F.coalesce(F.col(text), F.lit("")).alias("text"), named.alias("lang"), F.xxhash64(named).alias("seed"))
    if filter_bits < 8 or filter_bits > 32:
        raise ValueError("filter_bits must lie between 8 and 32")
    packed = zlib.compress(_survivors(texts, min_count, longest, filter_bits, slot_bytes).tobytes(), 1)
    shared = texts.sparkSession.sparkContext.broadcast(packed)

    def count(batches):
        passes = np.frombuffer(zlib.decompress(shared.value), np.uint8)
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            codes = langs.indices.to_numpy()
            for found in _stretches(batch, longest):
                at = (found.hashes >> _U(64 - filter_bits)).astype(np.int64)
                chosen = np.flatnonzero((passes[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1)
                table = pa.table({"lang": codes[found.rows[found.first[chosen]]], "words": found.words[chosen], "phrase": found.as_text(chosen)})
                table = table.group_by(["lang", "phrase", "words"]).aggregate([([], "count_all")])
                held, totals = np.unique(codes[found.rows], return_counts=True)
                all_words = pa.table({"lang": held, "phrase": pa.array([""] * len(held), pa.large_string()), "words": np.zeros(len(held), np.int32), "count_all": totals})
                table = pa.concat_tables([table.select(all_words.column_names), all_words])
                names = langs.dictionary.take(table.column("lang").combine_chunks())
                table = table.set_column(0, "lang", names).set_column(1, "phrase", table.column("phrase").cast(pa.string()))
                yield from table.rename_columns(["lang", "phrase", "words", "f"]).to_batches()

    counted = texts.mapInArrow(count, "lang string, phrase string, words int, f bigint")
    total = counted.groupBy("lang", "phrase", "words").agg(F.sum("f").alias("f"))
    return total.where((F.col("f") >= min_count) | (F.col("phrase") == ""))


def find_collocations(
    documents: DataFrame, min_count: int = 100, best: int = 2000, longest: int = LONGEST, text: str = "text", lang: str = "lang",
    filter_bits: int = FILTER_BITS, slot_bytes: int = SLOT_BYTES,
) -> DataFrame:
    """Each language's ``best`` phrases of two to ``longest`` words by how far they exceed chance.

    A phrase with count ``a`` is cut where it holds together least: its score is
    the smallest floor(1000 * a * n / (l * r)) over all cuts, with the counts ``l``
    and ``r`` of both sides and ``n`` words in the language.  A phrase that only
    occurs inside a longer one is left out.  Returns ``lang``, ``rank`` (from 1),
    ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    A null text counts as empty and a null language as ``und``; repeated rows
    count each time.  Equal scores are ordered by count, then phrase.  Other
    columns are ignored.
    """
    counts = stored(count_phrases(documents, min_count, longest, text, lang, filter_bits, slot_bytes), "phrase_counts")
    whole = counts.where("phrase = ''").select("lang", F.col("f").alias("n"))
    frequent = counts.where("words > 0")
    phrases = frequent.where("words > 1").select("lang", "phrase", "words", F.col("f").alias("a"))

    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', k)"))
    cuts = cuts.withColumn("right", F.expr("substring(phrase, length(left) + 2)"))
    part = frequent.select("lang", F.col("phrase").alias("part"), "f")
    cuts = cuts.join(part.select("lang", F.col("part").alias("left"), F.col("f").alias("l")), ["lang", "left"])
    cuts = cuts.join(part.select("lang", F.col("part").alias("right"), F.col("f").alias("r")), ["lang", "right"]).join(whole, "lang")
    wide = {c: f"cast({c} as decimal(19, 0))" for c in "anlr"}
    score = F.expr(f"(cast(1000 as decimal(4, 0)) * ({wide['a']} * {wide['n']})) div ({wide['l']} * {wide['r']})")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "words", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # A phrase that a longer one always holds is also held by one with a word more.
    shorter = F.array(F.expr("substring(phrase, length(substring_index(phrase, ' ', 1)) + 2)"), F.expr("substring_index(phrase, ' ', words - 1)"))
    inside = phrases.where("words > 2").select("lang", F.explode(shorter).alias("phrase"), "a").distinct()
    kept = scored.join(inside, ["lang", "phrase", "a"], "left_anti")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
