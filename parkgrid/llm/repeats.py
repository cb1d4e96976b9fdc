"""Removing long passages that repeat, within a text or across the corpus.

A byte is removed when it lies in a string of ``WIDTH`` bytes that also starts
earlier: in a document with a smaller id, or earlier in the same one.  Strings
are judged on the input, not on what earlier removals left.

Sorting every suffix of the corpus would move a hundred times its size.  But
two equal strings of 100 bytes also hold the same 32-byte anchor at the same
place: the one with the smallest hash.  So only anchors are grouped, about one
in 35 bytes.  An anchor's stretch is the union of all strings it stands for.
Whole stretches that came before are repeated throughout.  Where stretches
with the same anchor differ, all strings in their first copies are ordered by
a deep-shallow suffix sort, which brings equal strings together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkgrid.llm.arrays import TILE, SubstringHashes, mix, text_bytes
from parkgrid.llm.suffix_sort import deep_shallow_sort
from parkgrid.llm.tables import stored

#: Length in bytes of the strings that are compared.
WIDTH = 100
ANCHOR = 32
#: Stretches sorted together; anchors with more are dealt to several tasks by their strings.
SORTED_TOGETHER = 20_000

_U = np.uint64
_SPAN = WIDTH - ANCHOR  # an anchor's offset in its string is 0 to _SPAN


def _pack(tag: np.ndarray, place: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """A stretch in one number that sorts by tag and place: 16, 31, 7 and 7 bits."""
    return ((tag.astype(np.int64) << 31 | place) << 7 | before) << 7 | after


def _unpack(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    return packed >> 45, packed >> 14 & 0x7FFFFFFF, packed >> 7 & 127, packed & 127


def _smallest(values: np.ndarray, window: int) -> np.ndarray:
    """The smallest of each ``window`` consecutive values."""
    n = len(values) - window + 1
    size = 1
    while size * 2 <= window:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:n], values[window - size : window - size + n])


def _stretches(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each anchor's hash, its stretch's hash, row, place in the row, and how far before it its first and last string start."""
    found = []
    for start in range(0, len(data), TILE):
        part = data[start : start + TILE + WIDTH - 1]
        if len(part) < WIDTH:
            break
        hashes = SubstringHashes(part)
        anchors = hashes.all_of_length(ANCHOR)
        # The hash's upper half, then the place: of equal anchors the first counts.
        ranked = (anchors >> _U(32) << _U(32)) | np.arange(len(anchors), dtype=np.uint64)
        place = (_smallest(ranked, _SPAN + 1) & _U(0xFFFFFFFF)).astype(np.int64)
        whole = np.ones(len(place), bool)
        first, last = np.searchsorted(bounds, (start, start + len(part)))
        for end in bounds[first : last + 1].tolist():
            whole[max(0, end - start - WIDTH + 1) : max(0, end - start)] = False
        at = np.flatnonzero(whole)
        if not len(at):
            continue
        own = place[at]
        new = np.flatnonzero(np.concatenate(([True], (own[1:] != own[:-1]) | (at[1:] != at[:-1] + 1))))
        low, high = at[new], at[np.append(new[1:], len(at)) - 1]
        anchor = own[new]
        row = np.searchsorted(bounds, start + low, "right") - 1
        inner = mix(hashes(low, high + WIDTH) ^ (anchor - low).astype(np.uint64))
        found.append((anchors[anchor], inner, row, start + anchor - bounds[row], anchor - low, anchor - high))
    if not found:
        return tuple(np.empty(0, t) for t in (np.uint64, np.uint64, *[np.int64] * 4))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


_FOUND = "anchor bigint, stretch bigint, doc bigint, packed bigint"


def _find_stretches(batches):
    """One row for each stretch; of equal ones in a batch all but the first are marked as repeated (stretch 0)."""
    for batch in batches:
        anchor, stretch, row, place, before, after = _stretches(*text_bytes(batch.column("text")))
        doc = batch.column("doc").to_numpy()[row]
        packed = _pack(batch.column("tag").to_numpy()[row], place, before, after)
        both = mix(anchor ^ stretch * _U(3))
        order = np.lexsort((packed, doc, both))
        both, doc, packed, anchor, stretch = both[order], doc[order], packed[order], anchor[order], stretch[order]
        repeated = np.zeros(len(order), bool)
        repeated[1:] = both[1:] == both[:-1]
        repeated[1:] &= _later(both, doc, packed)[1:]
        anchor = np.where(repeated, mix(doc.view(np.uint64)), anchor)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (anchor.view(np.int64), np.where(repeated, _U(0), stretch).view(np.int64), doc, packed)],
            ["anchor", "stretch", "doc", "packed"],
        )


def _later(key: np.ndarray, doc: np.ndarray, packed: np.ndarray) -> np.ndarray:
    """Marks rows, sorted by all three, that aren't the first of their key; a repeated row counts as the first."""
    new = np.ones(len(key), bool)
    new[1:] = key[1:] != key[:-1]
    first = np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))
    return (doc != doc[first]) | (packed != packed[first])


def _judge_stretches(batches):
    """Repeated stretches (anchor null), and first copies whose anchor also stands in other stretches."""
    table = pa.Table.from_batches(list(batches), schema=_FOUND_SCHEMA)
    anchor, stretch, doc, packed = (table.column(i).to_numpy() for i in range(4))
    local = stretch == 0
    order = np.lexsort((packed, doc, stretch, anchor))
    order = order[~local[order]]
    a, s, d, p = anchor[order], stretch[order], doc[order], packed[order]
    if len(a):
        key = mix(a.view(np.uint64) ^ s.view(np.uint64) * _U(3))
        later = _later(key, d, p)
        differing = np.zeros(len(a), bool)
        head = np.searchsorted(a, a)
        tail = np.searchsorted(a, a, "right") - 1
        differing = s[head] != s[tail]
        unsure = differing & ~later
        # Repeated rows stand for the same place once.
        unsure[1:] &= (a[1:] != a[:-1]) | (d[1:] != d[:-1]) | (p[1:] != p[:-1])
    else:
        later = unsure = np.zeros(0, bool)
    sure = np.concatenate((doc[local], d[later])), np.concatenate((packed[local], p[later]))
    yield pa.RecordBatch.from_arrays(
        [
            pa.array(np.concatenate((np.zeros(len(sure[0]), np.int64), a[unsure])), mask=np.arange(len(sure[0]) + unsure.sum()) < len(sure[0])),
            pa.array(np.concatenate((sure[0], d[unsure]))),
            pa.array(np.concatenate((sure[1], p[unsure]))),
        ],
        ["anchor", "doc", "packed"],
    )


_FOUND_SCHEMA = pa.schema([("anchor", pa.int64()), ("stretch", pa.int64()), ("doc", pa.int64()), ("packed", pa.int64())])


def _cut_stretches(batches):
    """The bytes of each stretch in question."""
    for batch in batches:
        data, bounds = text_bytes(batch.column("text"))
        lists = batch.column("stretches")
        counts = np.diff(lists.offsets.to_numpy())
        fields = lists.flatten()
        packed = fields.field("packed").to_numpy()
        row = np.repeat(np.arange(len(counts)), counts)
        _, place, before, after = _unpack(packed)
        start = bounds[row] + place - before
        end = bounds[row] + place - after + WIDTH
        lengths = end - start
        offsets = np.concatenate(([0], np.cumsum(lengths)))
        flat = np.arange(offsets[-1]) - np.repeat(offsets[:-1] - start, lengths)
        content = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[flat] if len(flat) else b"")])
        yield pa.RecordBatch.from_arrays(
            [fields.field("anchor"), fields.field("share"), fields.field("shares"), batch.column("doc").take(pa.array(row)), pa.array(packed), content],
            ["anchor", "share", "shares", "doc", "packed", "content"],
        )


def _sort_stretches(batches):
    """Runs of strings that came before, found by sorting the strings of stretches with the same anchor."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= SORTED_TOGETHER:
            table = pa.Table.from_batches(held)
            anchors = table.column("anchor").to_numpy()
            cut = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on
            if cut:
                yield _repeated_strings(table.slice(0, cut))
                held = table.slice(cut).to_batches()
                rows -= cut
    if rows:
        yield _repeated_strings(pa.Table.from_batches(held))


def _repeated_strings(table: pa.Table) -> pa.RecordBatch:
    table = table.combine_chunks()
    content = table.column("content").chunk(0) if table.column("content").num_chunks else pa.array([], pa.binary())
    data, bounds = text_bytes(content)
    anchor, doc, packed = (table.column(c).to_numpy() for c in ("anchor", "doc", "packed"))
    order = np.lexsort((packed, doc, anchor))
    counts = np.diff(bounds)[order] - WIDTH + 1
    row = np.repeat(order, counts)
    within = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = bounds[row] + within
    _, place, before, _ = _unpack(packed)
    data = np.append(data, np.zeros(8, np.uint8))
    # Equal strings have their anchor at the same offset.
    offset = before[row] - within
    group = mix(anchor[row].view(np.uint64) ^ mix(offset.astype(np.uint64)))
    shares, share = table.column("shares").to_numpy()[row], table.column("share").to_numpy()[row]
    if (shares > 1).any():
        mine = mix(SubstringHashes(data)(at, at + WIDTH)) % shares.astype(np.uint64) == share.astype(np.uint64)
        row, within, at, group = row[mine], within[mine], at[mine], group[mine]
    sequence, same = deep_shallow_sort(data, at, group, WIDTH)
    later = np.zeros(len(sequence), bool)
    later[1:] = same[1:] == same[:-1]
    marked = np.sort(sequence[later])
    row, start = row[marked], (place - before)[row[marked]] + within[marked]
    new = np.flatnonzero(np.concatenate(([True], (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1)))) if len(row) else np.empty(0, np.int64)
    last = np.append(new[1:], len(row))[: len(new)] - 1
    tag = packed[row[new]] >> 45 if len(new) else np.empty(0, np.int64)
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (doc[row[new]], tag, start[new], start[last] + WIDTH)], ["doc", "tag", "start", "end"])


def repeated_spans(documents: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Every text with the spans of its bytes that repeat earlier ones.

    Returns ``other`` (the document's other columns as a struct), ``text``
    (null counts as empty) and ``spans``, an array of ``start`` and ``end``
    that may overlap, null without any.  Ids order the documents, null first.
    Rows with the same id and text are one document and get the same spans.
    """
    key = F.coalesce(F.col(id_column).cast("long"), F.lit(-(2**63)))
    body = F.coalesce(F.col(text), F.lit(""))
    other = F.struct(*[F.col(f"`{c}`") for c in documents.columns if c.lower() != text.lower()])
    rows = documents.select(key.alias("doc"), F.shiftrightunsigned(F.xxhash64(body), 48).alias("tag"), body.alias("text"), other.alias("other"))
    texts = rows.drop("other")

    found = texts.mapInArrow(_find_stretches, _FOUND).repartition("anchor")
    judged = stored(found.mapInArrow(_judge_stretches, "anchor bigint, doc bigint, packed bigint"), "repeated_stretches")

    place = F.shiftright("packed", 14).bitwiseAND(0x7FFFFFFF)
    before = F.shiftright("packed", 7).bitwiseAND(127)
    after = F.col("packed").bitwiseAND(127)
    tag = F.shiftright("packed", 45)
    sure = judged.where("anchor is null").select(
        "doc", tag.alias("tag"), (place - before).alias("start"), (place - after + WIDTH).alias("end")
    )
    unsure = judged.where("anchor is not null")
    crowded = unsure.groupBy("anchor").count().where(F.col("count") > SORTED_TOGETHER)
    shares = crowded.select("anchor", F.ceil(F.col("count") / SORTED_TOGETHER).cast("int").alias("shares"))
    unsure = unsure.join(shares, "anchor", "left").withColumn("shares", F.coalesce("shares", F.lit(1)))
    unsure = unsure.withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
    wanted = unsure.groupBy("doc", tag.alias("tag")).agg(F.collect_list(F.struct("anchor", "share", "shares", "packed")).alias("stretches"))
    cut = texts.join(wanted, ["doc", "tag"]).dropDuplicates(["doc", "tag"]).select("doc", "text", "stretches")
    cut = cut.mapInArrow(_cut_stretches, "anchor bigint, share int, shares int, doc bigint, packed bigint, content binary")
    cut = cut.repartition("anchor", "share").sortWithinPartitions("anchor")
    sorted_ = cut.mapInArrow(_sort_stretches, "doc bigint, tag bigint, start bigint, end bigint")

    spans = stored(sure.unionByName(sorted_), "repeated_spans")
    spans = spans.groupBy("doc", "tag").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return rows.join(spans, ["doc", "tag"], "left").select("other", "text", "spans")


def _removed_runs(data: np.ndarray, bounds: np.ndarray, spans: pa.Array, whole_characters: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row, start and end of each unbroken stretch that ``spans`` cover."""
    counts = np.diff(spans.offsets.to_numpy())
    if spans.null_count:
        counts = np.where(spans.is_null().to_numpy(zero_copy_only=False), 0, counts)
    fields = spans.flatten()
    row = np.repeat(np.arange(len(counts)), counts)
    start, end = (bounds[row] + fields.field(c).to_numpy() for c in ("start", "end"))
    if whole_characters:
        # A character has at most three bytes after its first.
        for _ in range(3):
            start -= (data[start] & 0xC0) == 0x80
            inside = np.flatnonzero(end < len(data))
            end[inside] += (data[end[inside]] & 0xC0) == 0x80
    order = np.lexsort((start, row))
    row, start, end = row[order], start[order], np.maximum.accumulate(end[order])
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (start[1:] > end[:-1])
    first = np.flatnonzero(new)
    return row[first], start[first], end[np.append(first[1:], len(row))[: len(first)] - 1]


def _without_spans(batches, whole_characters: bool):
    for batch in batches:
        data, bounds = text_bytes(batch.column("text"))
        row, start, end = _removed_runs(data, bounds, batch.column("spans"), whole_characters)
        # Stretches that stay and those that go, in turn: one byte of memory for each byte of text.
        edges = np.concatenate(([0], np.stack((start, end), axis=1).ravel(), [len(data)]))
        stays = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
        n_bytes = np.diff(bounds)
        n_removed = np.bincount(row, end - start, batch.num_rows).astype(np.int64)
        offsets = np.concatenate(([0], np.cumsum(n_bytes - n_removed))).astype(np.int32)
        kept = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(offsets), pa.py_buffer(data[stays])])
        yield pa.RecordBatch.from_arrays(
            [batch.column("other"), pa.array(n_bytes), pa.array(n_removed), pa.array(np.bincount(row, minlength=batch.num_rows)), kept],
            ["other", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def remove_repeats(documents: DataFrame, id_column: str = "doc_id", text: str = "text", whole_characters: bool = False) -> DataFrame:
    """Every document without its repeated passages.

    The column ``text`` gives way to ``kept``, the remaining bytes, beside
    ``n_bytes`` and ``n_removed`` of the text's UTF-8 bytes and ``n_spans``,
    the unbroken stretches removed; columns of these names are replaced, all
    others stay.  With ``whole_characters`` a character that a stretch cuts
    goes too, so that ``kept`` is a text again.  A text shorter than ``WIDTH``
    bytes, an empty or a null one has nothing to remove.
    """
    spans = repeated_spans(documents, id_column, text)
    other = spans.schema["other"].dataType.simpleString()
    added = ["n_bytes", "n_removed", "n_spans", "kept"]
    cleaned = spans.mapInArrow(
        lambda batches: _without_spans(batches, whole_characters), f"other {other}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    )
    stay = [c for c in documents.columns if c.lower() not in {text.lower(), *added}]
    return cleaned.select(*[F.col("other")[c].alias(c) for c in stay], *added)
