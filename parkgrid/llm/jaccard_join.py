"""Near-duplicate documents: a similarity join on word n-grams by chosen paths.

Two texts are linked when the sets of their five-word shingles have a Jaccard
similarity of 0.8 or more.  Every set chooses one shingle in each of several
runs, the one with the run's smallest hash, so that similar sets often choose
the same.  Sets that chose the same shingle share a bucket.  A large bucket is
first divided by the sets' sizes, since similar sets can't differ much in size,
and then split again by what its members chose in later runs, unless they are
alike anyway.  Small buckets are compared exactly.

Texts that are equal are one member, so a thousand copies cost as much as one.
Buckets too large for one task, groups of many different but similar texts,
are cut into blocks that are compared pairwise in separate tasks; only counts
and one link for each member leave a task, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkgrid.llm.arrays import NOT_SPACE, SubstringHashes, combine_words, groups, mix, row_tiles, text_bytes, word_spans
from parkgrid.llm.components import connected_components
from parkgrid.llm.tables import stored

#: Runs: a pair of similarity 0.8 shares no choice with a probability of 0.2 ** RUNS.
RUNS = 16
WORDS = 5
SIMILARITY = 0.8


def _shingles(data: np.ndarray, bounds: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles and their rows; a shorter text is one shingle."""
    starts, ends, firsts = word_spans(NOT_SPACE[data], bounds)
    return combine_words(SubstringHashes(data)(starts, ends), firsts, words)


def _tile_shingles(column: pa.Array, words: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    data, bounds = text_bytes(column)
    for first, last in row_tiles(bounds):
        part = bounds[first : last + 1]
        yield first, last, *_shingles(data[part[0] : part[-1]], part - part[0], words)


def _choices(hashes: np.ndarray, rows: np.ndarray, count: int, runs: int) -> np.ndarray:
    """For each row with a shingle and each run the chosen shingle."""
    cuts = np.searchsorted(rows, np.arange(count))
    some = np.flatnonzero(np.diff(np.append(cuts, len(rows))))
    chosen = np.zeros((count, runs), np.uint64)
    if len(some):
        for run in range(runs):
            chosen[some, run] = np.minimum.reduceat(mix(hashes + np.uint64((run + 1) * 0x51_7C_C1_B7_27_22_0A_95 % 2**64)), cuts[some])
    return chosen


def near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    words: int = WORDS,
    similarity: float = SIMILARITY,
    runs: int = RUNS,
    small_bucket: int = 1000,
) -> DataFrame:
    """Every row's id with its class and its number of links.

    ``class_id`` is the smallest id of all documents connected by links, or
    the row's own id if it has none; ``n_links`` counts the other rows that
    are at least ``similarity`` alike; ``is_first`` marks the one row of each
    class to keep and ``content`` is the text's MD5 digest, which tells rows
    with the same id apart.  Equal texts are alike.  A text without a word (or null) is
    like no other, not even an equal one.  Rows may repeat; each counts.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    texts = texts.withColumn("content", F.unhex(F.md5("text")))

    # Sets that are alike differ by one band of sizes at most; a little more than the least step allows for rounding.
    step = math.log(1.01 / similarity)

    def choose(batches):
        for batch in batches:
            chosen, bands = [], []
            for first, last, hashes, rows in _tile_shingles(batch.column("text"), words):
                chosen.append(_choices(hashes, rows, last - first, runs))
                cuts = np.searchsorted(rows, np.arange(last - first + 1))
                sizes = [len(np.unique(hashes[a:b])) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                bands.append(np.floor(np.log(np.maximum(sizes, 1)) / step).astype(np.int32))
            if chosen:
                chosen = np.concatenate(chosen)
                values = pa.array(chosen.ravel().view(np.int64))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, values.__len__() + 1, runs, np.int32)), values)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("content"), lists, pa.array(np.concatenate(bands)), pa.array(chosen.any(axis=1))],
                    ["id", "content", "choices", "band", "has_words"],
                )

    id_type = texts.schema["id"].dataType.simpleString()
    rows = stored(texts.mapInArrow(choose, f"id {id_type}, content binary, choices array<bigint>, band int, has_words boolean"), "shingle_choices")
    members = (
        rows.where("has_words")
        .groupBy("content")
        .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("choices").alias("choices"), F.first("band").alias("band"))
    )
    members = stored(members, "distinct_texts")
    leaves = _buckets(members, runs, small_bucket)
    found = _compare(leaves, texts, words, similarity)
    found = stored(found, "similar_texts")

    roots = connected_components(found.select(F.col("content").alias("a"), F.col("other").alias("b")).where("b is not null"))
    links = found.groupBy("content").agg(F.sum("links").alias("links"))
    classes = (
        members.join(roots.withColumnRenamed("node", "content"), "content", "left")
        .join(links, "content", "left")
        .select("content", "id", "copies", F.coalesce("root", "content").alias("root"), F.coalesce("links", F.lit(0)).alias("links"))
    )
    smallest = classes.groupBy("root").agg(F.min("id").alias("class_id"), F.min_by("content", F.struct("id", "content")).alias("first"))
    classes = classes.join(smallest, "root").select(
        "content", "class_id", (F.col("links") + F.col("copies") - 1).alias("n_links"), (F.col("content") == F.col("first")).alias("leads"), F.col("id").alias("lead_id")
    )
    result = rows.where("has_words").select("id", "content").join(classes, "content").select(
        F.col("id").alias(id_column), "content", "class_id", "n_links", (F.col("leads") & F.col("id").eqNullSafe(F.col("lead_id"))).alias("is_first")
    )
    alone = rows.where("not has_words").select(F.col("id").alias(id_column), "content", F.col("id").alias("class_id"), F.lit(0).cast("long").alias("n_links"), F.lit(True).alias("is_first"))
    return result.unionByName(alone)


def _buckets(members: DataFrame, runs: int, small: int) -> DataFrame:
    """Bucket memberships: ``leaf``, ``path``, the member, and the blocks it is cut into.

    ``path`` lists the runs whose choices the bucket's members share.  A pair
    of texts belongs to the one bucket whose path is its first shared runs.  Of a
    bucket divided by size, part n holds the bands n and n - 1, and the pairs whose
    larger text is of band n; ``part`` is -1 where a bucket is whole.
    """
    member = ["content", "id", "copies", "choices", "band"]
    node = members.select(*member, F.posexplode("choices").alias("run", "key"))
    nodes = node.select(*member, F.lit(-1).alias("part"), F.array("run").alias("path"), F.xxhash64("run", "key").alias("leaf"))
    leaves = []
    while True:
        sizes = nodes.groupBy("leaf").agg(
            F.count(F.lit(1)).alias("size"),
            F.min("path").alias("path"),
            F.sum(F.shiftright(F.xxhash64("content"), 12)).alias("members"),
            F.min_by("choices", "content").alias("pivot"),
            F.max(F.when((F.col("part") < 0) | (F.col("part") == F.col("band")), 1).otherwise(0)).alias("has_pairs"),
        )
        sizes = sizes.where("size > 1 and has_pairs = 1")
        # Of buckets with the same members the one with the first path finds all their pairs.
        first = sizes.groupBy("size", "members").agg(F.min_by(F.struct("leaf", "pivot"), F.struct("path", "leaf")).alias("b"))
        kept = nodes.join(first.select("size", F.col("b.leaf").alias("leaf"), F.col("b.pivot").alias("pivot")), "leaf")
        kept = stored(kept, "buckets")
        leaves.append(kept.where(F.col("size") <= small).drop("pivot").withColumn("blocks", F.lit(1)))
        large = kept.where(F.col("size") > small)
        if large.isEmpty():
            break
        parts = F.explode(F.array(F.col("band"), F.col("band") + 1))
        by_size = large.where("part < 0").select(*member, "path", "leaf", parts.alias("part"))
        by_size = by_size.select(*member, "part", "path", F.xxhash64("leaf", F.lit("size"), "part").alias("leaf"))

        large = large.where("part >= 0")
        alike = F.size(F.filter(F.zip_with("choices", "pivot", lambda a, b: a == b), lambda same: same)) / runs
        dense = large.groupBy("leaf").agg((F.avg(alike) >= 0.4).alias("dense"))
        large = large.join(dense, "leaf")
        done = F.col("dense") | (F.size("path") >= 4)
        leaves.append(large.where(done).drop("pivot", "dense").withColumn("blocks", F.ceil(F.col("size") / small).cast("int")))
        last = F.element_at("path", -1)
        later = F.posexplode(F.slice("choices", last + 2, F.lit(runs))).alias("after", "key")
        after = large.where(~done).select(*member, "part", F.col("path").alias("before"), F.col("leaf").alias("parent"), later)
        run = F.element_at("before", -1) + 1 + F.col("after")
        split = after.select(*member, "part", F.concat("before", F.array(run)).alias("path"), F.xxhash64("parent", run, "key").alias("leaf"))
        nodes = by_size.unionByName(split)
    out = leaves[0]
    for more in leaves[1:]:
        out = out.unionByName(more)
    # A member of block x meets all blocks: it goes to the pairs (x, y) with every y.
    own = F.pmod(F.xxhash64("content"), F.col("blocks"))
    out = out.withColumn("block", own).withColumn("other_block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return out.select(
        *member, "part", "path", "block",
        F.xxhash64("leaf", F.least("block", "other_block"), F.greatest("block", "other_block")).alias("leaf"),
        (F.col("block") == F.col("other_block")).alias("within"),
    )


def _compare(leaves: DataFrame, texts: DataFrame, words: int, similarity: float) -> DataFrame:
    """For each bucket's members the number of rows they are linked to there and one text that leads to the rest."""
    at = F.struct("leaf", "path", "block", "within", "choices", "copies", "band", "part")
    wanted = leaves.groupBy("content", "id").agg(F.collect_list(at).alias("buckets"))
    chosen = texts.alias("t").join(
        wanted.alias("w"), (F.col("t.content") == F.col("w.content")) & F.col("t.id").eqNullSafe(F.col("w.id"))
    ).select("t.text", "w.content", "w.buckets")

    def shingle_sets(batches):
        for batch in batches:
            sets = []
            for first, last, hashes, rows in _tile_shingles(batch.column("text"), words):
                cuts = np.searchsorted(rows, np.arange(last - first + 1))
                sets += [np.unique(hashes[a:b]).tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("content"), batch.column("buckets"), pa.array(sets, pa.binary())], ["content", "buckets", "shingles"])

    bucket_type = wanted.schema["buckets"].dataType.simpleString()
    sets = chosen.mapInArrow(shingle_sets, f"content binary, buckets {bucket_type}, shingles binary")
    sets = sets.select("content", "shingles", F.inline("buckets")).repartition("leaf").sortWithinPartitions("leaf", "content")

    def links(batches):
        for group in groups(batches, "leaf"):
            out = _linked(group, similarity)
            if out is not None:
                yield out

    return sets.mapInArrow(links, "content binary, links bigint, other binary")


def _linked(group: pa.Table, similarity: float) -> pa.RecordBatch | None:
    """The links among a bucket's members, each pair in the bucket of its first shared runs only."""
    content = group.column("content").to_pylist()
    fresh = [i for i, c in enumerate(content) if not i or c != content[i - 1]]  # a repeated row came twice
    if len(fresh) < 2:
        return None
    if len(fresh) < len(content):
        group, content = group.take(fresh), [content[i] for i in fresh]
    n = len(content)
    sets = [np.frombuffer(s, np.uint64) for s in group.column("shingles").to_pylist()]
    choices = np.array(group.column("choices").to_pylist(), np.int64)
    path = group.column("path")[0].as_py()
    sizes = np.array([len(s) for s in sets])
    fits = np.minimum.outer(sizes, sizes) >= similarity * np.maximum.outer(sizes, sizes)
    for run in range(path[-1]):
        if run not in path:
            fits &= choices[:, run][:, None] != choices[:, run][None, :]
    part = group.column("part")[0].as_py()
    if part >= 0:
        band = group.column("band").to_numpy()
        fits &= np.maximum.outer(band, band) == part
    block, within = group.column("block").to_numpy(), group.column("within").to_numpy()
    if not within.all():
        fits &= block[:, None] != block[None, :]
    np.fill_diagonal(fits, False)
    if not fits.any():
        return None
    if n == 2:
        shared = np.zeros((2, 2))
        shared[0, 1] = shared[1, 0] = len(np.intersect1d(sets[0], sets[1], assume_unique=True))
    else:
        shared = _intersections(sets)
    linked = fits & (shared >= similarity * (sizes[:, None] + sizes[None, :] - shared) - 1e-9)
    some = np.flatnonzero(linked.any(axis=1))
    if not len(some):
        return None
    # The smallest member that each can reach, by passing on the smallest seen so far.
    root = np.arange(n)
    while True:
        lower = np.minimum(root, np.where(linked, root[None, :], n).min(axis=1))
        lower = lower[lower]
        if (lower == root).all():
            break
        root = lower
    copies = group.column("copies").to_numpy()
    return pa.RecordBatch.from_arrays(
        [pa.array([content[i] for i in some], pa.binary()), pa.array((linked[some] @ copies).astype(np.int64)), pa.array([content[root[i]] for i in some], pa.binary())],
        ["content", "links", "other"],
    )


def _intersections(sets: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """Sizes of all pairwise intersections, as products of 0/1 matrices."""
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = counts > 1
    number = np.cumsum(common) - 1
    held = common[columns]
    rows, columns = rows[held], number[columns[held]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(common.sum()), width):
        a, b = np.searchsorted(columns, (start, start + width))
        part = np.zeros((len(sets), width), np.float32)
        part[rows[a:b], columns[a:b] - start] = 1
        shared += part @ part.T
    return shared
