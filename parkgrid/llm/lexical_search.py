"""Ranked search: the documents whose words fit each query best.

All texts are read once and reduced to the query words they hold.  Every task
then indexes its documents block by block.  A block's posting lists carry each
document's impact, and a sparse table over them gives the largest impact of a
word in any interval of documents.  Summed over a query's words, that bounds
what the interval can hold: the search always splits the most promising
intervals at their document of largest impact, scores that document, and stops
when no interval can reach the best documents found so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parkgrid.llm.arrays import SubstringHashes, row_tiles, text_bytes, word_spans
from parkgrid.llm.tables import stored

#: Documents indexed together in one task.
BLOCK = 8192
#: Queries searched together; more take further passes over the index.
QUERIES = 5000
#: Intervals split at a time for one query.
WIDTH = 64

_IN_TERM = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_POSITION = np.int64((1 << 14) - 1)


def _terms(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Hashes of all terms of a text column and the index of each row's first, tile by tile."""
    data, bounds = text_bytes(column)
    for first, last in row_tiles(bounds):
        part = _LOWER[data[bounds[first] : bounds[last]]]
        starts, ends, firsts = word_spans(_IN_TERM[part], bounds[first : last + 1] - bounds[first])
        # The length in the low bits makes equal hashes of different terms even less likely.
        hashes = SubstringHashes(part)(starts, ends)
        yield first, last, (hashes << np.uint64(8)) | (ends - starts).astype(np.uint8), firsts


class Block:
    """Posting lists of up to ``BLOCK`` documents with range maxima.

    ``keys`` holds term << 14 | document, in order; ``levels[j]`` the largest of
    2**j impacts from each place on, with the place's document in the low bits.
    """

    def __init__(self, terms: np.ndarray, documents: np.ndarray, impacts: np.ndarray):
        self.keys = (terms << 14) | documents
        self.levels = [(impacts << 14) | documents]
        longest, step = int(np.bincount(terms).max(initial=1)), 1
        while 2 * step <= longest:
            below = self.levels[-1]
            above = below.copy()
            np.maximum(below[:-step], below[step:], out=above[:-step])
            self.levels.append(above)
            step *= 2
        self.table = np.stack(self.levels)

    def largest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The largest entry in each range of places; 0 for an empty range."""
        size = high - low
        some = size > 0
        level = np.frexp(np.maximum(size, 1))[1] - 1
        low = np.where(some, low, 0)
        found = np.maximum(self.table[level, low], self.table[level, np.where(some, high - (1 << level), 0)])
        return np.where(some, found, 0)

    def search(self, terms: np.ndarray, count: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of the best ``count`` and of all that tie with the last of them, if at least ``least``."""
        low, high = np.searchsorted(self.keys, terms << 14)[None, :], np.searchsorted(self.keys, (terms + 1) << 14)[None, :]
        held = high[0] > low[0]
        terms, low, high = terms[held], low[:, held], high[:, held]
        documents, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        if not len(terms):
            return documents, scores
        top = self.largest(low, high)
        bound = (top >> 14).sum(axis=1)
        while len(bound):
            best = np.argpartition(-bound, WIDTH)[:WIDTH] if len(bound) > WIDTH else np.arange(len(bound))
            split = top[best].max(axis=1) & _POSITION
            at = np.searchsorted(self.keys, (terms[None, :] << 14) | split[:, None])
            there = self.keys[np.minimum(at, len(self.keys) - 1)] == ((terms[None, :] << 14) | split[:, None])
            impact = np.where(there, self.table[0, np.where(there, at, 0)] >> 14, 0)
            documents, scores = np.concatenate((documents, split)), np.concatenate((scores, impact.sum(axis=1)))
            if len(scores) > count:
                least = max(least, int(np.partition(scores, len(scores) - count)[len(scores) - count]))
                kept = scores >= least
                documents, scores = documents[kept], scores[kept]
            rest = np.ones(len(bound), bool)
            rest[best] = False
            below, above = low[best], high[best]
            fresh_low, fresh_high = np.concatenate((below, at + there)), np.concatenate((at, above))
            fresh_top = self.largest(fresh_low, fresh_high)
            low, high, top = (np.concatenate((old[rest], new)) for old, new in ((low, fresh_low), (high, fresh_high), (top, fresh_top)))
            bound = np.concatenate((bound[rest], (fresh_top >> 14).sum(axis=1)))
            open_ = bound >= max(least, 1)
            low, high, top, bound = low[open_], high[open_], top[open_], bound[open_]
        kept = scores >= max(least, 1)
        return documents[kept], scores[kept]


def _read_queries(queries: DataFrame, item_column: str, text: str) -> Iterator[tuple[list, np.ndarray, list[np.ndarray]]]:
    """Blocks of query ids, the terms of all, and the places of each query's terms among them."""
    items = queries.select(F.col(item_column).alias("item"), F.coalesce(F.col(text), F.lit("")).alias("text")).distinct()
    block: list = []

    def prepared():
        column = pa.array([row.text for row in block], pa.string())
        sets = [np.unique(hashes[a:b]) for _, _, hashes, firsts in _terms(column) for a, b in zip(firsts[:-1], firsts[1:], strict=True)]
        terms = np.unique(np.concatenate(sets))
        return [row.item for row in block], terms, [np.searchsorted(terms, s) for s in sets]

    for row in items.toLocalIterator():
        block.append(row)
        if len(block) == QUERIES:
            yield prepared()
            block = []
    if block:
        yield prepared()


def _index(texts: DataFrame, terms: np.ndarray) -> DataFrame:
    """For every document with a term: how many it has, and the places and counts of those in ``terms``."""
    shared = texts.sparkSession.sparkContext.broadcast(terms)

    def count(batches):
        for batch in batches:
            wanted = shared.value
            for first, last, hashes, firsts in _terms(batch.column("text")):
                place = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
                rows = np.repeat(np.arange(last - first), np.diff(firsts))
                hit = wanted[place] == hashes if len(wanted) else np.zeros(len(hashes), bool)
                keys, counts = np.unique(rows[hit] * max(len(wanted), 1) + place[hit], return_counts=True)
                cuts = np.searchsorted(keys, np.arange(last - first + 1) * max(len(wanted), 1))
                some = np.flatnonzero(np.diff(firsts))
                held = (keys % max(len(wanted), 1)).astype(np.uint32)
                counts = counts.astype(np.uint32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(pa.array(some + first)),
                        pa.array(np.diff(firsts)[some], pa.int64()),
                        pa.array([held[cuts[r] : cuts[r + 1]].tobytes() for r in some], pa.binary()),
                        pa.array([counts[cuts[r] : cuts[r + 1]].tobytes() for r in some], pa.binary()),
                    ],
                    ["id", "size", "terms", "counts"],
                )

    kind = texts.schema["id"].dataType.simpleString()
    return stored(texts.mapInArrow(count, f"id {kind}, size bigint, terms binary, counts binary"), "query_terms")


def _document_counts(index: DataFrame, terms: int) -> np.ndarray:
    """How many documents hold each term.  As long as the block of queries has terms."""

    def count(batches):
        total = np.zeros(terms, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column("terms").to_pylist()), np.uint32), minlength=terms)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "n"])

    found = np.zeros(terms, np.int64)
    for row in index.mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toLocalIterator():
        found[row.term] = row.n
    return found


def search(
    documents: DataFrame, queries: DataFrame, best: int = 50, id_column: str = "doc_id", text: str = "text",
    item_column: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """Each query's ``best`` documents: the query's id, ``rank`` from 1, the document's id and ``score``.

    Terms are runs of letters, digits and non-ASCII characters; only A-Z are
    lower-cased.  A term weighs more the fewer documents hold it, and each
    further occurrence in a document adds less, the longer the document the
    less.  Scores are whole numbers and do not depend on the order of rows.

    Null texts and texts without a term are never found and count for nothing.
    Equal scores are ordered by the document's id.  A repeated document is
    found each time; a repeated query (same id and text) is answered once.
    Other columns are ignored.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    id_type, item_type = texts.schema["id"].dataType.simpleString(), queries.schema[item_column].dataType
    spark, result = texts.sparkSession, None
    for items, terms, wanted in _read_queries(queries, item_column, item_text):
        index = _index(texts, terms)
        n, total = index.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
        weights = np.floor(1000 * np.log((2 * n + 2) / (2 * _document_counts(index, len(terms)) + 1))).astype(np.int64)
        shared = spark.sparkContext.broadcast({"wanted": wanted, "weights": weights, "n": n, "total": total, "best": best})
        names = spark.createDataFrame(list(enumerate(items)), f"query int, item {item_type.simpleString()}")
        found = index.mapInArrow(_search_blocks(shared), f"query int, id {id_type}, score bigint")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).join(names, "query")
        ranked = ranked.select(F.col("item").alias(item_column), "rank", F.col("id").alias(id_column), "score")
        result = ranked if result is None else result.unionByName(ranked)
    if result is None:
        return spark.createDataFrame([], f"{item_column} {item_type.simpleString()}, rank int, {id_column} {id_type}, score bigint")
    return result


def _search_blocks(shared):
    def index_block(rows: pa.Table, weights: np.ndarray, n: int, total: int) -> Block:
        held = [np.frombuffer(b, np.uint32) for b in rows.column("terms").to_pylist()]
        document = np.repeat(np.arange(len(held)), [len(h) for h in held])
        term = np.concatenate(held).astype(np.int64)
        tf = np.frombuffer(b"".join(rows.column("counts").to_pylist()), np.uint32).astype(np.int64)
        length = 50 + np.array([50 * size * n // total for size in rows.column("size").to_pylist()], np.int64)
        impact = weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * length[document]))
        some = np.flatnonzero(impact)
        some = some[np.lexsort((document[some], term[some]))]
        return Block(term[some], document[some], impact[some])

    def find(batches):
        query = shared.value
        least = np.zeros(len(query["wanted"]), np.int64)
        scores: list[np.ndarray] = [np.empty(0, np.int64)] * len(least)
        for rows in _blocks(batches):
            block = index_block(rows, query["weights"], query["n"], query["total"])
            if not len(block.keys):
                continue
            order = np.empty(rows.num_rows, np.int64)
            order[pc.sort_indices(rows, sort_keys=[("id", "ascending")], null_placement="at_start").to_numpy()] = np.arange(rows.num_rows)
            found = []
            for number, terms in enumerate(query["wanted"]):
                documents, reached = block.search(terms, query["best"], int(least[number]))
                if not len(documents):
                    continue
                first = np.lexsort((order[documents], -reached))[: query["best"]]
                found.append((np.full(len(first), number, np.int32), documents[first], reached[first]))
                scores[number] = np.sort(np.concatenate((scores[number], reached[first])))[-query["best"] :]
                if len(scores[number]) == query["best"]:
                    least[number] = scores[number][0]
            if found:
                numbers, documents, reached = (np.concatenate(x) for x in zip(*found, strict=True))
                ids = rows.column("id").combine_chunks().take(pa.array(documents))
                yield pa.RecordBatch.from_arrays([pa.array(numbers), ids, pa.array(reached)], ["query", "id", "score"])

    return find


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, count = [], 0
    for batch in batches:
        while batch.num_rows:
            part = batch.slice(0, BLOCK - count)
            held.append(part)
            count += part.num_rows
            batch = batch.slice(part.num_rows)
            if count == BLOCK:
                yield pa.Table.from_batches(held)
                held, count = [], 0
    if count:
        yield pa.Table.from_batches(held)
