"""Source mixing, phrase collocations and ranked search against plain computations on small invented texts."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from parkgrid.llm import collocations, lexical_search, mixing, queries, sharding

SCHEMA = "doc_id long, text string, lang string, source string, row string, score string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    # Made-up texts: common phrases, copies, odd characters, one very long text, nothing at all.
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 4))) for _ in range(60)]
    text = lambda n: " ".join(rng.choice((*words, "New York City", "new york city", "x, y.", "\t|")) for _ in range(n))
    texts = [*[text(rng.randint(1, 80)) for _ in range(60)], None, "", " \n\t", "...", "ONE", "Ünder\x00 漢字 7up", *["same words here again"] * 5, text(30_000)]
    return [(i, t, ("en", "fr", None)[i % 3], ("b", "a", None, "B", "a")[i % 5], "clash", "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame([*rows, rows[3]], SCHEMA).repartition(4)


def brute_collocations(rows, least, best):
    found, n = Counter(), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            found.update((lang or "und", tuple(words[i : i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    frequent = {key: a for key, a in found.items() if a >= least and len(key[1]) > 1}
    inside = {(lang, p[i:j]) for (lang, p), a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) and found[lang, p[i:j]] <= a}
    ranked = defaultdict(list)
    for (lang, p), a in frequent.items():
        if (lang, p) not in inside:
            score, k = min((1000 * a * n[lang] // (found[lang, p[:k]] * found[lang, p[k:]]), k) for k in range(1, len(p)))
            ranked[lang].append((-score, -a, " ".join(p).encode(), found[lang, p[:k]], found[lang, p[k:]]))
    return {(lang, i + 1, p.decode(), -a, l, r, n[lang], -s) for lang, all_ in ranked.items() for i, (s, a, p, l, r) in enumerate(sorted(all_)[:best])}


@pytest.mark.parametrize("limits", [{}, {"filter_bits": 8, "slot_bytes": 1000}])
def test_collocations_match_brute_force(documents, rows, limits, monkeypatch):
    monkeypatch.setattr(collocations, "TILE", 5000)
    got = [tuple(r) for r in collocations.find_collocations(documents, 8, 150, **limits).collect()]
    want = brute_collocations([*rows, rows[3]], 8, 150)
    assert len(got) == len(want) > 150 and set(got) == want


def test_scores_beyond_64_bits_are_exact(spark, monkeypatch):
    counts = [("en", "", 0, 9 * 10**12), ("en", "a", 1, 7 * 10**12 + 1), ("en", "b", 1, 3 * 10**11 + 7), ("en", "a b", 2, 2 * 10**11 + 3)]
    frame = spark.createDataFrame(counts, "lang string, phrase string, words int, f long")
    monkeypatch.setattr(collocations, "count_phrases", lambda *_: frame)
    row = collocations.find_collocations(frame).first()
    assert row.score == 1000 * (2 * 10**11 + 3) * 9 * 10**12 // ((7 * 10**12 + 1) * (3 * 10**11 + 7))


def test_a_crowded_summary_keeps_every_frequent_key():
    rng = random.Random(1)
    keys = [rng.randrange(20) if rng.random() < 0.3 else rng.randrange(1 << 32) for _ in range(40_000)]
    import numpy as np

    summary = collocations.Summary(len(keys) // 100 + 1)
    for at in range(0, len(keys), 500):
        held, counts = np.unique(np.array(keys[at : at + 500], np.uint32), return_counts=True)
        summary.add(held, counts)
        summary.merge()
    frequent = {k for k, n in Counter(keys).items() if n >= 100}
    assert len(frequent) == 20 and frequent <= set(summary.at_least(100).tolist())
    assert 0 < summary.lost < 100 and len(summary.keys) <= summary.counters


def brute_search(rows, items, best):
    terms = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+").findall
    counts = [(i, Counter(terms(lower(text)))) for i, text, *_ in rows]
    counts = [(i, c) for i, c in counts if c]
    n, total = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 100 - 50 + 50 * sum(c.values()) * n // total
            weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
            scores.append((-sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(lower(text))) if c[t]), i))
        out += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:best])]
    return out


@pytest.mark.parametrize(("block", "together", "width"), [(8192, 5000, 64), (7, 2, 1)])
def test_search_matches_brute_force(spark, documents, rows, block, together, width, monkeypatch):
    for name, value in {"BLOCK": block, "QUERIES": together, "WIDTH": width}.items():
        monkeypatch.setattr(lexical_search, name, value)
    items = [(1, "same words here, SAME words!"), (2, rows[0][1]), (3, rows[7][1]), (4, None), (5, "漢字 york"), (None, "new"), (7, "unheard")]
    asked = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    got = [tuple(r) for r in lexical_search.search(documents, asked, best=9).collect()]
    assert sorted(map(str, got)) == sorted(map(str, brute_search([*rows, rows[3]], items, 9)))


def test_mixture_reaches_its_targets_and_repeats(spark, documents, rows, monkeypatch):
    monkeypatch.setattr(mixing, "SLICE_ROWS", 9)
    mixed = mixing.mix_sources(documents, slot_words=500)
    frame = mixed.toPandas()
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text, *_ in rows}
    per_row = frame.groupby("row").agg({"doc_id": "first", "size": "first", "words": "sum"})
    assert len(per_row) == len(rows) + 1 and (per_row["size"] == per_row.doc_id.map(sizes)).all()
    assert (per_row.words <= 3 * per_row["size"]).all()
    by_source = frame.groupby("source", dropna=False).agg({"source_size": "first", "target": "first", "words": "sum"})
    assert abs(by_source.target.sum() - frame.drop_duplicates("row")["size"].sum()) < 1e-3
    assert (by_source.target <= 3 * by_source.source_size + 1e-6).all()
    assert (by_source.target.astype(int) == by_source.words).all()
    slots = frame.dropna(subset="slot").groupby("slot")
    assert slots.source.nunique(dropna=False).max() == 1 and slots.words.sum().max() <= 500
    parts = ["doc_id", "slot", "copy", "first_word", "words"]
    again = mixing.mix_sources(documents.repartition(3), slot_words=500).select(parts)
    assert again.exceptAll(mixed.select(parts)).isEmpty()


def test_scarce_sources_stop_at_three_times_their_size(spark):
    # Weights 5, 2 and 1: "a" can't fill its share, and what it lacks goes to the others.
    made = [(i, "w " * n, s) for i, (n, s) in enumerate([(10, "a"), (400, "b"), (390, "c")])]
    frame = mixing.mix_sources(spark.createDataFrame(made, "doc_id int, text string, source string"), slot_words=16).toPandas()
    assert frame.groupby("source").target.first().round(6).tolist() == [30, 513.333333, 256.666667]
    assert frame.groupby("source").words.sum().tolist() == [30, 513, 256]
    many = spark.range(300).selectExpr("id doc_id", "'two words' text", "cast(id as string) source")
    spread = mixing.mix_sources(many, slot_words=100).toPandas()
    assert (spread.groupby("source").words.sum() == spread.groupby("source").target.first().astype(int)).all()


def test_empty_tables_give_empty_results(spark, documents):
    none, items = documents.limit(0), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert mixing.mix_sources(none).isEmpty()
    assert collocations.find_collocations(none).isEmpty()
    assert lexical_search.search(none, items).isEmpty()
    assert lexical_search.search(documents, items.limit(0)).isEmpty()


def test_queries_return_whole_tables(spark, data_root):
    tables = f"{data_root}/odd"
    mixed = queries.source_mixture(spark, tables)
    assert mixed.columns == ["doc_id", "size", "source_size", "target", "taken"]
    assert mixed.count() == spark.read.parquet(f"{tables}/documents.parquet").count()
    assert queries.phrase_collocations(spark, tables).columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    found = queries.question_documents(spark, tables)
    assert found.dtypes == [("item_id", "bigint"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")] and not found.isEmpty()


def test_sources_of_one_row_spread_over_all_shards(spark):
    made = spark.range(3000).selectExpr("id doc_id", "'t' text", "if(id < 2000, 'big', cast(id as string)) source")
    shards = sharding.assign_shards(made, shards=10).join(made, "doc_id").where("source <> 'big'").groupBy("shard").count().toPandas()
    assert len(shards) == 10 and shards["count"].between(60, 140).all()
