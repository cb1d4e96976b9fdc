"""Quality rules: a decision list learned from labelled documents.

Sequential covering finds one rule after the other.  A rule grows by the
threshold that best separates the bad documents among those it still covers,
then loses the conditions that don't help on labelled rows set aside.  Rules
that reject too many good documents are not used.  Each step needs only counts
by measure and value range, which Spark aggregates.  The finished list is one
conditional expression of readable conditions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkgrid.llm.tables import computed_once, stored

#: ASCII white space between words.
SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Labelled documents from which the rules are learned, at most.
MAX_LABELLED = 20_000

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_capitals", "n_punctuation", "n_distinct_words", "n_lines", "n_dup_lines", "n_repeat_words",
)

#: Measures on which rules may set thresholds, each by its definition.
MEASURES = {
    "symbols_per_word": "try_divide(n_symbols, n_words)",
    "repeated_word_share": "try_divide(n_repeat_words, n_words)",
    "duplicate_line_share": "try_divide(n_dup_lines, n_lines)",
    "characters_per_word": "try_divide(word_chars, n_words)",
    "capital_share": "try_divide(n_capitals, word_chars)",
    "punctuation_per_word": "try_divide(n_punctuation, n_words)",
    "distinct_word_share": "try_divide(n_distinct_words, n_words)",
    "words": "n_words",
}


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def measure_texts(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add counts of each whole text's words, symbols, repeated lines and repeated words.

    Words are runs of anything but ASCII white space.  ``n_repeat_words``
    counts the words that lie in a window of three words found twice or more
    in the text.  A null text has none of anything.  Columns that are already
    named like a count are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(body, F.lit(SPACE))
    lines = F.filter(F.split(body, "\n", -1), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    frame = documents.withColumns({"_words": F.when(trimmed != "", F.split(trimmed, "[ \\t-\\r]+")).otherwise(F.array().cast("array<string>")), "_lines": lines})
    frame = frame.withColumn("n_words", F.size("_words").cast("long"))
    triples = F.when(
        F.col("n_words") > 3,
        F.transform(F.sequence(F.lit(0), F.size("_words") - 3), lambda i: F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2))),
    )
    frame = frame.withColumns(
        {
            "word_chars": F.length(F.translate(body, SPACE, "")).cast("long"),
            "n_symbols": _count(body, SYMBOLS).cast("long"),
            "n_capitals": _count(body, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
            "n_punctuation": _count(body, "!?.,;:\"'()-_/\\[]{}=+~^`@" + SYMBOLS),
            "n_distinct_words": F.size(F.array_distinct("_words")),
            "n_lines": F.size("_lines"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_triples": triples,
        }
    )
    # Only texts in which a window recurs need to know where.
    recurs = F.size("_triples") > F.size(F.array_distinct("_triples"))
    frame = frame.withColumn("_sorted", F.when(recurs, F.sort_array(F.transform("_triples", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    repeated = F.filter(
        F.transform(
            "_sorted",
            lambda x, i: F.when((x["h"] == F.get("_sorted", i - 1)["h"]) | (x["h"] == F.get("_sorted", i + 1)["h"]), x["i"]),
        ),
        lambda i: i.isNotNull(),
    )
    frame = frame.withColumn("_repeated", F.sort_array(repeated))
    new_words = F.transform("_repeated", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("_repeated", i + 1) - at, F.lit(3))))
    total = F.aggregate(new_words, F.lit(0).cast("long"), lambda a, b: a + b)
    counts = {c: F.col(c) for c in COUNTS[:-1]} | {"n_repeat_words": F.coalesce(total, F.lit(0).cast("long"))}
    return computed_once(frame, [c for c in documents.columns if c.lower() not in counts], counts)


def measures() -> dict[str, Column]:
    """The measures as expressions over the counts; 0 where there is nothing to divide by."""
    return {name: F.coalesce(F.expr(definition).cast("double"), F.lit(0.0)) for name, definition in MEASURES.items()}


def base_failed() -> Column:
    """Texts too short to judge, or mostly repeated words."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def column(self) -> Column:
        return F.col(self.measure) > self.threshold if self.above else F.col(self.measure) <= self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def covers(rule: Rule) -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & condition.column()
    return out


def learn_rules(
    examples: DataFrame, names: list[str], bad: str = "bad", ranges: int = 40,
    max_rules: int = 10, max_conditions: int = 3, precision: float = 0.995, least: int = 5,
) -> list[Rule]:
    """Rules that cover bad examples, best first.

    ``examples`` has one double column for each of ``names`` and a boolean
    ``bad``.  A rule is kept if on the examples set aside at least
    ``precision`` of those it covers are bad, ``least`` in number.  Without
    bad or without good examples there are no rules.
    """
    cuts = [k / ranges for k in range(1, ranges)]
    found = examples.agg(*[F.percentile_approx(n, cuts, 2000).alias(n) for n in names]).first()
    thresholds = {n: sorted(set(found[n] or [])) for n in names}
    number = [_passed(F.col(n), thresholds[n]) for n in names]
    rows = examples.select(*names, F.col(bad).cast("int").alias("bad"), F.array(*number).alias("ranges"), (F.pmod(F.xxhash64(*names), F.lit(3)) < 2).alias("grow"))
    rows = stored(rows, "labelled_measures")
    rules: list[Rule] = []
    while len(rules) < max_rules:
        rule = _prune(rows.where("not grow"), _grow(rows.where("grow"), names, thresholds, max_conditions), precision, least)
        if not rule:
            break
        rules.append(rule)
        rows = rows.where(~covers(rule))
    return rules


def _passed(value: Column, thresholds: list[float]) -> Column:
    """How many of the thresholds ``value`` lies above."""
    return F.size(F.filter(F.lit(thresholds).cast("array<double>"), lambda t: value > t))


def _grow(rows: DataFrame, names: list[str], thresholds: dict, most: int) -> Rule:
    rule: Rule = ()
    while len(rule) < most:
        counts = rows.where(covers(rule)).select(F.posexplode("ranges").alias("measure", "range"), "bad")
        counts = counts.groupBy("measure", "range").agg(F.sum("bad").alias("bad"), F.count(F.lit(1)).alias("all")).collect()
        bad, total = (sum(r[k] for r in counts if r.measure == 0) for k in ("bad", "all"))
        if not bad or bad == total:
            break
        best, choice = 0.0, None
        for m, name in enumerate(names):
            own = [r for r in counts if r.measure == m]
            for t, threshold in enumerate(thresholds[name]):
                low = [r for r in own if r.range <= t]
                b, n = sum(r.bad for r in low), sum(r["all"] for r in low)
                for above, p, q in ((False, b, n), (True, bad - b, total - n)):
                    # The bad ones still covered, times what the threshold adds in certainty.
                    gain = p * (math.log2((p + 0.1) / (q + 1)) - math.log2(bad / total)) if p else 0.0
                    if gain > best:
                        best, choice = gain, Condition(name, above, threshold)
        if choice is None:
            break
        rule = (*rule, choice)
    return rule


def _prune(rows: DataFrame, rule: Rule, precision: float, least: int) -> Rule | None:
    """The shortest start of ``rule`` that does best on ``rows``, if it is good enough."""
    if not rule:
        return None
    starts = [rule[:k] for k in range(1, len(rule) + 1)]
    sums = rows.agg(*[F.sum(F.when(covers(s), x)).alias(f"{n}{k}") for k, s in enumerate(starts) for n, x in (("bad", F.col("bad")), ("all", F.lit(1)))]).first()
    scored = [(sums[f"bad{k}"] or 0, sums[f"all{k}"] or 0, s) for k, s in enumerate(starts)]
    good = [(b, -len(s), s) for b, n, s in scored if b >= least and b >= precision * n]
    return max(good, key=lambda x: x[:2])[2] if good else None


def decision_list(rules: list[Rule]) -> Column:
    """The first rule that a row falls under, as text; null if none."""
    out = F.lit(None).cast("string")
    for rule in reversed(rules):
        out = F.when(covers(rule), F.lit(" and ".join(map(str, rule)))).otherwise(out)
    return out


def judge_quality(
    documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text", max_labelled: int = MAX_LABELLED,
) -> DataFrame:
    """Every document with its counts, ``base_failed``, ``rule`` and ``kept``.

    ``base_failed`` marks texts of fewer than 50 words or with more than half
    of their words repeated.  ``rule`` is the learned rule that rejects the
    document, if any.  The rules are learned from at most ``max_labelled``
    rows of ``labels`` (columns ``doc_id`` and ``quality``, 0: bad), those
    with the smallest hashes of their ids.
    """
    sample = labels.where("doc_id is not null and quality is not null").select("doc_id", (F.col("quality") == 0).alias("bad"))
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    # The sample's size is fixed by max_labelled, so it fits every executor.
    labelled = documents.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text")).join(F.broadcast(sample), "doc_id")
    examples = measure_texts(labelled).where(~base_failed()).select("bad", *[c.alias(n) for n, c in measures().items()])
    rules = learn_rules(examples, list(MEASURES))
    measured = measure_texts(documents, text)
    judged = measured.withColumns(measures()).withColumns({"base_failed": base_failed(), "rule": decision_list(rules)})
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
