"""Judging URLs by rules, and by path templates where no rule fits.

Each host's paths form a tree of segments.  A segment value that only few of
its siblings' pages share varies from page to page and becomes a wildcard.
What is known of a template are the rules that judge its pages and, where no
rule does, whether pages already fetched turned out bad.  A template is
rejected when almost all of this speaks against it; templates with little
evidence lean towards their host's rate.  Templates of a host with similar
rates are merged, so that rare ones profit from what is known of others.  Where
nothing is known of a template's own pages, nothing speaks against it.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parkgrid.llm.tables import stored

#: Rules: host and path start, and whether it is blocked.
RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def host_and_path(url: str) -> tuple[Column, Column]:
    """The host in small letters and the path; both empty for a null or a URL without ``://``."""
    value = F.coalesce(F.col(url), F.lit(""))
    host = F.regexp_extract(value, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(value, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def longest_rule(rules: dict[str, str], host: str = "host", path: str = "path") -> Column:
    """The longest rule whose host, or a parent domain, and path start fit; null if none."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, _, start = rule.partition("/")
        fits = ((F.col(host) == domain) | F.col(host).endswith("." + domain)) & F.col(path).startswith("/" + start)
        out = F.when(fits, F.lit(rule)).otherwise(out)
    return out


def path_templates(urls: DataFrame, least_share: float = 0.02, least_pages: int = 5) -> DataFrame:
    """Add ``template``: the path's segments, variable ones as ``*``.

    A value stays if at least ``least_share`` of the pages below the same
    parent have it, and at least ``least_pages``.  The tree is split level by
    level; below a branch of fewer pages no value can stay.
    """
    segments = F.split(F.regexp_replace("path", "^/", ""), "/", -1)
    rest, ended, level = urls.withColumn("template", F.lit("")), [], 0
    while True:
        rest = rest.withColumn("segment", F.get(segments, F.lit(level)))
        counts = rest.groupBy("host", "template", "segment").agg(F.count(F.lit(1)).alias("pages"))
        siblings = counts.groupBy("host", "template").agg(F.sum("pages").alias("all"))
        fixed = (F.col("pages") >= least_pages) & (F.col("pages") >= least_share * F.col("all"))
        values = counts.join(siblings, ["host", "template"]).select("host", "template", "segment", fixed.alias("fixed"), (F.col("all") >= least_pages).alias("split"))
        left = F.size(segments) - level
        part = F.when(~F.col("split"), F.repeat(F.lit("/*"), left)).when(F.col("fixed"), F.concat(F.lit("/"), "segment")).otherwise(F.lit("/*"))
        named = rest.join(values, ["host", "template", "segment"]).withColumns({"template": F.concat("template", part), "open": F.col("split") & (left > 1)})
        named = stored(named.drop("segment", "fixed", "split"), "url_templates")
        ended.append(named.where("not open").drop("open"))
        rest = named.where("open").drop("open")
        if rest.isEmpty():
            return reduce(DataFrame.unionByName, ended)
        level += 1


def mostly_symbols(content: str, share: float = 0.2) -> Column:
    """Whether more than ``share`` of a fetched page's words have no letter; null if it has no words.

    Lists of separators, numbers and codes make such pages, running text never does.
    """
    text = F.regexp_replace(content, r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>|&#?\w+;", " ")
    words = F.regexp_count(text, F.lit(r"\S+"))
    return F.when(words > 0, F.regexp_count(text, F.lit(r"(?<!\S)[^\s\p{L}]+(?!\S)")) > share * words)


def template_purity(urls: DataFrame, weight: float = 10.0, similar: float = 0.1) -> DataFrame:
    """The smoothed share of what speaks against each host's templates.

    ``urls`` has ``host``, ``template``, ``rule`` and ``bad`` (null: not
    judged).  Pages under one rule say nothing new, so that each rule counts
    once, however many pages it has; a page judged without a rule counts for
    itself.  Templates without a judged page have no row.  Templates of one
    host whose shares differ by less than ``similar`` from the next are merged.
    ``weight`` is the number of judgements that the host's own share counts
    for, and likewise an even chance for a host.
    """
    alone = F.col("rule").isNull()
    rulings = urls.where("bad is not null").groupBy("host", "template", "rule").agg(
        F.max("bad").alias("bad"), F.count_if(alone).alias("pages"), F.count_if(alone & F.col("bad")).alias("bad_pages")
    )
    tally = (
        (F.count_distinct("rule") + F.sum("pages")).alias("judged"),
        (F.count_distinct(F.when(F.col("bad"), F.col("rule"))) + F.sum("bad_pages")).alias("against"),
    )
    hosts = rulings.groupBy("host").agg(*tally).select("host", ((F.col("against") + weight / 2) / (F.col("judged") + weight)).alias("host_share"))
    shares = rulings.groupBy("host", "template").agg(*tally).join(hosts, "host")
    shares = shares.withColumn("share", (F.col("against") + F.col("host_share")) / (F.col("judged") + 1))
    by_share = Window.partitionBy("host").orderBy("share", "template")
    apart = (F.col("share") - F.lag("share").over(by_share) >= similar).cast("int")
    shares = shares.withColumn("apart", F.coalesce(apart, F.lit(0))).withColumn("branch", F.sum("apart").over(by_share))
    branches = shares.select("host", "template", "branch", "host_share")
    purity = (F.col("against") + weight * F.col("host_share")) / (F.col("judged") + weight)
    merged = rulings.join(branches, ["host", "template"]).groupBy("host", "branch", "host_share").agg(*tally).select("host", "branch", purity.alias("bad_share"))
    return branches.join(merged, ["host", "branch"]).select("host", "template", "bad_share")


def judge_urls(
    pages: DataFrame, id_column: str = "page_id", url: str = "url", rules: dict[str, str] = RULES, reject: float = 0.9, bad: Column | None = None
) -> DataFrame:
    """Every page's host, path, rule and verdict (``allow`` or ``block``).

    The longest fitting rule decides.  Without one, a page is blocked if the
    smoothed share of what speaks against its template is above ``reject``.
    ``bad`` tells which pages are known to be bad (null: unknown); without it
    only rules are evidence.  A null URL, or one without a host, is allowed.
    Repeated pages each have a row.
    """
    host, path = host_and_path(url)
    known = F.lit(None).cast("boolean") if bad is None else bad
    urls = pages.select(F.col(id_column).alias("id"), host.alias("host"), path.alias("path"), known.alias("bad")).withColumn("rule", longest_rule(rules))
    ruling = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        ruling = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(ruling)
    urls = urls.withColumn("ruling", ruling)
    named = path_templates(urls.withColumn("bad", F.coalesce(F.col("ruling") == "block", "bad")))
    judged = named.join(template_purity(named.where("host <> ''")), ["host", "template"], "left")
    verdict = F.coalesce("ruling", F.when(F.col("bad_share") > reject, F.lit("block")).otherwise(F.lit("allow")))
    return judged.select(F.col("id").alias(id_column), "host", "path", "rule", verdict.alias("verdict"), "template", "bad_share")
