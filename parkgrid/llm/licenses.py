"""Licence notices in documents, found by their rarest words.

Each notice is a sequence of words with a key phrase that must be there.  An
index holds the positions of every word in every notice.  Of the words that a
document shares with a notice, those that the fewest documents hold are looked
up; each of their places in the document says where the notice would have to
begin.  Where several of them agree on a beginning, the key phrase is verified
word by word, and enough of the notice's other words must stand at their places
too, so that ordinary prose with a phrase in common is no notice.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkgrid.llm.tables import computed_once


#: How many of a notice's words are looked up in a document, the rarest first; two must agree.
RAREST = 4
#: The share of a notice's words that must stand at their places, for notices whose key phrase alone says little.
LEAST_SHARE = 0.5


@dataclass(frozen=True)
class Notice:
    label: str
    text: str
    key: str

    @property
    def words(self) -> list[str]:
        return self.text.split()

    @property
    def key_words(self) -> list[str]:
        return self.key.split()

    @property
    def key_at(self) -> int:
        """The key phrase's first word in the notice."""
        words, key = self.words, self.key_words
        return next(i for i in range(len(words)) if words[i : i + len(key)] == key)


#: Phrases whose every place is counted.
BASE_NOTICES = (
    Notice("mit", "released under the mit license", "mit license"),
    Notice("apache", "licensed under the apache license version 2 0", "apache license"),
    Notice("gpl", "this work is licensed under the gnu general public license version 3", "general public license"),
)

#: Further notices, by the words that their licences prescribe.
NOTICES = (
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Notice("mpl", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Notice("lgpl", "under the terms of the gnu lesser general public license", "lesser general public license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "person obtaining a copy"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "with or without fee"),
    Notice("all-rights-reserved", "all rights reserved", "all rights reserved"),
)

# Everything in ASCII but digits and small letters separates words.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: str) -> Column:
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, _SEPARATORS, -1), "")


def document_frequencies(documents: DataFrame, notices: tuple[Notice, ...], text: str = "text") -> dict[str, int]:
    """In how many documents each word of the notices stands."""
    vocabulary = sorted({w for n in notices for w in n.words})
    held = F.array_intersect(_words(text), F.lit(vocabulary))
    counts = documents.select(F.explode(held).alias("word")).groupBy("word").count()
    return dict.fromkeys(vocabulary, 0) | {r["word"]: r["count"] for r in counts.collect()}


def scan_licenses(
    documents: DataFrame, id_column: str = "doc_id", text: str = "text", base: tuple[Notice, ...] = BASE_NOTICES, more: tuple[Notice, ...] = NOTICES,
) -> DataFrame:
    """Every document with the licence notices in its whole text.

    ``n_base`` counts the places of the base phrases, ``first_word`` and
    ``last_word`` are the first and last of these (words from 0; null without
    any), ``base_labels`` and ``labels`` the distinct labels, sorted and
    joined by commas, and ``score`` the best share of a notice's words at
    their places.  The key phrase of a ``base`` notice is enough for its label;
    one of ``more`` needs ``LEAST_SHARE`` of the notice around it.  A null or
    empty text has no words and no labels.  Repeated documents each have a row.
    """
    notices = (*base, *more)
    rarity = document_frequencies(documents, notices, text)
    by_rarity = sorted(rarity, key=lambda w: (rarity[w], w))

    frame = documents.select(F.col(id_column).alias("id"), _words(text).alias("words"))
    frame = frame.withColumn("held", F.array_intersect(F.lit(by_rarity), "words"))
    # Base notices are looked up by their key phrases, whose every place counts.
    wanted = [n.key_words if n in base else n.words for n in notices]
    frame = frame.withColumns({f"rarest_{k}": _rarest(n, w) for k, (n, w) in enumerate(zip(notices, wanted, strict=True))})
    frame = frame.withColumn("looked_up", F.array_distinct(F.concat(*[f"rarest_{k}" for k in range(len(notices))])))
    hits = F.filter(
        F.transform("words", lambda w, i: F.when(F.array_contains("looked_up", w), F.struct(i.alias("at"), w.alias("word")))), lambda h: h.isNotNull()
    )
    frame = frame.withColumn("hits", F.when(F.size("looked_up") > 0, hits))
    frame = frame.withColumns({f"places_{k}": _places(n, w, f"rarest_{k}") for k, (n, w) in enumerate(zip(notices, wanted, strict=True))})
    near = {f"places_{k}": F.filter(f"places_{k}", _at_least(_share(n), LEAST_SHARE)) for k, n in enumerate(notices) if n not in base}
    frame = frame.withColumns(near)
    shares = [F.coalesce(F.array_max(F.transform(f"places_{k}", _share(n))), F.lit(0.0)) for k, n in enumerate(notices)]
    all_base = F.concat(*[F.col(f"places_{k}") for k in range(len(base))])
    frame = frame.withColumn("base_places", F.coalesce(all_base, F.array().cast("array<int>")))
    found = {
        "n_words": F.size("words").cast("long"),
        "n_base": F.size("base_places").cast("long"),
        "first_word": F.array_min("base_places").cast("long"),
        "last_word": F.array_max("base_places").cast("long"),
        "base_labels": _labels(notices[: len(base)]),
        "labels": _labels(notices),
        "score": F.greatest(*shares, F.lit(0.0)),
    }
    return computed_once(frame, ["id"], found).withColumnRenamed("id", id_column)


def _rarest(notice: Notice, wanted: list[str]) -> Column:
    """The rarest of the ``wanted`` words that the document holds; none if it lacks one of the key phrase."""
    key = sorted(set(notice.key_words))
    complete = F.size(F.array_intersect("held", F.lit(key))) == len(key)
    return F.when(complete, F.slice(F.array_intersect("held", F.lit(wanted)), 1, RAREST)).otherwise(F.array().cast("array<string>"))


def _places(notice: Notice, wanted: list[str], rarest: str) -> Column:
    """Where the key phrase begins: the document's rarest words agree on it, and all its words are there."""
    key, key_at = notice.key_words, 0 if wanted == notice.key_words else notice.key_at
    postings = F.create_map(*[c for w in dict.fromkeys(wanted) for c in (F.lit(w), F.lit([i - key_at for i, x in enumerate(wanted) if x == w]))])

    def starts(number: int) -> Column:
        word = F.get(rarest, F.lit(number))
        own = F.filter("hits", lambda h: h["word"] == word)
        return F.coalesce(F.flatten(F.transform(own, lambda h: F.transform(postings[word], lambda p: h["at"] - p))), F.array().cast("array<int>"))

    def verified(start: Column) -> Column:
        whole = start >= 0
        for i, word in enumerate(key):
            whole = whole & F.coalesce(F.get("words", start + i) == word, F.lit(False))
        return whole

    agreed = F.array_distinct(F.concat(*[F.array_intersect(starts(a), starts(b)) for a, b in combinations(range(RAREST), 2)]))
    return F.when(F.size(rarest) > 0, F.filter(agreed, verified)).otherwise(F.array().cast("array<int>"))


def _share(notice: Notice) -> Callable[[Column], Column]:
    """The share of the notice's words that stand at their places around a key phrase."""

    def share(place: Column) -> Column:
        right = [F.coalesce(F.get("words", place + (i - notice.key_at)) == word, F.lit(False)).cast("int") for i, word in enumerate(notice.words)]
        return sum(right[1:], right[0]) / len(right)

    return share


def _at_least(share: Callable[[Column], Column], least: float) -> Callable[[Column], Column]:
    return lambda place: share(place) >= least


def _labels(notices: tuple[Notice, ...]) -> Column:
    found = [F.when(F.size(f"places_{k}") > 0, F.lit(n.label)) for k, n in enumerate(notices)]
    return F.array_join(F.array_sort(F.array_distinct(F.array_compact(F.array(*found)))), ",")
