"""Finding licence notices with a positional index of rare words.

Licence notices are templates.  Over the corpus it is counted in how many texts
each of their words stands, and the rarest words of every template go into an
index with their positions.  A text looks up its words there.  Words that stand
as far apart in the text as in a template point to the same origin, so two or more of them
at nearly one origin name a candidate, which counts once the template's key
phrase is found at that place.  Fixed phrases are searched besides, word by word.

All of this stays within a row, so texts are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reckon.llm.texts import whole_text

#: Phrases that name a licence by themselves, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


@dataclass(frozen=True)
class Notice:
    """A licence notice: its label, its words, and the phrase that must stand in it."""

    label: str
    text: str
    key: str


#: Usual notices of common licences, in lower case without punctuation.
NOTICES = (
    Notice("agpl", "licensed under the gnu affero general public license", "gnu affero general public license"),
    Notice("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Notice("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license", "attribution noncommercial"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Notice("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license", "attribution sharealike"),
    Notice("cc0", "dedicated to the public domain under cc0 1 0 universal", "cc0 1 0"),
    Notice("gpl-2.0", "licensed under the gnu general public license version 2", "general public license version 2"),
    Notice("gpl-3.0", "licensed under the gnu general public license version 3", "general public license version 3"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "with or without fee"),
    Notice("lgpl", "licensed under the gnu lesser general public license", "gnu lesser general public license"),
    Notice("mit", "released under the mit license", "mit license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "granted free of charge"),
    Notice("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
)
#: How many of a notice's rarest words are looked up, and how many of them must point to one origin.
ANCHORS = 4
AGREEING = 2
#: Words by which origins may differ, for names or versions put into a notice.
SLACK = 3

_OTHER = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def licence_words(text: Column) -> Column:
    """Words of letters, digits and characters beyond ASCII, with A-Z lower-cased.

    Other letters change case too, which no comparison with an ASCII word
    notices: the two of them with ASCII letters in lower case are replaced first.
    """
    plain = F.replace(F.replace(text, F.lit("K"), F.lit("å")), F.lit("İ"), F.lit("å"))
    return F.array_remove(F.split(F.lower(plain), _OTHER), "")


def word_rarity(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> dict[str, float]:
    """Inverse document frequency, over all texts of ``docs``, of every notice word that occurs."""
    wanted = F.array(*[F.lit(word) for word in sorted({word for notice in notices for word in notice.text.split()})])
    found = docs.select(F.explode(F.array_append(F.array_intersect(wanted, licence_words(whole_text())), "")).alias("word"))
    texts = {row["word"]: row["count"] for row in found.groupBy("word").count().collect()}
    total = texts.pop("", 0)
    return {word: math.log(total / count) for word, count in texts.items()}


def _text_array(words: Sequence[str]) -> Column:
    return F.array(*[F.lit(word) for word in words])


def _index(rarity: dict[str, float], notices: Sequence[Notice]) -> dict[str, list[tuple[int, int]]]:
    """For each rare word the notices it stands in and its positions there."""
    postings: dict[str, list[tuple[int, int]]] = {}
    for number, notice in enumerate(notices):
        words = notice.text.split()
        rarest = sorted(set(words) & set(rarity), key=lambda word: (-rarity[word], word))[:ANCHORS]
        if len(rarest) < AGREEING:
            continue
        for place, word in enumerate(words):
            if word in rarest:
                postings.setdefault(word, []).append((number, place))
    return postings


def _places(words: Column, spots: Column, phrase: str) -> Column:
    """Those of the positions ``spots`` at which the phrase starts."""

    def starts(spot):
        same = F.lit(True)
        for offset, word in enumerate(phrase.split()):
            same = same & (F.get(words, spot + offset) == word)
        return F.coalesce(same, F.lit(False))

    return F.filter(spots, starts)


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """``docs`` with n_words, n_base, first_word, last_word, base_labels, labels and score for every row.

    n_base counts the places where one of ``phrases`` stands; first_word and
    last_word are the smallest and largest of their starts, counted in words
    from 0, or null.  base_labels joins their labels, labels those of the notices
    found as well, sorted and with commas; both are empty if there are none.
    score is the share of its words with which the best match stands in the text:
    1 for a phrase, 0 if nothing is found.  Null and empty texts have no words.
    Rows are judged one by one, so repeated rows, repeated ids and rows without
    id change nothing but the word counts.  Columns of ``docs`` named like a
    result column are replaced by it.
    """
    new = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
    postings = _index(word_rarity(docs, notices), notices)
    looked_up = sorted({phrase.split()[0] for phrase in phrases} | set(postings))

    rows = docs.drop(*new).withColumn("_words", licence_words(whole_text()))
    spot = lambda word, place: F.when(word.isin(looked_up), place)
    rows = rows.withColumn("_spots", F.array_compact(F.transform("_words", spot)))
    words, spots = F.col("_words"), F.col("_spots")
    rows = rows.withColumn("_base", F.array(*[_places(words, spots, phrase) for phrase in phrases]))
    named = [F.when(F.size(F.get("_base", F.lit(k))) > 0, F.lit(label)) for k, label in enumerate(phrases.values())]
    rows = rows.withColumns({"_places": F.flatten("_base"), "_named": F.array_distinct(F.array_compact(F.array(*named)))})
    rows = rows.withColumn("_origins", _origins(words, spots, postings)).withColumn("_candidates", _agreeing(F.col("_origins")))
    rows = rows.withColumn("_found", _confirmed(words, F.col("_candidates"), notices))

    best = F.coalesce(F.array_max(F.transform("_found", lambda hit: hit["share"])), F.lit(0.0))
    return rows.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "n_base": F.size("_places").cast("long"),
            "first_word": F.array_min("_places").cast("long"),
            "last_word": F.array_max("_places").cast("long"),
            "base_labels": F.array_join(F.array_sort("_named"), ","),
            "labels": F.array_join(F.array_sort(F.array_union("_named", F.transform("_found", lambda hit: hit["label"]))), ","),
            "score": F.when(F.size("_places") > 0, 1.0).otherwise(best),
        }
    ).drop("_words", "_spots", "_base", "_places", "_named", "_origins", "_candidates", "_found")


def _origins(words: Column, spots: Column, postings: dict[str, list[tuple[int, int]]]) -> Column:
    """(notice, origin) of every indexed word at the positions ``spots``, in order.

    The origin is where the notice would start.  Words that agree on both stand next to each other.
    """
    kind = "array<struct<notice: int, origin: int>>"
    if not postings:
        return F.array().cast(kind)
    index = F.create_map(
        *[
            item
            for word, places in postings.items()
            for item in (F.lit(word), F.array(*[F.struct(F.lit(n).alias("notice"), F.lit(p).alias("place")) for n, p in places]))
        ]
    )
    origin = lambda spot: lambda hit: F.struct(hit["notice"].alias("notice"), (spot - hit["place"]).alias("origin"))
    found = F.transform(spots, lambda spot: F.transform(F.try_element_at(index, F.get(words, spot)), origin(spot)))
    return F.sort_array(F.flatten(F.array_compact(found)).cast(kind))


def _agreeing(origins: Column) -> Column:
    """The first of every AGREEING neighbours that have nearly the same origin in one notice."""

    def agreed(hit, place):
        last = F.get(origins, place + AGREEING - 1)
        return F.coalesce((last["notice"] == hit["notice"]) & (last["origin"] - hit["origin"] <= SLACK), F.lit(False))

    return F.filter(origins, agreed)


def _confirmed(words: Column, candidates: Column, notices: Sequence[Notice]) -> Column:
    """(label, share) of the candidates whose key phrase stands there; share is how much of the notice does."""
    known = F.array(
        *[
            F.struct(
                F.lit(notice.label).alias("label"),
                F.lit(f" {notice.key} ").alias("key"),
                _text_array(sorted(set(notice.text.split()))).alias("words"),
                F.lit(len(notice.text.split())).alias("size"),
            )
            for notice in notices
        ]
    )

    def read(hit):
        notice = F.get(known, hit["notice"])
        begin = F.greatest(hit["origin"] - SLACK, F.lit(0))
        part = F.slice(words, begin + 1, hit["origin"] + notice["size"] + SLACK - begin)
        share = F.size(F.array_intersect(notice["words"], part)) / F.size(notice["words"])
        there = F.contains(F.concat(F.lit(" "), F.array_join(part, " "), F.lit(" ")), notice["key"])
        return F.when(there, F.struct(notice["label"].alias("label"), share.alias("share")))

    return F.array_compact(F.transform(candidates, read))
