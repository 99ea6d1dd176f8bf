"""Importance draws, licence notices and periodic runs against plain versions over small made-up texts."""

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from reckon.llm import importance, interning, licenses, runs
from reckon.session import Workspace

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def lowered(text):
    return "".join(letter.lower() if letter.isascii() else letter for letter in text or "")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with nulls, ties, repeated rows, very long words and characters beyond ASCII."""
    draw = random.Random(11)
    words = ["".join(draw.choices("abÉÀ9Kİ", k=draw.randint(1, 12))) for _ in range(60)] + ["x" * 40, "x" * 39 + "y", "z" * 100_000]
    found = [None, "", " .,-", "one", "one", "One ONE one"]
    found += [draw.choice([" ", ", ", "\n"]).join(draw.choices(words[:-1], k=draw.randint(1, 60))) for _ in range(60)]
    return [*found, " ".join(words), " ".join(draw.choices(words[:-1], k=30_000))]


def test_interned_pieces_share_a_slot_only_if_equal():
    draw = random.Random(2)
    pieces = ["".join(draw.choices("ab", k=draw.choice([1, 2, 3, 7, 8, 9, 31, 32, 33, 70]))) for _ in range(3000)]
    found = interning.words(pa.array([" ".join(pieces), ""]))
    assert found.bounds.tolist() == [0, 3000, 3000]
    hashes = interning.xxhash64(found.text, found.starts, found.ends)
    assert hashes.tolist() == [xxhash.xxh64_intdigest(piece.encode()) for piece in pieces]
    slots, owners = interning.intern(found.text, found.starts, found.ends)
    assert len(set(zip(slots.tolist(), pieces))) == len(set(slots.tolist())) == len(set(pieces)) == (owners >= 0).sum()


def test_pieces_with_one_hash_stay_apart(monkeypatch):
    monkeypatch.setattr(interning, "xxhash64", lambda text, starts, ends: np.zeros(len(starts), np.uint64))
    pieces = [f"word{i % 50:09d}" for i in range(300)]
    found = interning.words(pa.array([" ".join(pieces)]))
    slots, _ = interning.intern(found.text, found.starts, found.ends)
    assert len(set(zip(slots.tolist(), pieces))) == len(set(slots.tolist())) == 50


def plain_draw(rows, target, longest, buckets, percent, least_words):
    def features(text):
        words = WORD.findall(lowered(text))
        return [" ".join(words[i : i + n]).encode() for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    def counts(every):
        found = [0] * buckets
        for text in every:
            for feature in features(text):
                found[zlib.crc32(feature) % buckets] += 1
        return found

    s, t = counts(text for _, text in rows), counts(target)
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + buckets) / ((a + 1) * (sum(t) + buckets)))) for a, b in zip(s, t)]
    found = []
    for doc_id, text in rows:
        weight = sum(gain[zlib.crc32(feature) % buckets] for feature in features(text))
        score = None
        if doc_id is not None:
            h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        found.append([doc_id, len(features(text)), weight, score, None])
    long = [row for row, (_, text) in zip(found, rows) if len(WORD.findall(lowered(text))) >= least_words and row[3] is not None]
    for place, row in enumerate(sorted(long, key=lambda row: (-row[3], row[0]))[: len(long) * percent // 100]):
        row[4] = place + 1
    return sorted(map(str, found))


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_by_importance(spark, texts, longest):
    rows = [*enumerate(texts), (7, texts[7]), (None, texts[8])]
    target = [None, "", texts[9], "one one"]
    docs = spark.createDataFrame([(a, b, "clash") for a, b in rows], "doc_id long, text string, score string").repartition(5)
    wanted = spark.createDataFrame([(text,) for text in target], "text string")
    found = importance.resample(docs, wanted, Workspace(spark, "test"), percent=40, least_words=5, longest=longest, buckets=97)
    got = [[r.doc_id, r.n_features, r.weight, r.score, r["rank"]] for r in found.collect()]
    assert sorted(map(str, got)) == plain_draw(rows, target, longest, 97, 40, 5)


def test_draw_from_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert importance.resample(docs, docs, Workspace(spark, "test")).collect() == []


def test_licence_phrases(spark, texts):
    draw = random.Random(3)
    parts = ["cc", "by", "CC BY", "all rights", "reserved", "All  Rights-Reserved", "general public", "license", "é"]
    rows = [*texts, *(" ".join(draw.choices(parts, k=draw.randint(1, 30))) for _ in range(80))]
    docs = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(rows)], "doc_id long, text string, labels string")
    for row in licenses.scan_licenses(docs).collect():
        words = WORD.findall(lowered(rows[row.doc_id]))
        places = {
            label: [i for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
            for phrase, label in licenses.PHRASES.items()
        }
        every = sum(places.values(), [])
        assert (row.n_words, row.n_base) == (len(words), len(every))
        assert (row.first_word, row.last_word) == ((min(every), max(every)) if every else (None, None))
        named = sorted(label for label, at in places.items() if at)
        assert row.base_labels == ",".join(named) and set(named) <= set(row.labels.split(","))
        assert 0 <= row.score <= 1


def test_licence_notices(spark):
    """Notices are found with words put in, twice in one text, and not from scattered words."""
    cases = {
        "Code. Released under the MIT License. Licensed under the Apache License, Version 2.0!": "apache-2.0,mit",
        "Permission is hereby granted, free of charge, to any good person obtaining a copy of this software": "mit",
        "Released under the\nvery fine MIT License": "mit",
        "He was released from MIT. Much later, he got a license under the table.": "",
        "The Apache people have a version of this. A license costs 2.0 dollars.": "",
        "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc",
        "prose " * 5000 + "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
    }
    docs = spark.createDataFrame([(text,) for text in [*cases, *["plain prose"] * 20, None]], "text string")
    found = {row.text: row.labels for row in licenses.scan_licenses(docs).collect()}
    assert found == cases | {"plain prose": "", None: ""}


def plain_runs(words, least_length, least_periods):
    found = []
    for period in range(1, len(words) // least_periods + 1):
        start = 0
        while start < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            shorter = (all(words[i] == words[i + p] for i in range(start, start + length - p)) for p in range(1, period))
            if length >= max(least_length, least_periods * period) and not any(shorter):
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("limits", [(6, 4), (2, 2), (3, 3), (9, 2)])
def test_runs(limits):
    draw = random.Random(5)
    for _ in range(700):
        words = draw.choices("abcd"[: draw.randint(1, 4)], k=draw.randint(0, 40))
        place = draw.randint(0, len(words))
        words[place:place] = draw.choices("abcd", k=draw.randint(1, 6)) * draw.randint(1, 7)
        assert runs.periodic_runs(words, *limits) == plain_runs(words, *limits)


def test_collapse(spark):
    rows = [None, "", "a", "x a b a b a b a b a y", "la " * 5, "la " * 6 + "da", "  one   two ", "é " * 50_000]
    docs = spark.createDataFrame([(1, text, "clash") for text in rows], "doc_id long, text string, start string")
    found = {r.text: (r.n_runs, r.start, r.length, r.period, r.runs, r.collapsed) for r in runs.collapse_runs(docs).collect()}
    nothing = (0, None, None, None, "")
    assert found == {
        None: (*nothing, ""),
        "": (*nothing, ""),
        "a": (*nothing, "a"),
        rows[3]: (1, 1, 9, 2, "1,9,2\n", "x a b y"),
        rows[4]: (*nothing, "la la la la la"),
        rows[5]: (1, 0, 6, 1, "0,6,1\n", "la da"),
        rows[6]: (*nothing, "one two"),
        rows[7]: (1, 0, 50_000, 1, "0,50000,1\n", "é"),
    }
