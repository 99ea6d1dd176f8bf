"""Deduplication operators against plain versions over small made-up texts."""

import hashlib
import random

import pytest

from reckon.llm import exact, near, passages, strings
from reckon.session import Workspace

SCHEMA = "doc_id long, text string, kept string"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, shared passages, one long text, empty ones and nulls."""
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 7))) for _ in range(300)]
    base = draw.choices(words, k=120)
    texts = [None, "", " \n\t", "one", "One", "one two three", " ".join(base), "  ".join(base), "x" * 250, "ab" * 130]
    for _ in range(25):
        changed = list(base)
        changed[draw.randrange(120)] = draw.choice(words)
        texts.append(" ".join(changed))
        start = draw.randrange(80)
        texts.append(" ".join(draw.choices(words, k=40) + base[start : start + 30] + draw.choices(words, k=40)))
    texts.append(" ".join(draw.choices(words, k=20_000)))
    return [(doc_id, text, "clash") for doc_id, text in enumerate(texts)]


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_exact_copies(spark, rows):
    groups = {}
    for doc_id, text, _ in rows:
        spaced = " ".join(["", *(text or "").split(), ""]) if (text or "").split() else (" " if text else "")
        same = (text or "")[:1].isspace(), (text or "")[-1:].isspace(), spaced
        groups.setdefault(same, []).append(doc_id)
    expected = {i: (min(g), len(g), i == min(g)) for g in groups.values() for i in g}
    found = exact.mark_copies(frame(spark, rows), Workspace(spark, "test")).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == expected
    kept = exact.drop_copies(frame(spark, rows), Workspace(spark, "test"))
    assert kept.columns == ["doc_id", "text", "kept"]
    assert {r.doc_id for r in kept.collect()} == {i for i, (keep, _, _) in expected.items() if i == keep}


def test_texts_with_one_hash_stay_apart(spark):
    docs = spark.createDataFrame([(i, f"text {i % 50}") for i in range(200)], "doc_id long, text string")
    index = exact.build_index(docs, Workspace(spark, "test"), bucket_entries=5, key_bits=3).collect()
    assert sorted((r.keep_id, r.group_size) for r in index) == [(i, 4) for i in range(50)]
    buckets = exact.build_index(docs, Workspace(spark, "test"), bucket_entries=5).groupBy("bucket").count().collect()
    assert len(buckets) > 1 and max(r["count"] for r in buckets) <= 5


def test_near_copies(spark, rows):
    sets = {}
    for doc_id, text, _ in rows:
        words = (text or "").lower().split() if (text or "").isascii() else (text or "").split()
        sets[doc_id] = {tuple(words[i : i + 4]) for i in range(max(len(words) - 3, 1))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                    group[a] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    found = near.group_near_copies(frame(spark, rows), Workspace(spark, "test"), length=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}


def test_passages(spark, rows):
    seen, expected = set(), {}
    for doc_id, text, _ in rows:
        words = (text or "").split()
        windows = [tuple(words[i : i + 13]) for i in range(len(words) - 12)]
        covered = {i + k for i, window in enumerate(windows) if window in seen for k in range(13)}
        seen.update(windows)
        expected[doc_id] = len(words), len(covered), " ".join(w for i, w in enumerate(words) if i not in covered)
    found = passages.remove_passages(frame(spark, rows).repartition(3)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == expected


def test_different_passages_around_one_run_stay(spark):
    # Made-up texts: they share an anchor, and their hashes agree in the low 32 bits only.
    same = "one two three four five six seven eight nine ten eleven twelve"
    docs = frame(spark, [(i, f"{same} {number}", None) for i, number in enumerate((137780, 157534))])
    assert [r.n_removed for r in passages.remove_passages(docs.coalesce(1)).collect()] == [0, 0]


def test_strings(spark, rows):
    seen, expected = set(), {}
    for doc_id, text, _ in rows:
        data, covered = (text or "").encode(), set()
        for i in range(len(data) - 99):
            if (string := data[i : i + 100]) in seen:
                covered.update(range(i, i + 100))
            seen.add(string)
        kept = bytes(b for i, b in enumerate(data) if i not in covered)
        expected[doc_id] = len(data), len(covered), sum(i - 1 not in covered for i in covered), hashlib.md5(kept).digest()
    found = strings.remove_strings(frame(spark, rows).repartition(3)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.md5(r.kept).digest()) for r in found} == expected


def test_different_strings_around_one_run_stay(spark):
    # Made-up texts: they share an anchor, and their fingerprints agree in the low 32 bits only.
    docs = frame(spark, [(i, f"kkhwykmtsexyciotswylwvdq{number:>76}", None) for i, number in enumerate((94815, 176420))])
    assert [r.n_removed for r in strings.remove_strings(docs.coalesce(1)).collect()] == [0, 0]


def test_empty_tables_and_rows_without_id(spark):
    nothing = frame(spark, [])
    unnamed = frame(spark, [(None, "a text " * 30, None), (None, None, None), (3, "a text " * 30, None)])
    for docs, size in ((nothing, 0), (unnamed, 3)):
        assert exact.mark_copies(docs, Workspace(spark, "test")).count() == size
        assert near.group_near_copies(docs, Workspace(spark, "test")).count() == size
        assert passages.remove_passages(docs).count() == size
        assert strings.remove_strings(docs).count() == size


def test_near_copies_decide_by_row(spark):
    """A text of its own stays although its doc_id repeats a copy's; long words that differ are told apart."""
    draw = random.Random(8)
    words = ["".join(draw.choices("abcde", k=6)) for _ in range(400)]
    base, own = " ".join(words[:100]), " ".join(words[100:200])
    long = "a" + "x" * 65_535 + "b"
    rows = [
        (1, base), (2, base + " end"), (2, own), (2, own), (3, None), (3, None), (None, base), (None, " ".join(words[200:300])),
        (4, long), (5, long[::-1]), (6, own + " one"), (6, own + " two"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near.group_near_copies(docs, Workspace(spark, "test")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [
        (0, 0, True), (0, 1, False), (1, 1, True), (2, 1, False), (2, 2, True), (2, 2, True), (3, 3, True), (3, 3, True),
        (4, 4, True), (5, 5, True), (6, 2, False), (6, 2, False),
    ]
    kept = [tuple(r) for r in near.drop_near_copies(docs, Workspace(spark, "test")).collect()]
    assert sorted(kept, key=str) == sorted([rows[i] for i in (0, 2, 3, 4, 5, 7, 8, 9)], key=str)


def test_near_copies_of_a_hidden_original(spark):
    """Many texts that each differ a little from one that is missing: every link is found, as by comparing all."""
    draw = random.Random(9)
    words = ["".join(draw.choices("abcdefgh", k=6)) for _ in range(2000)]
    base = words[:150]
    texts = []
    for _ in range(120):
        changed = list(base)
        for place in draw.sample(range(150), draw.randint(1, 9)):
            changed[place] = draw.choice(words)
        texts.append(changed)
    sets = [{tuple(text[i : i + 5]) for i in range(146)} for text in texts]
    group = list(range(120))
    for i in range(120):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    found = near.group_near_copies(docs, Workspace(spark, "test")).collect()
    assert len(set(group)) > 5
    assert [r.component_id for r in sorted(found)] == group


def test_strings_of_repeated_ids(spark):
    """Every row comes back, and of equal rows the first stays whole."""
    long, other = "made up text number one " * 8, "quite another text, also made up. " * 6
    rows = [(1, long), (1, long), (1, other), (2, other), (2, "short"), (None, long), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(((r.doc_id or 0, r.n_bytes, r.n_bytes - len(r.kept) == r.n_removed, len(r.kept) > 0) for r in strings.remove_strings(docs).collect()))
    assert [row[:2] for row in found] == sorted((i or 0, len(text or "")) for i, text in rows)
    assert all(row[2] for row in found)
    assert sum(row[3] for row in found) == 4
