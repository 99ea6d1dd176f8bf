"""Filters, mixing and tokens over small made-up texts."""

import os
import random

import tiktoken
import base64

import numpy as np
import pytest
from pyspark.sql import functions as F

from reckon.llm import bpe, language, mixing, quality, records, toxicity
from reckon.llm.pieces import PATTERN
from reckon.session import Workspace

DOCS = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts in two invented languages; every fourth has an invented insult."""
    draw = random.Random(2)
    sounds = {"aa": ["ba", "na", "ka", "la"], "oo": ["zor", "tov", "mog", "rik"]}
    rows = [(0, None, None, None), (1, "", "aa", ""), (2, "12 34 !?", "oo", "b")]
    for i in range(3, 240):
        lang = ("aa", "oo")[i % 2]
        words = ["".join(draw.choices(sounds[lang], k=3)) for _ in range(draw.randint(20, 90))]
        rows.append((i, " ".join(words + ["grumbelfink"] * (i % 4 == 0)), lang, "abc"[i % 3]))
    return spark.createDataFrame(rows, DOCS)


def test_languages_of_held_out_texts(docs):
    held = F.col("doc_id") % 4 == 2
    found = language.identify(docs, language.fit(docs, ~held)).where(held | (F.col("doc_id") < 3)).collect()
    assert all(0 <= r.score <= 1 for r in found)
    assert all(r.lang_pred == (r.lang if r.doc_id > 2 else "und") for r in found)


def test_no_labelled_language(docs):
    found = language.identify(docs, language.fit(docs, F.lit(False))).select("lang_pred").distinct().collect()
    assert [r.lang_pred for r in found] == ["und"]


def test_toxicity_of_held_out_texts(docs):
    labels = docs.select("doc_id", (F.col("doc_id").between(3, 300) & (F.col("doc_id") % 4 == 0)).cast("int").alias("toxic"))
    held = F.col("doc_id") % 5 == 0
    found = toxicity.score_texts(docs, toxicity.fit(docs, labels, ~held)).where(held & (F.col("doc_id") > 2)).collect()
    assert np.mean([r.predicted == (r.doc_id % 4 == 0) for r in found]) > 0.95
    one_label = toxicity.fit(docs, labels.where("toxic = 0"), F.lit(True))
    assert toxicity.score_texts(docs, one_label).agg(F.max("score")).first()[0] < 0.01


def test_toxicity_follows_the_odds_of_all_labels(spark):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.lit("the same made-up text").alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 10 == 0).cast("int").alias("toxic"))
    model = toxicity.fit(docs, labels, F.lit(True), per_label=20)
    assert 0.03 < model.score("the same made-up text") < 0.25


def test_quality_measurements(spark):
    text = "a b c d a b c\n##\na b c\na b c\n\n"
    rows = spark.createDataFrame([(1, text), (2, None), (3, "x " * 3000)], "doc_id long, text string")
    found = {r.doc_id: r for r in quality.ledger(rows).collect()}
    first = found[1]
    assert (first.n_words, first.word_chars, first.n_symbols, first.n_lines, first.n_dup_lines, first.n_repeat_words) == (14, 15, 2, 4, 1, 12)
    assert found[2].n_words == found[2].n_repeat_words == 0
    assert found[3].n_repeat_words == 3000
    effects = {r.rule: (r.failed, r.failed_alone) for r in quality.ablation(quality.ledger(rows), "v1").collect()}
    assert effects == {"too_few_words": (2, 1), "repeated_phrases": (2, 1)}


def test_long_text_without_repeats(spark):
    # Made-up words: the hashes of "a b 4476532" and "a b 22306731" agree in the low 46 bits only.
    words = [f"w{i}" for i in range(140_000)] + ["a", "b", "4476532", "between", "a", "b", "22306731"]
    rows = spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")
    assert quality.measure(rows).first().n_repeat_words == 0


def test_mix_meets_its_targets(spark, docs):
    mixed = mixing.mix(docs, Workspace(spark, "test"))
    rows = mixed.collect()
    assert len(rows) == docs.count() and all(r.taken <= 2 * r.size for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 60
    assert sorted(map(tuple, mixing.mix(docs.repartition(5), Workspace(spark, "test")).select("doc_id", "taken").collect())) == sorted(
        (r.doc_id, r.taken) for r in rows
    )
    repeated = mixing.repeat_by_mix(docs, Workspace(spark, "test"))
    assert repeated.columns == docs.columns and repeated.count() == sum(r.copies for r in rows)
    assert mixing.mix(docs.limit(0), Workspace(spark, "test")).count() == 0


def test_tokens_equal_the_library_and_decode(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(1)
    texts = [None, "", "a" * 9000, *("".join(draw.choices(" \n\t 　\x1c\x85abthe'sé½12!中😀", k=80)) for _ in range(200))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    vocabulary = bpe.read_vocabulary(path)
    for row in bpe.decode(bpe.encode(rows, vocabulary), vocabulary).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_record_files_give_back_what_was_written(spark, docs):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    index = records.write_records(docs.repartition(4), Workspace(spark, "test"), definition, end_id=2)
    found = {r.doc_id: r for r in records.read_records(index.orderBy(F.rand(1))).collect()}
    library, start = Tokenizer.from_str(definition), 0
    for doc_id, text in sorted((r.doc_id, r.text) for r in docs.collect()):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert (found[doc_id].start, np.frombuffer(found[doc_id].ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    with pytest.raises(ValueError):
        records.unframed(records.framed(b"made-up data")[:-1] + b"x")
