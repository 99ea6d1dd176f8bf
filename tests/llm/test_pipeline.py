"""The corpus pipeline over small made-up documents: what each stage keeps, and that tokens decode to the texts."""

import os
import random

import pytest

import corpus_pipeline
from reckon.llm import bpe
from reckon.session import Workspace

PROSE = {
    "en": "the of and to in that was with for his they had from this which were there their what people would time".split(),
    "de": "der die und das nicht mit sich auf für eine werden auch dem aus nach wird bei einer über haben zwischen".split(),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents: two languages, copies, near copies, numbers only, an empty text and a null."""
    draw = random.Random(6)
    texts = [(lang, " ".join(draw.choices(PROSE[lang], k=80))) for lang in ("en", "de") for _ in range(40)]
    copy, near = texts[0], ("en", texts[1][1] + " people")
    rows = [(i, text, lang, "web" if i % 3 else None, "clash") for i, (lang, text) in enumerate([*texts, copy, near, ("en", "12 34"), ("en", ""), ("de", None)])]
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, bands string").write.parquet(f"{path}/documents.parquet")
    return path


def test_stages(spark, folder):
    work, docs = Workspace(spark, "test_pipeline"), spark.read.parquet(f"{folder}/documents.parquet")
    columns, ids = docs.columns, []
    for place, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        docs = work.write(stage(spark, docs, folder), f"stage_{place}")
        assert docs.columns == columns
        ids.append(sorted(r.doc_id for r in docs.select("doc_id").collect()))
    known, distinct, unlike, mixed = ids
    assert set(range(82)) <= set(known) and not {82, 83, 84} & set(known)
    assert distinct == [i for i in known if i != 80]
    assert unlike == [i for i in distinct if i != 81]
    assert set(mixed) <= set(unlike)


def test_tokens_of_the_whole_run(spark, folder):
    vocabulary = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    tokens = corpus_pipeline.run(spark, folder)
    rows = bpe.decode(tokens, vocabulary).collect()
    assert rows and all(bytes(r.decoded).decode() == texts[r.doc_id] and 4 * r.n_tokens == len(r.ids) for r in rows)
