"""From raw documents to token ids: the stages of preparing a training corpus.

Each stage takes the session, the documents its predecessor kept and the table
folder, and returns documents with the columns they came with; the last one
returns token ids.  ``run`` writes what a stage returns to the shared folder
and reads it again for the next, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.llm import bpe, exact, language, mixing, near
from reckon.session import Workspace

LANGUAGES = ("de", "en", "es", "fr")
LEAST_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text is surely enough in one of the wanted languages."""
    model = language.fit(docs, F.lit(True))
    whole = docs.select("text", F.struct("*").alias("row"))
    found = language.identify(whole, model)
    return found.filter(F.col("lang_pred").isin(*LANGUAGES) & (F.col("score") >= LEAST_SCORE)).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return exact.drop_copies(docs, Workspace(spark, "corpus_exact"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return near.drop_near_copies(docs, Workspace(spark, "corpus_near"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources uses them."""
    return mixing.repeat_by_mix(docs, Workspace(spark, "corpus_mix"))


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, source, n_tokens and ids (little-endian unsigned 32-bit integers) of every document."""
    vocabulary = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = bpe.encode(docs.select("doc_id", "source", "text"), vocabulary)
    return encoded.select("doc_id", "source", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of a folder."""
    work = Workspace(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for place, (_, stage) in enumerate(STAGES):
        docs = work.write(stage(spark, docs, folder), f"stage_{place}")
    return docs
