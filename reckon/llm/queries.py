"""The text operators over a folder of tables, one function for each query."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.llm import bpe, exact, importance, language, licenses, mixing, near, passages, quality, records, strings, toxicity
from reckon.session import Workspace


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Equal texts: the row that stays, the size of its group and the text's digest, for every document."""
    docs = documents(spark, folder).select("doc_id", "text")
    marked = exact.mark_copies(docs, Workspace(spark, "exact_copies"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failure bits and the current policy's verdict for every document."""
    entries = quality.ledger(documents(spark, folder))
    base = quality.policy_mask(quality.BASE_RULES)
    return quality.apply_policy(entries, "v2").selectExpr(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        f"failed_bits & {base} != 0 as base_failed", "kept", "failed_bits",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of sources at set weights takes."""
    mixed = mixing.mix(documents(spark, folder), Workspace(spark, "source_mix"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies")


def _remainder(parts: int):
    return F.crc32(F.col("doc_id").cast("string")) % parts


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = documents(spark, folder)
    held_out = _remainder(4) == 2
    model = language.fit(docs, ~held_out)
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, learned from four fifths of the labelled ones."""
    docs = documents(spark, folder)
    held_out = _remainder(5) == 0
    model = toxicity.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"), ~held_out)
    scored = toxicity.score_texts(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies over shingles of four words: the group and verdict of every document."""
    return near.group_near_copies(documents(spark, folder), Workspace(spark, "near_copies"), length=4)


def byte_pairs(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token ids of every document and what they decode to, as digests.

    ``tokenizers`` is the folder of the vocabulary files; by default the one
    that TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    vocabulary = bpe.read_vocabulary(path)
    encoded = bpe.encode(documents(spark, folder).select("doc_id", "text"), vocabulary).drop("text")
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_files(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write the token ids of every document to record files and report what the files hold.

    ``tokenizers`` is the folder of the vocabulary files; by default the one
    that TOKENIZER_DIR names.
    """
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    index = records.write_records(documents(spark, folder), Workspace(spark, "token_files"), definition, end_id=2)
    return records.read_records(index).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat an earlier document, and a digest of the rest."""
    cut = passages.remove_passages(documents(spark, folder))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of every document lie in strings that occur earlier, and a digest of the rest."""
    cut = strings.remove_strings(documents(spark, folder))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def target_draw(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the longer documents, drawn for their likeness to the benchmark texts, with every document's score."""
    target = spark.read.parquet(f"{folder}/benchmark.parquet")
    scored = importance.resample(documents(spark, folder), target, Workspace(spark, "target_draw"))
    return scored.select("doc_id", "n_features", "weight", "score", "rank")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    found = licenses.scan_licenses(documents(spark, folder).select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
