"""Exact deduplication through an extendible-hash index on shared files.

Every distinct text has one entry in the index, addressed by a 64-bit hash.
The index starts as one bucket; while a bucket holds more entries than it may,
the directory doubles and the bucket splits on the next bit of the hash.  Texts
are settled in their buckets, and documents look themselves up there.  The
directory has at most ``2 ** MAX_DEPTH`` slots at any input size, so it can be
broadcast.  Tasks own ranges of buckets and write them in order.

Texts that share a hash are chained: they are told apart by comparing their
bytes (the text itself is part of the grouping key), so a hash collision never
merges two texts.  Copies are combined before the shuffle, which keeps a text
that fills a third of the corpus from landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reckon.llm.texts import one_spaced, whole_text
from reckon.session import Workspace

MAX_DEPTH = 16


def _slot(key: Column, depth: int = MAX_DEPTH) -> Column:
    return F.shiftrightunsigned(key, 64 - depth)


def split_directory(entries: DataFrame, bucket_entries: int) -> DataFrame:
    """Directory of (slot, bucket, depth) for index entries with a column ``key``.

    A slot belongs to the shallowest bucket of at most ``bucket_entries``
    entries that covers it, which is where repeated splitting ends.  Buckets
    of the greatest depth may be larger.
    """
    slots = entries.groupBy(_slot(F.col("key")).alias("slot")).agg(F.count(F.lit(1)).alias("n"))
    covers = slots.select(
        "slot", "n", F.explode(F.sequence(F.lit(0), F.lit(MAX_DEPTH))).alias("depth")
    ).withColumn("prefix", F.expr(f"shiftrightunsigned(slot, {MAX_DEPTH} - depth)"))
    fitting = (
        covers.groupBy("depth", "prefix")
        .agg(F.sum("n").alias("entries"))
        .filter((F.col("entries") <= bucket_entries) | (F.col("depth") == MAX_DEPTH))
    )
    return (
        covers.join(fitting, ["depth", "prefix"])
        .groupBy("slot")
        .agg(F.min("depth").alias("depth"))
        .select("slot", F.expr(f"shiftleft(shiftrightunsigned(slot, {MAX_DEPTH} - depth), {MAX_DEPTH} - depth)").alias("bucket"), "depth")
    )


def _addressed(docs: DataFrame, key_bits: int = 64) -> DataFrame:
    """``docs`` with ``same_text``, the text that copies share, and ``key``, its address in the index."""
    return docs.withColumn("same_text", one_spaced(whole_text())).withColumn(
        "key", F.shiftleft(F.xxhash64("same_text"), 64 - key_bits)
    )


def _in_buckets(rows: DataFrame, directory: DataFrame) -> DataFrame:
    """``rows`` with the bucket that the directory gives for their ``key``."""
    slots = directory.select(F.col("slot").alias("_slot"), "bucket")
    return rows.join(F.broadcast(slots), _slot(F.col("key")) == F.col("_slot")).drop("_slot")


def build_index(docs: DataFrame, work: Workspace, bucket_entries: int = 100_000, key_bits: int = 64) -> DataFrame:
    """Write the index of the distinct texts of ``docs`` (doc_id, text) and return it.

    The directory, table ``directory`` of ``work``, is split by the addresses
    in use; then texts are settled in the buckets it assigns.  Columns of the index: bucket, key, text_sha256,
    keep_id (the smallest doc_id with the text), group_size.  ``key_bits``
    below 64 weakens the hash, so that tests can see chains.
    """
    texts = _addressed(docs.select("doc_id", "text"), key_bits).drop("text")
    directory = work.write(split_directory(texts.select("key").distinct(), bucket_entries), "directory")
    chains = (
        _in_buckets(texts, directory)
        .groupBy("bucket", "key", "same_text")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("bucket", "key", F.sha2("same_text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    settled = work.write(chains, "chains")
    return work.write(settled.repartitionByRange("bucket", "key").sortWithinPartitions("bucket", "key"), "index")


def mark_copies(docs: DataFrame, work: Workspace, bucket_entries: int = 100_000) -> DataFrame:
    """``docs`` with text_sha256, keep_id, group_size and kept for every row.

    Texts are equal when they are identical after every run of white space is
    replaced by one space.  The row with the smallest doc_id of equal texts is
    kept.  A null text counts as empty, and empty texts are copies of each
    other.  A row without doc_id gives way to any row with one; if no equal
    text has an id, none can be named and all are kept.  Rows that repeat both
    id and text are the same document and share its verdict.  Columns of
    ``docs`` named like a result column are replaced by it.
    """
    index = build_index(docs, work, bucket_entries)
    directory = work.spark.read.parquet(work.path("directory"))
    place = F.struct("bucket", "key", "text_sha256")
    entries = index.select(place.alias("_place"), "text_sha256", "keep_id", "group_size")
    named = docs.drop(*entries.columns, "kept")
    rows = _in_buckets(_addressed(named.select(F.struct("*").alias("row"), "text")), directory)
    placed = rows.withColumn("text_sha256", F.sha2("same_text", 256)).select("row", place.alias("_place"))
    found = placed.join(entries, "_place", "left").select("row.*", "text_sha256", "keep_id", "group_size")
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def drop_copies(docs: DataFrame, work: Workspace) -> DataFrame:
    """The rows of ``docs`` that ``mark_copies`` keeps, with all the columns they came with."""
    whole = docs.select("doc_id", "text", F.struct("*").alias("row"))
    return mark_copies(whole, work).filter("kept").select("row.*")
