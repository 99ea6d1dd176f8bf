"""Near-duplicate detection with min-max hashing.

A document is the set of its word shingles.  Each permutation, here a
multiplication of the shingle hashes, gives two signature values, the smallest
and the largest, for one evaluation.  Bands of signature values put similar
documents into common buckets: two documents at the similarity threshold of
0.8 miss each other in all 32 bands three times in a million.  Every link is
confirmed on the full sets.

Documents with equal sets form a class, which goes on as one.  Classes are
numbered in the order of their smallest doc_id.  Within a bucket, they are first
compared with the first one.  Then only pairs that this has not already
connected are left.  Most of those differ too much, which a bitmap of each set
shows: every bit in which two bitmaps differ stands for a shingle that only one
of them has.  So the join of a bucket yields only pairs that may be similar.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reckon.llm.components import connected
from reckon.llm.ranking import ranked
from reckon.llm.texts import whole_text
from reckon.llm.words import scrambled, window_hashes, word_hashes
from reckon.session import Workspace

BANDS = 32
ROWS = 5
PERMUTATIONS = BANDS * ROWS // 2
#: Bits of a set's bitmap, a multiple of 64.
BITS = 1024
_FACTORS = np.random.default_rng(3).integers(0, 2**63, (PERMUTATIONS, 1), np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str, length: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``length`` words, A-Z lower-cased.

    A text with fewer words has one shingle, the whole sequence; one without words has none.
    """
    words = word_hashes(text.encode("utf-8", "surrogatepass").lower())
    return np.unique(window_hashes(words, max(1, min(length, len(words)))))


def band_keys(items: np.ndarray) -> np.ndarray:
    """The bucket of a shingle set in each band."""
    low = np.full(PERMUTATIONS, 2**64 - 1, np.uint64)
    high = np.zeros(PERMUTATIONS, np.uint64)
    for start in range(0, len(items), 1024):
        permuted = items[start : start + 1024] * _FACTORS
        low = np.minimum(low, permuted.min(axis=1))
        high = np.maximum(high, permuted.max(axis=1))
    keys = np.arange(BANDS, dtype=np.uint64)
    for values in np.concatenate([low, high]).reshape(BANDS, ROWS).T:
        keys = scrambled(keys + values)
    return keys.view(np.int64)


def bitmap(items: np.ndarray) -> np.ndarray:
    """A set's bitmap as 64-bit integers: a bit is set if a shingle falls on it."""
    bits = np.zeros(BITS, bool)
    bits[(items >> np.uint64(32)) % np.uint64(BITS)] = True
    return np.packbits(bits).view(np.int64)


def _text_key():
    """Tells texts of one doc_id apart."""
    return F.xxhash64(whole_text())


def signatures(docs: DataFrame, length: int) -> DataFrame:
    """(doc_id, text_key, n_shingles, set_key, bands, bitmap); the last three are null for documents without words."""

    def sign(batches):
        for batch in batches:
            rows = []
            for text in batch["text"]:
                items = shingles(text, length)
                if len(items):
                    digest = hashlib.blake2b(items.tobytes(), digest_size=16).digest()
                    rows.append((len(items), digest, band_keys(items), bitmap(items)))
                else:
                    rows.append((0, None, None, None))
            signed = pd.DataFrame(rows, columns=["n_shingles", "set_key", "bands", "bitmap"])
            signed.insert(0, "doc_id", batch["doc_id"])
            signed.insert(1, "text_key", batch["text_key"])
            yield signed

    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _text_key().alias("text_key"), whole_text().alias("text"))
    return columns.mapInPandas(
        sign, "doc_id long, text_key long, n_shingles long, set_key binary, bands array<long>, bitmap array<long>"
    )


def confirm(pairs: DataFrame, texts: DataFrame, length: int, percent: int) -> DataFrame:
    """The (node, root) pairs whose full shingle sets are similar enough."""

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        read = lru_cache(256)(lambda text: shingles(text, length))
        verdicts = []
        for one, other in zip(left, right):
            a, b = read(one), read(other)
            shared = len(np.intersect1d(a, b, assume_unique=True))
            verdicts.append(100 * shared >= percent * (len(a) + len(b) - shared))
        return pd.Series(verdicts, dtype=bool)

    one = texts.select("node", F.col("text").alias("left"))
    other = texts.select(F.col("node").alias("root"), F.col("text").alias("right"))
    return pairs.join(one, "node").join(other, "root").filter(similar("left", "right")).select("node", "root")


def _classes(signed: DataFrame, work: Workspace) -> DataFrame:
    """Every distinct set once, with the smallest doc_id that has it, numbered in ``node`` in the order of those."""
    named_first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    sets = signed.filter("set_key is not null").groupBy("set_key").agg(
        F.min(named_first).alias("first"), *[F.any_value(column).alias(column) for column in ("n_shingles", "bands", "bitmap")]
    )
    sets = sets.select("set_key", "first.*", "n_shingles", "bands", "bitmap")
    return ranked(sets, work, F.col("unnamed"), F.col("doc_id"), F.col("set_key")).withColumnRenamed("place", "node")


def _judged(docs: DataFrame, work: Workspace, length: int, percent: int) -> DataFrame:
    """(doc_id, text_key, n_shingles, component_id, kept) for every row."""
    signed = work.write(signatures(docs, length), "signatures")
    classes = _classes(signed, work)
    buckets = classes.select("node", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("node").alias("root"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    members = work.write(buckets.join(shared.drop("n"), "bucket"), "members")

    candidates = classes.join(members.select("node").distinct(), "node", "left_semi")
    candidates = candidates.select("node", F.col("doc_id").alias("of"), F.col("text_key").alias("of_text"))
    whole = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _text_key().alias("text_key"), whole_text().alias("text"))
    same_row = (F.col("text_key") == F.col("of_text")) & F.col("doc_id").eqNullSafe(F.col("of"))
    texts = work.write(whole.join(candidates, same_row).select("node", "text").dropDuplicates(["node"]), "candidate_texts")
    compared = work.write(members.filter("node != root").select("node", "root").distinct(), "compared")
    groups = connected(work.write(confirm(compared, texts, length, percent), "links"), work, "groups")

    missed = _unconnected_pairs(members.select("bucket", "node"), groups, classes, percent).join(compared, ["node", "root"], "left_anti")
    more = work.write(confirm(missed, texts, length, percent), "more_links")
    if not more.isEmpty():
        groups = connected(groups.union(more), work, "joined")

    roots = classes.select(F.col("node").alias("root"), F.col("doc_id").alias("root_id"))
    placed = classes.select("set_key", "node", F.col("doc_id").alias("first_id")).join(groups, "node", "left")
    placed = placed.withColumn("is_root", F.col("root").isNull()).join(roots, "root", "left")
    placed = placed.select("set_key", "first_id", "is_root", F.when(F.col("is_root"), F.col("first_id")).otherwise(F.col("root_id")).alias("leads_to"))
    alone = F.col("set_key").isNull()
    return (
        signed.select("doc_id", "text_key", "n_shingles", "set_key")
        .join(placed, "set_key", "left")
        .select(
            "doc_id",
            "text_key",
            "n_shingles",
            F.when(alone, F.col("doc_id")).otherwise(F.col("leads_to")).alias("component_id"),
            (alone | (F.col("is_root") & F.col("doc_id").eqNullSafe(F.col("first_id")))).alias("kept"),
        )
    )


def group_near_copies(docs: DataFrame, work: Workspace, length: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    Documents are linked when their shingle sets have a similarity of at least
    ``percent`` hundredths.  component_id is the smallest doc_id that links
    lead to, and that document is kept.  Null and empty texts have no shingle
    and stand alone.  Rows are judged by their own texts: of different texts
    with one doc_id, each has its group, and one at most of a group is kept.
    Rows that repeat both id and shingles share their verdict.  Rows without doc_id
    come after all others, so they are kept only if no row of their group has an id.
    """
    return _judged(docs, work, length, percent).drop("text_key")


def _unconnected_pairs(members: DataFrame, groups: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """(node, root) pairs that share a bucket but no group yet and may be similar enough.

    One side of every pair lies outside the bucket's largest group, so the
    members of that group are never paired with each other.  Sets of a and b
    shingles whose bitmaps differ in d bits have at most (a + b - d) / 2 in common.
    """
    placed = members.join(groups, "node", "left").select("bucket", "node", F.coalesce("root", "node").alias("of"))
    sizes = placed.groupBy("bucket", "of").agg(F.count(F.lit(1)).alias("n"))
    mixed = (
        sizes.groupBy("bucket")
        .agg(F.max(F.struct("n", "of")).alias("largest"), F.count(F.lit(1)).alias("groups"))
        .filter("groups > 1")
        .select("bucket", F.col("largest.of").alias("main"))
    )
    open_members = placed.join(mixed, "bucket").join(classes.select("node", "n_shingles", "bitmap"), "node")
    outside = open_members.filter("of != main").select(
        "bucket", F.col("node").alias("other"), F.col("of").alias("other_of"), F.col("n_shingles").alias("other_n"), F.col("bitmap").alias("other_bitmap")
    )
    both = F.col("n_shingles") + F.col("other_n")
    differ = sum(F.bit_count(F.get("bitmap", F.lit(k)).bitwiseXOR(F.get("other_bitmap", F.lit(k)))) for k in range(BITS // 64))
    pairs = open_members.withColumnRenamed("bucket", "in").join(
        outside, (F.col("in") == F.col("bucket")) & (F.col("of") != F.col("other_of")) & (100 * (both - differ) >= percent * (both + differ))
    )
    return pairs.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("root")).distinct()


def drop_near_copies(docs: DataFrame, work: Workspace, length: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that ``group_near_copies`` keeps, with the columns they came with."""
    dropped = _judged(docs, work, length, percent).filter("not kept").select(F.col("doc_id").alias("copy"), "text_key")
    whole = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), _text_key().alias("key"))
    same_row = (F.col("key") == F.col("text_key")) & F.col("doc_id").eqNullSafe(F.col("copy"))
    return whole.join(dropped, same_row, "left_anti").select("row.*")
