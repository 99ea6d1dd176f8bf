"""Drawing the documents that are most like a target collection.

Every word n-gram belongs to one of a fixed number of buckets.  The share of
each bucket among the target texts and among all documents gives its gain, a
log ratio, and a document weighs the sum of its n-grams' gains.  Adding noise
with a Gumbel distribution and taking the highest scores draws documents
without replacement in proportion to their importance.

Both passes intern the n-grams of a batch in a table, so that each distinct
one is assigned its bucket once.  Only the bucket counts, whose number is a
parameter, reach the driver.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reckon.llm.interning import intern, ngrams, words
from reckon.llm.ranking import ranked
from reckon.llm.texts import whole_text
from reckon.session import Workspace

BUCKETS = 10_000
#: Gains and noise are whole thousandths, so that sums do not depend on their order.
UNIT = 1000
SEED = 2024


def _tables(texts: pa.Array, longest: int, buckets: int):
    """For each block of n-grams: the row and slot of every one, and the bucket and count of every slot."""
    found = words(texts)
    for rows, starts, ends in ngrams(found, longest):
        slots, owners = intern(found.text, starts, ends)
        bucket = np.zeros(len(owners), np.int64)
        used = np.flatnonzero(owners >= 0)
        text, first = found.text.data, owners[used]
        bucket[used] = [zlib.crc32(text[a:b]) % buckets for a, b in zip(starts[first].tolist(), ends[first].tolist())]
        yield rows, slots, bucket, np.bincount(slots, minlength=len(owners))


def bucket_counts(docs: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many n-grams of the texts of ``docs`` fall into each bucket."""

    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, bucket, counts in _tables(batch["text"], longest, buckets):
                np.add.at(total, bucket, counts)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counted = docs.select(whole_text().alias("text")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    for row in counted.collect():
        total[row["bucket"]] = row["n"]
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's share in the target to its share in the corpus, in whole thousandths.

    Every bucket counts one n-gram more than it has, so that empty ones have a share.
    """
    all_s, all_t = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array(
        [math.floor(UNIT * math.log((t + 1.0) * all_s / ((s + 1.0) * all_t))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64
    )


def weigh(docs: DataFrame, gain: np.ndarray, longest: int = 1) -> DataFrame:
    """``docs`` with n_words, n_features (n-grams) and weight (the sum of their gains)."""
    shared = docs.sparkSession.sparkContext.broadcast(gain)

    @F.arrow_udf("n_words long, n_features long, weight long")
    def weighed(texts: pa.Array) -> pa.Array:
        gain = shared.value
        n_words = np.diff(words(texts).bounds)
        n_features, weight = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        for rows, slots, bucket, _ in _tables(texts, longest, len(gain)):
            np.add.at(weight, rows, gain[bucket][slots])
            n_features += np.bincount(rows, minlength=len(texts))
        return pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in (n_words, n_features, weight)], ["n_words", "n_features", "weight"])

    new = ("n_words", "n_features", "weight")
    return docs.drop(*new).withColumn("_weighed", weighed(whole_text())).select("*", "_weighed.*").drop("_weighed")


def noise(key: Column, seed: int = SEED) -> Column:
    """Reproducible Gumbel noise for a row's key, in whole thousandths."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("long") + 0.5) / 4294967296
    return F.floor(-UNIT * F.log(-F.log(uniform))).cast("long")


def resample(
    docs: DataFrame,
    target: DataFrame,
    work: Workspace,
    percent: int = 10,
    least_words: int = 20,
    longest: int = 1,
    buckets: int = BUCKETS,
    seed: int = SEED,
) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score, rank) for every row of ``docs`` (doc_id, text).

    Of the documents with at least ``least_words`` words, ``percent`` hundredths
    are drawn: those with the highest scores, of equal scores the smaller
    doc_id first.  ``rank`` counts them from 1 and is null for the others.
    ``target`` needs a column ``text``.  Null and empty texts have no n-grams
    and weigh nothing.  Rows without doc_id have no noise, so no score, and are
    not drawn, though their words count.  Rows that repeat an id have the same
    noise and are drawn one by one.
    """
    gain = gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    weighed = weigh(docs.select("doc_id", "text"), gain, longest).drop("text")
    # Written before it is sorted: finding the ranges for sorting would weigh every text once more.
    scored = work.write(weighed.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)), "scored")
    eligible = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    found = ranked(
        scored.withColumn("eligible", eligible), work, F.desc("eligible"), F.desc("score"), F.asc("doc_id")
    )
    drawn = found.agg(F.count_if("eligible")).first()[0] * percent // 100
    return found.select(
        "doc_id", "n_words", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank")
    )
