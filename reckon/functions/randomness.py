"""Reproducible randomness and exact distributed ranking.

A random choice for a row is a keyed hash of (seed, purpose tag, row key), so
it does not depend on partitioning, task order or retries.  When rows can
repeat exactly, :func:`number_copies` adds an occurrence number so that every
row has a distinct key.

:func:`hash_rank` gives every row its exact position in a random order
(0..N-1) without moving all rows into one partition: rows are bucketed on
the top bits of their hash, the small table of bucket sizes is prefix-summed,
and rows are numbered within their bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COPY_COLUMN = "_copy"

#: Rows per generated chunk when copies of one row are re-expanded.
COPY_CHUNK = 4096


def row_hash(seed: int, tag: str, key_cols: Sequence[str | Column]) -> Column:
    """64-bit hash of (seed, tag, key columns); NULL parts are marked explicitly."""
    parts = []
    for c in key_cols:
        col = F.col(c) if isinstance(c, str) else c
        parts += [col.isNull(), col]
    return F.xxhash64(F.lit(int(seed)), F.lit(tag), *parts)


def uniform_int(seed: int, tag: str, key_cols, low: int, high: int) -> Column:
    """A reproducible integer drawn uniformly from ``[low, high]``."""
    return F.lit(low).cast("long") + F.pmod(row_hash(seed, tag, key_cols), F.lit(high - low + 1).cast("long"))


def number_copies(df: DataFrame, cols: Sequence[str] | None = None, chunk: int = COPY_CHUNK) -> DataFrame:
    """Add ``_copy`` = 0..c-1 over the c exact copies of each distinct row.

    Copies are counted with a partially aggregated ``groupBy`` (a hot row is
    combined map-side), and re-expanded in chunks of ``chunk`` rows spread by
    hash, so a row repeated a billion times is not rebuilt by a single task.
    """
    cols = list(cols or df.columns)
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    chunks = counted.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_n") - 1) / chunk))))
    spread = chunks.repartition(*[F.col(c) for c in cols], F.col("_chunk"))
    first = F.col("_chunk") * F.lit(chunk)
    last = F.least(F.col("_n"), first + F.lit(chunk)) - F.lit(1)
    return spread.select(*cols, F.explode(F.sequence(first, last)).alias(COPY_COLUMN))


def hash_rank(df: DataFrame, order_hash: Column, key_cols: Sequence[str], name: str = "position", bits: int = 16) -> DataFrame:
    """Add ``name`` = exact 0-based rank of each row by (hash, key columns).

    The key columns must identify rows uniquely (see :func:`number_copies`).
    Only the table of bucket sizes (at most ``2**bits`` rows, a fixed bound) is
    broadcast; the numbering itself runs per bucket.
    """
    h = "_rank_hash"
    b = "_rank_bucket"
    with_hash = df.withColumn(h, order_hash).withColumn(b, F.shiftrightunsigned(F.col(h), 64 - bits))
    sizes = with_hash.groupBy(b).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(b, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(b).orderBy(F.col(h), *[F.col(c).asc_nulls_first() for c in key_cols])
    ranked = with_hash.join(F.broadcast(offsets), b).withColumn(
        name, F.col("_offset") + F.row_number().over(within) - F.lit(1)
    )
    return ranked.drop(h, b, "_offset")


def hash_pick(df: DataFrame, order_hash: Column, key_cols: Sequence[str], k: int, name: str = "picked", bits: int = 16) -> DataFrame:
    """Add boolean ``name``: true for exactly the ``k`` rows ranked lowest by (hash, key columns).

    Same selection as ``hash_rank(...) < k`` but without numbering every row:
    buckets wholly below the k-th row are picked outright, buckets wholly above
    are not, and only the single bucket holding the k-th row is numbered.
    """
    h = "_pick_hash"
    b = "_pick_bucket"
    with_hash = df.withColumn(h, order_hash).withColumn(b, F.shiftrightunsigned(F.col(h), 64 - bits))
    sizes = with_hash.groupBy(b).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(b, "_size", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    tagged = with_hash.join(F.broadcast(offsets), b)
    inside = F.col("_offset") + F.col("_size") <= F.lit(k)
    outside = F.col("_offset") >= F.lit(k)
    settled = tagged.where(inside | outside).withColumn(name, inside)
    within = Window.partitionBy(b).orderBy(F.col(h), *[F.col(c).asc_nulls_first() for c in key_cols])
    crossing = (
        tagged.where(~(inside | outside))
        .withColumn(name, F.col("_offset") + F.row_number().over(within) - F.lit(1) < F.lit(k))
    )
    return settled.unionByName(crossing).drop(h, b, "_size", "_offset")
