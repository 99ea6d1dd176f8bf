"""Fault injection: derive a ledger with known faults from a purchase table.

A reconciliation can then be scored against known truth at any scale.  Each
random choice is a keyed hash of (seed, purpose, row key), so the same input
and seed give the same ledger at any partitioning.  Exact counts (for
example exactly ``floor(n / 20)`` reversals) come from the exact distributed
rank of :func:`reckon.functions.randomness.hash_rank`, never from sampling.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.functions.numeric import ratio
from reckon.functions.randomness import COPY_COLUMN, hash_pick, hash_rank, number_copies, row_hash, uniform_int
from reckon.functions.timeparse import add_seconds
from reckon.session import checkpointed

#: Defaults of the ledger derivation: share of untracked orders in the final
#: ledger, share of reversed matched orders, and the random seed.
SUPPRESS_RATE = 0.15
REVERSE_RATE = 0.05
SEED = 42

#: Cent bounds of the prices of untracked orders.
UNTRACKED_PRICE_CENTS = (1_500, 25_000)

LEDGER_COLUMNS = ("order_id", "total_price", "financial_status", "created_at_utc", "has_ga4_match")

#: Column of a derived ledger that identifies each row, when requested.
ROW_KEY = "_row_key"


def _cents_to_money(cents):
    return (cents.cast("decimal(20,0)") / F.lit(100)).cast("decimal(18,2)")


def keyed(df: DataFrame, key_cols: Sequence[str] | None = None, materialize: bool = False) -> tuple[DataFrame, list[str]]:
    """``df`` and a row key: the given unique key columns, or all columns plus a copy number.

    With ``materialize`` the numbered rows are checkpointed to the shared
    checkpoint folder, so later steps read them instead of recounting copies.
    """
    if key_cols:
        return df, list(key_cols)
    numbered = number_copies(df)
    if materialize:
        numbered = checkpointed(numbered, "numbered_rows")
    return numbered, list(df.columns) + [COPY_COLUMN]


def impute_revenue(df: DataFrame, key: Sequence[str], seed: int = SEED, revenue: str = "ga4_revenue",
                   low: float = 25, high: float = 250) -> DataFrame:
    """``total_price``: revenue rounded to cents when above 0, else a uniform 2-decimal
    amount in [``low``, ``high``] (default [25.00, 250.00]).  Revenue that no price can hold counts as missing."""
    r = F.col(revenue)
    drawn = _cents_to_money(uniform_int(seed, "price", key, int(round(low * 100)), int(round(high * 100))))
    kept = F.round(r.cast("double"), 2).try_cast("decimal(18,2)")
    return df.withColumn("total_price", F.when(r > 0, F.coalesce(kept, drawn)).otherwise(drawn))


def jitter_timestamps(df: DataFrame, key: Sequence[str], column: str = "event_timestamp_utc", bound: int = 300, seed: int = SEED, name: str = "created_at_utc") -> DataFrame:
    """``name`` = ``column`` plus 0..``bound``-1 whole seconds; NULL stays NULL."""
    delay = uniform_int(seed, "delay", key, 0, bound - 1)
    return df.withColumn(name, add_seconds(column, delay))


def inject_reversals(df: DataFrame, key: Sequence[str], rate: float = REVERSE_RATE, seed: int = SEED, n: int | None = None) -> DataFrame:
    """``financial_status``: exactly ``floor(n × rate)`` rows ``voided`` or ``refunded``
    (equal chance), chosen without replacement; the rest ``paid``."""
    if n is None:
        n = df.count()
    k = int(Fraction(str(rate)) * n)  # floor for non-negative values
    picked = hash_pick(df, row_hash(seed, "pick", key), key, k, name="_pick")
    kind = F.when(F.pmod(row_hash(seed, "kind", key), F.lit(2)) == 0, "voided").otherwise("refunded")
    status = F.when(F.col("_pick"), kind).otherwise(F.lit("paid"))
    return picked.withColumn("financial_status", status).drop("_pick")


def _matched(df: DataFrame, key: Sequence[str], n: int, rate: float, seed: int, revenue_col: str, time_col: str) -> DataFrame:
    df = impute_revenue(df, key, seed, revenue_col)
    df = inject_reversals(df, key, rate, seed, n=n)
    return jitter_timestamps(df, key, time_col, seed=seed)


def _as_orders(df: DataFrame, id_col: str, keep=()) -> DataFrame:
    return df.select(
        F.col(id_col).alias("order_id"),
        "total_price",
        "financial_status",
        "created_at_utc",
        F.lit(True).alias("has_ga4_match"),
        *keep,
    )


def derive_matched_orders(
    purchases: DataFrame,
    key_cols: Sequence[str] | None = None,
    rate: float = REVERSE_RATE,
    seed: int = SEED,
    id_col: str = "transaction_id",
    revenue_col: str = "ga4_revenue",
    time_col: str = "event_timestamp_utc",
) -> DataFrame:
    """One matched order per purchase row: imputed price, injected reversal, jittered time."""
    df, key = keyed(purchases, key_cols, materialize=not key_cols)
    n = df.count()
    return _as_orders(_matched(df, key, n, rate, seed, revenue_col, time_col), id_col)


def untracked_count(m: int, rate: float = SUPPRESS_RATE) -> int:
    """``floor(m × rate / (1 − rate))`` in exact arithmetic (m = 904 gives 159)."""
    r = Fraction(str(rate))
    return int(m * r / (1 - r))


def _ghosts(spark: SparkSession, k: int, t: int, seed: int) -> DataFrame:
    key = ["_i"]
    return spark.range(k).select(
        F.col("id").alias("_i"),
        F.format_string("GHOST_%04d", F.col("id")).alias("order_id"),
        _cents_to_money(uniform_int(seed, "ghost_price", key, *UNTRACKED_PRICE_CENTS)).alias("total_price"),
        F.lit("paid").alias("financial_status"),
        (uniform_int(seed, "ghost_pick", key, 0, t - 1) if t > 0 else F.lit(None).cast("long")).alias("_pick"),
        uniform_int(seed, "ghost_delay", key, 0, 3599).alias("_delay"),
        F.lit(False).alias("has_ga4_match"),
    )


def _untracked(spark: SparkSession, times: DataFrame, key: Sequence[str], k: int, t: int, seed: int) -> DataFrame:
    """``k`` untracked orders; ``times`` holds the non-NULL matched times with a unique row key."""
    ghosts = _ghosts(spark, k, t, seed)
    ranked = hash_rank(times, row_hash(seed, "ghost_times", key), key, name="_pos").select(
        F.col("_pos"), F.col("created_at_utc").alias("_base")
    )
    joined = ghosts.join(ranked, ghosts["_pick"] == ranked["_pos"], "left")
    return joined.select(
        "order_id",
        "total_price",
        "financial_status",
        add_seconds("_base", F.col("_delay")).alias("created_at_utc"),
        "has_ga4_match",
    )


def inject_untracked_orders(spark: SparkSession, matched: DataFrame, rate: float = SUPPRESS_RATE, seed: int = SEED) -> DataFrame:
    """Paid orders without any purchase event, making up ``rate`` of the final ledger.

    Row i gets id ``GHOST_`` + i padded to at least four digits, a price in
    [15.00, 250.00], and a creation time drawn with replacement from the
    matched orders' non-NULL times plus 0..3599 s.  The drawn time is found by
    an equi-join on the exact rank of the times, never by collecting them.
    """
    counts = matched.agg(F.count(F.lit(1)).alias("m"), F.count("created_at_utc").alias("t")).first()
    m, t = int(counts["m"]), int(counts["t"])
    times, tkey = keyed(matched.select("created_at_utc").where(F.col("created_at_utc").isNotNull()))
    return _untracked(spark, times, tkey, untracked_count(m, rate), t, seed)


def build_ledger(spark: SparkSession, purchases: DataFrame, key_cols: Sequence[str] | None = None,
                 suppress_rate: float = SUPPRESS_RATE, reverse_rate: float = REVERSE_RATE, seed: int = SEED,
                 id_col: str = "transaction_id", revenue_col: str = "ga4_revenue", time_col: str = "event_timestamp_utc",
                 with_key: bool = False) -> DataFrame:
    """Matched orders plus untracked orders (a bag union).

    The input is keyed once (and checkpointed when copies had to be
    numbered); both counts come from one aggregate over it, and the untracked
    orders draw their times from the matched rows by the same row key.
    ``with_key`` adds ``_row_key``, unique per output row, so that a later
    reproducible shuffle needs no copy numbering.
    """
    df, key = keyed(purchases, key_cols, materialize=not key_cols)
    counts = df.agg(F.count(F.lit(1)).alias("n"), F.count(time_col).alias("t")).first()
    n, t = int(counts["n"]), int(counts["t"])
    matched = _matched(df, key, n, reverse_rate, seed, revenue_col, time_col)
    times = matched.select(*key, "created_at_utc").where(F.col("created_at_utc").isNotNull())
    ghosts = _untracked(spark, times, key, untracked_count(n, suppress_rate), t, seed)
    orders = _as_orders(matched.withColumn(ROW_KEY, F.concat(F.lit("m"), F.to_json(F.struct(*key)))), id_col, keep=(ROW_KEY,))
    ghosts = ghosts.withColumn(ROW_KEY, F.concat(F.lit("g"), F.col("order_id")))
    ledger = orders.unionByName(ghosts)
    return ledger if with_key else ledger.drop(ROW_KEY)


def shuffle_rows(df: DataFrame, seed: int = SEED, key_cols: Sequence[str] | None = None) -> DataFrame:
    """The same rows with ``position`` = a reproducible permutation of 0..N-1.

    ``key_cols`` names columns that identify rows uniquely; without them exact
    copies are numbered first.
    """
    numbered, key = keyed(df, key_cols)
    ranked = hash_rank(numbered, row_hash(seed, "shuffle", key), key, name="position")
    return ranked.select(*[c for c in df.columns if c not in (key_cols or ())], "position")


def ledger_summary(ledger: DataFrame) -> DataFrame:
    """Quality counts of a derived ledger and its two fault rates over all orders."""
    s = F.col("financial_status")
    agg = ledger.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.col("has_ga4_match")).alias("matched"),
        F.count_if(~F.col("has_ga4_match")).alias("untracked"),
        F.count_if(s.isin("voided", "refunded")).alias("voided_or_refunded"),
        F.count_if(s == F.lit("paid")).alias("paid"),
        F.count_if(F.col("total_price").isNull()).alias("null_price"),
    )
    return agg.select(
        "*",
        ratio("untracked", "total_orders", digits=1, factor=100).alias("fm01_rate_pct"),
        ratio("voided_or_refunded", "total_orders", digits=1, factor=100).alias("fm03_rate_pct"),
    )
