"""Mixing sources to target weights by entropy balancing.

Every source has a target number of words.  Among all ways to repeat or skip
its documents that meet the target, entropy balancing takes the one closest to
using each document once.  Its solution is one number per source, the tilt:
a document of relative size x is used at the rate ``exp(tilt * x)``, at most
``MAX_COPIES`` times.  The tilts solve a convex dual; each Newton iteration is
one aggregation over the sizes of all documents.  Rates are then rounded to
whole copies by a hash of the id, and a few documents of graded sizes are
rounded the other way to bring every source to its target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reckon.llm.texts import whole_text, words_of
from reckon.session import Workspace

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_COPIES = 2
NEWTON_STEPS = 60
TOLERANCE = 1e-7
SPARES = 16


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """Target words of each source: (source, source_size, n_docs, smallest, target).

    Sources in code-point order, null last, take the weights in turn and share
    ``share`` of all words.  A target stops at ``MAX_COPIES`` times its
    source; what is left over is shared again by weight among the others.
    With sources in the order in which they reach their limit, that comes down
    to one level: limits of the sources before it, weight times level for the
    rest.  The ordered table has one row for each source.
    """
    by_source = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.count(F.when(F.col("size") > 0, 1)).alias("n_docs"),
        F.min(F.when(F.col("size") > 0, F.col("size"))).alias("smallest"),
    )
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turns = F.array(*[F.lit(float(w)) for w in weights])
    weighted = by_source.withColumn("weight", F.get(turns, (F.row_number().over(in_order) - 1) % len(weights)))
    limited = weighted.withColumn("limit", MAX_COPIES * F.col("source_size").cast("double"))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (
        share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    ) / F.sum("weight").over(rest)
    first_within = F.min(
        F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct("place", "level"))
    ).over(everything)
    levels = (
        limited.withColumn("place", F.row_number().over(by_limit))
        .withColumn("level", level)
        .withColumn("level", first_within["level"])
    )
    target = F.least("limit", F.coalesce(F.col("weight") * F.col("level"), F.col("limit")))
    return levels.select("source", "source_size", "n_docs", "smallest", target.alias("target"))


def _rate(tilt: str, size: str, mean: str) -> str:
    return f"least({MAX_COPIES}D, exp(least({tilt} * {size} / {mean}, 1D)))"


def balance(sizes: DataFrame, targets: DataFrame, work: Workspace) -> DataFrame:
    """``targets`` with the tilt that makes the rates of each source add up to its target.

    Newton steps act on the logarithm of the words taken.  Where the limit on
    copies bends that curve, a step that leaves the bracket known to hold the
    solution is replaced by the bracket's middle.  Sources that need every
    document ``MAX_COPIES`` times start at the end of their bracket.
    """
    counts = work.write(
        sizes.filter("size > 0").groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "size_counts"
    )
    highest = F.expr(f"try_divide(ln({MAX_COPIES}D) * source_size, n_docs * smallest)")
    full = F.col("target") >= (MAX_COPIES - 1e-9) * F.col("source_size")
    state = targets.select(
        "*",
        F.try_divide("source_size", "n_docs").alias("mean"),
        F.when(full, highest).otherwise(0.0).alias("tilt"),
        F.lit(float("-inf")).alias("low"),
        highest.alias("high"),
        (full | (F.col("source_size") == 0)).alias("done"),
    )
    state = work.write(state, "tilt_0")
    for step in range(1, NEWTON_STEPS + 1):
        if state.filter(~F.col("done")).isEmpty():
            break
        open_sources = state.filter(~F.col("done")).select(F.col("source").alias("of"), "tilt", "mean")
        rate = F.expr(_rate("tilt", "size", "mean"))
        sums = (
            counts.join(open_sources, F.col("source").eqNullSafe(F.col("of")))
            .groupBy("of")
            .agg(
                F.sum(F.col("n") * F.col("size") * rate).alias("taken"),
                F.sum(F.when(rate < MAX_COPIES, F.col("n") * F.col("size") * F.col("size") / F.col("mean") * rate)).alias("slope"),
            )
        )
        moved = (
            state.join(sums, F.col("source").eqNullSafe(F.col("of")), "left")
            .withColumn("low", F.when(F.col("taken") < F.col("target"), F.col("tilt")).otherwise(F.col("low")))
            .withColumn("high", F.when(F.col("taken") > F.col("target"), F.col("tilt")).otherwise(F.col("high")))
            .withColumn("step", F.expr("tilt + try_divide(ln(target / taken) * taken, slope)"))
            .withColumn("hit", F.expr(f"done or abs(taken - target) <= {TOLERANCE} * target"))
            .withColumn(
                "tilt",
                F.expr("case when hit then tilt when step > low and step < high then step else (low + high) / 2 end"),
            )
            .select(*state.columns[:-1], F.col("hit").alias("done"))
        )
        state = work.write(moved, f"tilt_{step}")
    return state


def mix(docs: DataFrame, work: Workspace) -> DataFrame:
    """One row for each document: doc_id, source, size, source_size, target, rate, copies, taken.

    ``size`` is the number of words (null and empty texts: 0, used once and
    adding nothing), ``taken`` the words that the mix takes, repeats counted.
    A null source is a source of its own.  Rounding depends on doc_id alone,
    so the same input gives the same mix; rows that repeat an id are rounded
    alike.  An empty table gives an empty mix.
    """
    sizes = work.write(
        docs.select("doc_id", "source", F.size(words_of(whole_text())).cast("long").alias("size")), "sizes"
    )
    tilts = balance(sizes, source_targets(sizes), work).select(
        F.col("source").alias("of"), "source_size", "target", "tilt", "mean"
    )
    chance = F.expr("shiftrightunsigned(xxhash64(doc_id, 'mix'), 11) / 9007199254740992D")
    rated = (
        sizes.join(tilts, F.col("source").eqNullSafe(F.col("of")))
        .drop("of")
        .withColumn("rate", F.when(F.col("size") == 0, 1.0).otherwise(F.expr(_rate("tilt", "size", "mean"))))
        .withColumn("whole", F.floor("rate"))
        .withColumn("copies", F.col("whole") + (chance < F.col("rate") - F.col("whole")).cast("long"))
        .drop("tilt", "mean")
    )
    rated = work.write(rated, "rounded")
    turned = _settle(rated)
    return (
        rated.join(turned, "doc_id", "left")
        .withColumn("copies", F.when(F.col("turn").isNull(), F.col("copies")).otherwise(2 * F.col("whole") + 1 - F.col("copies")))
        .select(
            "doc_id", "source", "size", "source_size", "target", "rate", "copies",
            (F.col("copies") * F.col("size")).alias("taken"),
        )
    )


def _settle(rated: DataFrame) -> DataFrame:
    """Documents to round the other way, so that each source's words meet its target.

    A few candidates are kept for each source and power of two in size, chosen
    by hash, at any size of the source.  Going from large to small, a
    candidate is turned if it brings the source nearer without passing the target.
    """
    gaps = rated.groupBy("source", "target").agg(
        (F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("gap")
    ).select(F.col("source").alias("of"), "gap")
    direction = F.when(F.col("copies") == F.col("whole"), 1).otherwise(-1)
    spares = (
        rated.filter((F.col("rate") > F.col("whole")) & (F.col("size") > 0))
        .groupBy(
            "source", direction.alias("direction"), F.length(F.bin("size")).alias("magnitude"),
            F.pmod(F.xxhash64("doc_id", F.lit("place")), F.lit(SPARES)).alias("place"),
        )
        .agg(F.min(F.struct(F.xxhash64("doc_id", F.lit("turn")).alias("order"), "doc_id", "size")).alias("spare"))
    )
    lined_up = (
        spares.join(gaps, F.col("source").eqNullSafe(F.col("of")))
        .filter(F.col("direction") == F.signum("gap"))
        .groupBy("of")
        .agg(
            F.first(F.abs("gap")).alias("gap"),
            F.sort_array(F.collect_list(F.struct("spare.size", "spare.doc_id")), asc=False).alias("spares"),
        )
    )
    return lined_up.select(F.explode(F.expr(
        """aggregate(spares, named_struct('gap', gap, 'ids', array_repeat(spares[0].doc_id, 0)),
            (state, spare) -> if(spare.size <= state.gap,
                named_struct('gap', state.gap - spare.size, 'ids', array_append(state.ids, spare.doc_id)), state),
            state -> state.ids)"""
    )).alias("doc_id")).select("doc_id", F.lit(True).alias("turn"))


def repeat_by_mix(docs: DataFrame, work: Workspace) -> DataFrame:
    """The rows of ``docs`` as often as the mix uses them, with the columns they came with."""
    mixed = mix(docs, work).select("doc_id", "copies").dropDuplicates(["doc_id"])
    whole = docs.select("doc_id", F.struct("*").alias("row"))
    return (
        whole.join(mixed.withColumnRenamed("doc_id", "of"), F.col("doc_id").eqNullSafe(F.col("of")))
        .select("row", F.explode(F.expr("array_repeat(1, int(copies))")).alias("copy"))
        .select("row.*")
    )
