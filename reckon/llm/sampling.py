"""Bounded, repeatable samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, label: str, places: int) -> DataFrame:
    """At most ``places`` rows of each label, chosen by a hash of doc_id, at any size of ``docs``.

    Ids are dealt to places by hash and each place keeps one, so a common
    label is thinned out inside the tasks that read it.  The chosen ids are
    few enough to broadcast: ``places`` times the number of labels.
    """
    chosen = (
        docs.filter(F.col(label).isNotNull() & F.col("text").isNotNull())
        .groupBy(label, F.pmod(F.xxhash64("doc_id"), F.lit(places)).alias("place"))
        .agg(F.min(F.struct(F.xxhash64("doc_id", F.lit("sample")).alias("order"), "doc_id")).alias("first"))
        .select("first.order", F.col("first.doc_id").alias("doc_id"))
    )
    return docs.join(F.broadcast(chosen), "doc_id").select("doc_id", "order", "text", label)
