"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios.

A text is the set of its n-grams of four and five characters.  Each n-gram
counts with the logarithm of how much more often toxic texts have it than
others, and a logistic regression with elastic-net penalties weighs these
values, leaving most n-grams at zero.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reckon.llm.linear import fit_ftrl, ngram_slots
from reckon.llm.sampling import labelled_sample
from reckon.llm.texts import whole_text

LENGTHS = (4, 5)
BITS = 20
LEAST_TEXTS = 3


@dataclass(frozen=True)
class ToxicityModel:
    """``table`` holds log-count ratio times weight for every slot, mostly zero."""

    table: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        slots = ngram_slots(text, LENGTHS, BITS)
        telling = np.unique(slots[self.table[slots] != 0])
        return float(1 / (1 + np.exp(-np.clip(self.table[telling].sum() + self.bias, -500, 500))))


def fit(docs: DataFrame, labels: DataFrame, learn: Column, per_label: int = 3000, passes: int = 2) -> ToxicityModel:
    """Learn from the texts whose ``labels`` row has a ``toxic`` of 0 or 1 and for which ``learn`` holds.

    At most ``per_label`` texts of each label are used.  The bias is set to the
    odds of the labels among all of them, so scores do not depend on how many
    were left out.  With texts of one label only, or none, every text scores the share of toxic ones among them (0 without any).
    """
    known = labels.filter(F.col("toxic").isin(0, 1)).filter(learn).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = labelled_sample(known.withColumn("text", F.lit("")), "toxic", per_label).select("doc_id", "order", "toxic")
    sample = (
        docs.select("doc_id", whole_text().alias("text"))
        .join(F.broadcast(chosen), "doc_id")
        .toPandas()
        .sort_values(["order", "doc_id"])
    )
    toxic = sample["toxic"].to_numpy(int)
    if len(set(toxic)) < 2:
        share = float(toxic.mean()) if len(toxic) else 0.0
        return ToxicityModel(np.zeros(1 << BITS, np.float32), 500.0 * (2 * share - 1))

    sets = [np.unique(ngram_slots(text, LENGTHS, BITS)) for text in sample["text"]]
    counts = np.zeros((2, 1 << BITS))
    for slots, label in zip(sets, toxic):
        counts[label, slots] += 1
    common = counts.sum(axis=0) >= LEAST_TEXTS
    smoothed = counts + 1
    ratio = np.log(smoothed[1] / smoothed[1].sum()) - np.log(smoothed[0] / smoothed[0].sum())
    place = np.cumsum(common) - 1
    examples = [(place[s := slots[common[slots]]], ratio[s], label) for slots, label in zip(sets, toxic)]
    weights, bias = fit_ftrl(examples, int(common.sum()), 2, passes, rate=0.1, l1=3.0, l2=1.0)
    totals = dict(docs.select("doc_id").join(known, "doc_id").groupBy("toxic").count().collect())
    shift = np.log(totals[1] / totals[0]) - np.log(toxic.sum() / (1 - toxic).sum())
    table = np.zeros(1 << BITS, np.float32)
    table[common] = ratio[common] * (weights[:, 1] - weights[:, 0])
    return ToxicityModel(table, float(bias[1] - bias[0] + shift))


def score_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with score (0 to 1, higher: more likely toxic) and predicted (1 from a score of 0.5).

    Null texts are scored as empty ones.  Only the text is looked at, in full.
    Columns of these two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.score).astype(float)

    scored = docs.drop("score", "predicted").withColumn("score", score(whole_text()))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
