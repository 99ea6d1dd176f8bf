"""Language identification by a sparse linear model over character n-grams.

N-grams of one to three characters are weighted by term frequency and inverse
document frequency.  The document frequencies cover every labelled document
that may be learned from; the multinomial logistic regression is fitted on a
bounded sample of them with follow-the-regularised-leader steps and
elastic-net penalties.  A temperature fitted on sampled documents that the
weights have not seen turns its scores into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reckon.llm.linear import fit_ftrl, ngram_slots, softmax
from reckon.llm.sampling import labelled_sample
from reckon.llm.texts import whole_text

LENGTHS = (1, 2, 3)
BITS = 16
UNKNOWN = "und"
SCALE = 100.0


@dataclass(frozen=True)
class LanguageModel:
    """``table`` holds idf times weight for every slot and language."""

    languages: tuple[str, ...]
    table: np.ndarray
    bias: np.ndarray
    temperature: float

    def scores(self, text: str) -> np.ndarray:
        return self.table[ngram_slots(text, LENGTHS, BITS)].mean(axis=0) + self.bias


def slot_frequencies(docs: DataFrame, adders: int = 16) -> np.ndarray:
    """Number of documents with each n-gram slot; the last entry counts the documents.

    Each task sends one vector.  They are added up by ``adders`` tasks and
    then by one, which read them as a stream.
    """

    def count(batches):
        total = np.zeros((1 << BITS) + 1, np.int64)
        for batch in batches:
            for text in batch["text"]:
                present = np.zeros(1 << BITS, bool)
                present[ngram_slots(text, LENGTHS, BITS)] = True
                total[:-1] += present
                total[-1] += 1
        yield pd.DataFrame({"counts": [total.tobytes()]})

    def add(batches):
        total = np.zeros((1 << BITS) + 1, np.int64)
        for batch in batches:
            for counts in batch["counts"]:
                total += np.frombuffer(counts, np.int64)
        yield pd.DataFrame({"counts": [total.tobytes()]})

    counts = docs.select("text").mapInPandas(count, "counts binary").repartition(adders).mapInPandas(add, "counts binary")
    summed = counts.repartition(1).mapInPandas(add, "counts binary").first()
    return np.frombuffer(summed["counts"], np.int64)


def fit(docs: DataFrame, learn: Column, per_language: int = 400, passes: int = 3) -> LanguageModel:
    """Learn from the ``text`` and non-null ``lang`` of the rows where ``learn`` holds.

    The weights are fitted on at most ``per_language`` documents of each
    language; every fifth of them is set aside for the temperature.  Without
    any labelled row the model knows no language.
    """
    labelled = docs.filter(learn & F.col("lang").isNotNull() & F.col("text").isNotNull())
    sample = labelled_sample(labelled, "lang", per_language).toPandas().sort_values(["order", "doc_id"])
    languages = tuple(sorted(sample["lang"].unique()))
    if not languages:
        return LanguageModel((), np.zeros((1 << BITS, 0), np.float32), np.zeros(0), 1.0)
    present = slot_frequencies(labelled)
    idf = np.log((1 + present[-1]) / (1 + present[:-1])) + 1

    examples = []
    for text, lang in zip(sample["text"], sample["lang"]):
        slots, times = np.unique(ngram_slots(text, LENGTHS, BITS), return_counts=True)
        examples.append((slots, SCALE * times / times.sum() * idf[slots], languages.index(lang)))
    held, used = examples[::5], [e for place, e in enumerate(examples) if place % 5]
    weights, bias = fit_ftrl(used or held, 1 << BITS, len(languages), passes, rate=0.5, l1=0.05, l2=0.1)
    scores = np.array([values @ weights[slots] + bias for slots, values, _ in held])
    truth = np.array([label for _, _, label in held])
    choices = np.geomspace(0.05, 20, 61)
    losses = [-np.log(softmax(scores / t)[np.arange(len(truth)), truth] + 1e-12).mean() for t in choices]
    return LanguageModel(
        languages, (SCALE * idf[:, None] * weights).astype(np.float32), bias, float(choices[int(np.argmin(losses))])
    )


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred and score, the calibrated probability of that language.

    A text that is null or has no letter is ``und`` with score 1, and so is
    any text, with score 0, if the model knows no language.  Only the text is
    looked at, in full.  Columns of these two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        known = shared.value
        named, sure = [], []
        for text in texts:
            if text is None or not known.languages:
                named.append(UNKNOWN)
                sure.append(0.0 if text is not None else 1.0)
                continue
            chances = softmax(known.scores(text) / known.temperature)
            best = int(np.argmax(chances))
            named.append(known.languages[best])
            sure.append(float(chances[best]))
        return pd.DataFrame({"lang_pred": named, "score": sure})

    with_letters = F.when(whole_text().rlike(r"\p{L}"), F.col("text"))
    return (
        docs.drop("lang_pred", "score")
        .withColumn("_guess", predict(with_letters))
        .withColumns({"lang_pred": F.col("_guess.lang_pred"), "score": F.col("_guess.score")})
        .drop("_guess")
    )
