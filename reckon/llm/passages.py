"""Removing passages that an earlier document has.

Of the short word runs inside every window of ``WINDOW`` words, the one with
the smallest hash is the window's anchor (winnowing), so equal windows have
equal anchors.  The anchor chooses the task in which a window is compared with
others, by a 64-bit hash of its words, so neighbouring windows travel together.
Runs of matching windows are the maximal repeats that are removed.

A task that reads documents first settles windows that repeat among its own
documents and sends on only those of the smallest doc_id.  A passage that stands in a
third of all documents therefore reaches its owner once from each task.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reckon.llm.packed import ITEMS, dealt, owned, received
from reckon.llm.texts import whole_text
from reckon.llm.words import window_hashes, word_hashes

WINDOW = 13
SEED = 4


def least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    return np.lib.stride_tricks.sliding_window_view(values, width).min(axis=1)


def _anchored(text: str, window: int, seed: int):
    """For every window of a text: its anchor's hash and its own."""
    words = word_hashes(text.encode("utf-8", "surrogatepass"))
    if len(words) < window:
        return None
    return least_in_window(window_hashes(words, seed), window - seed + 1), window_hashes(words, window)


def _not_first(prints, docs):
    """Whether a window's words also stand in a smaller doc_id among the given windows."""
    order = np.argsort(prints)
    same, ordered = prints[order], docs[order]
    starts = np.flatnonzero(np.append(True, same[1:] != same[:-1]))
    first = np.repeat(np.minimum.reduceat(ordered, starts), np.diff(np.append(starts, len(same))))
    repeated = np.zeros(len(docs), bool)
    repeated[order] = ordered > first
    return repeated


def repeated_windows(docs: DataFrame, window: int = WINDOW, seed: int = SEED) -> DataFrame:
    """(doc_id, starts): windows whose words also start in a document with a smaller doc_id.

    ``starts`` holds word positions as little-endian unsigned 32-bit integers.
    Windows travel packed, one row for each owner of anchors, and so do the
    verdicts on their way to the owner of the document.
    """
    kinds = {"prints": np.uint64, "docs": np.int64, "places": np.uint32}
    windows, verdicts = list(kinds), ["docs", "places"]
    owners = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def judged(whole):
        return _not_first(whole["prints"], whole["docs"])

    def sent_on(found):
        whole = {name: np.concatenate(values) for name, values in found.items()}
        found.update({name: [] for name in found})
        repeated = judged(whole)
        yield dealt(whole["docs"] % owners, np.flatnonzero(repeated), {name: whole[name] for name in verdicts}, windows)
        yield dealt(whole["owners"], np.flatnonzero(~repeated), whole, windows)

    def read(batches):
        found, gathered = {name: [] for name in ("owners", *windows)}, 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                if (own := _anchored(text.as_py(), window, seed)) is None:
                    continue
                anchors, prints = own
                count = len(prints)
                found["owners"].append((anchors % np.uint64(owners)).astype(np.uint32))
                found["prints"].append(prints)
                found["docs"].append(np.full(count, doc_id, np.int64))
                found["places"].append(np.arange(count, dtype=np.uint32))
                gathered += count
                if gathered >= ITEMS:
                    yield from sent_on(found)
                    gathered = 0
        if gathered:
            yield from sent_on(found)

    def settle(batches):
        for rows in owned(batches):
            for row in rows:
                yield row.filter(pc.is_null(row["prints"])).select(["owner", *verdicts])
            whole = received([row.filter(pc.is_valid(row["prints"])) for row in rows], kinds)
            if len(whole["docs"]):
                yield dealt(whole["docs"] % owners, np.flatnonzero(judged(whole)), whole, verdicts)

    def collect(batches):
        whole = received(batches, {name: kinds[name] for name in verdicts})
        order = np.argsort(whole["docs"], kind="stable")
        ids, cuts = np.unique(whole["docs"][order], return_index=True)
        starts = np.split(whole["places"][order], cuts[1:]) if len(ids) else []
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids), pa.array([row.tobytes() for row in starts], pa.binary())], names=["doc_id", "starts"]
        )

    texts = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    schema = "owner int, " + ", ".join(f"{name} binary" for name in windows)
    sent = texts.mapInArrow(read, schema).repartition(owners, "owner").sortWithinPartitions("owner")
    settled = sent.mapInArrow(settle, "owner int, docs binary, places binary").repartition("owner")
    return settled.mapInArrow(collect, "doc_id long, starts binary")


def remove_passages(docs: DataFrame, window: int = WINDOW, seed: int = SEED) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text) for every row of ``docs`` (doc_id, text).

    Every word is removed that lies in a window of ``window`` words whose
    sequence also starts in a document with a smaller doc_id.  Windows are
    judged on the texts as they came.  ``kept_text`` joins the other words by
    one space.  Null and empty texts have no words.  Rows without doc_id have
    no place in the order: they keep all their words and take none from
    others.  Rows that repeat an id do not count as earlier than each other.
    """

    @F.arrow_udf("n_words long, n_removed long, kept_text string")
    def cut(texts: pa.Array, marks: pa.Array) -> pa.Array:
        n_words, n_removed, kept = [], [], []
        for text, starts in zip(texts, marks):
            words = text.as_py().encode("utf-8", "surrogatepass").split()
            left = words
            if starts.is_valid:
                at = np.frombuffer(starts.as_buffer(), "<u4")
                change = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + window, minlength=len(words) + 1)
                left = [word for word, covered in zip(words, np.cumsum(change).tolist()) if not covered]
            n_words.append(len(words))
            n_removed.append(len(words) - len(left))
            kept.append(b" ".join(left).decode("utf-8", "surrogatepass"))
        return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())], ["n_words", "n_removed", "kept_text"])

    marks = repeated_windows(docs, window, seed).select(F.col("doc_id").alias("of"), "starts")
    found = docs.select("doc_id", whole_text().alias("text")).join(marks, F.col("doc_id") == F.col("of"), "left")
    return found.select("doc_id", cut("text", "starts").alias("cut")).select("doc_id", "cut.*")
