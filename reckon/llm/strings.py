"""Removing byte strings that occur earlier in the corpus.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts
earlier.  Comparing every such string with every other through one exchange
would move several times the corpus.  So two exchanges share the work:

1. The smallest hash among the short runs inside a string is its anchor.
   About one byte in forty starts an anchor.  Only anchors are exchanged, to
   find those that occur more than once.
2. Only strings with a repeated anchor can repeat.  They meet in the task that
   owns the anchor, which keeps the earliest of equal ones.  Strings that start
   one after the other travel as one stretch of text: that takes less room than
   a fingerprint for each, and the owner computes those in full, 64 bits wide.

A text that equals an earlier one as a whole is settled at once, without
looking at its strings.  Texts travel compressed, all other items in packed rows.  Tasks settle what
repeats among their own documents first, so a string that stands in a third of
all documents reaches its owner once from each portion of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reckon.llm.packed import ITEMS, dealt, owned, received
from reckon.llm.ranking import ranked
from reckon.llm.texts import whole_text
from reckon.llm.words import scrambled
from reckon.session import Workspace

LENGTH = 100
SEED = 24
PIECE = 1 << 20
NOBODY = -(2**63)
_BYTE = np.random.default_rng(5).integers(0, 2**63, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15


def run_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash for every run of ``length`` bytes, from runs of doubling length."""
    total, covered = None, 0
    power, size = _BYTE[data], 1
    while True:
        if length & size:
            if total is None:
                total = power
            else:
                count = len(power) - covered
                total = total[:count] * np.uint64(pow(_BASE, size, 2**64)) + power[covered:]
            covered += size
        if covered == length:
            return scrambled(total)
        power = power[:-size] * np.uint64(pow(_BASE, size, 2**64)) + power[size:]
        size *= 2


def _sliding(best, values: np.ndarray, width: int, fill: int) -> np.ndarray:
    """Minimum or maximum of every ``width`` consecutive values, from blocks of that width."""
    blocks = np.full(-(-len(values) // width) * width, fill, values.dtype)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = best.accumulate(blocks, axis=1).ravel()
    behind = best.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return best(behind[:count], ahead[width - 1 : width - 1 + count])


def _pieces(text: bytes, length: int):
    """(offset, bytes) of parts that hold every string of ``length`` bytes exactly once."""
    data = np.frombuffer(text, np.uint8)
    for start in range(0, len(data) - length + 1, PIECE):
        yield start, data[start : start + PIECE + length - 1]


def _anchors(data: np.ndarray, length: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """For every string its anchor's hash; and the hashes of all places that are an anchor."""
    runs = run_hashes(data, seed)
    width = length - seed + 1
    least = _sliding(np.minimum, runs, width, 2**64 - 1)
    edge = np.zeros(width - 1, np.uint64)
    highest = _sliding(np.maximum, np.concatenate([edge, least, edge]), width, 0)
    return least, runs[highest == runs]


def compressed(texts: DataFrame) -> DataFrame:
    """(doc_id, size, data): the length of each UTF-8 text and its compressed bytes."""

    @F.arrow_udf("binary")
    def compress(rows: pa.Array) -> pa.Array:
        codec = pa.Codec("zstd")
        return pa.array([codec.compress(row.as_buffer(), asbytes=True) for row in rows], pa.binary())

    return texts.select("doc_id", F.octet_length("text").alias("size"), compress("text").alias("data"))


def _restored(size: int, data: pa.Scalar) -> bytes:
    return pa.Codec("zstd").decompress(data.as_buffer(), size, asbytes=True) if size else b""


def repeated_anchors(texts: DataFrame, owners: int, length: int, seed: int) -> DataFrame:
    """(doc_id, anchors): the anchors of each document that occur more than once anywhere."""
    kinds = {"anchors": np.uint64, "docs": np.int64}
    names = [*kinds, "settled"]

    def repeats(anchors):
        order = np.argsort(anchors)
        same = anchors[order][1:] == anchors[order][:-1]
        again = np.zeros(len(anchors), bool)
        again[order] = np.append(False, same) | np.append(same, False)
        first = np.zeros(len(anchors), bool)
        first[order] = ~np.append(False, same)[: len(anchors)]
        return again, first

    def read(batches):
        for batch in batches:
            found, docs = [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                for _, data in _pieces(text.as_buffer(), length):
                    found.append(_anchors(data, length, seed)[1])
                    docs.append(np.full(len(found[-1]), doc_id, np.int64))
            if not found:
                continue
            whole = {"anchors": np.concatenate(found), "docs": np.concatenate(docs)}
            again, first = repeats(whole["anchors"])
            yield dealt(whole["docs"] % owners, np.flatnonzero(again), whole | {"settled": np.ones(len(again), bool)}, names)
            # One of the settled ones tells the owner that the anchor exists here.
            told = whole | {"docs": np.where(again, NOBODY, whole["docs"])}
            yield dealt(whole["anchors"] % np.uint64(owners), np.flatnonzero(first), told, names)

    def settle(batches):
        open_rows = []
        for batch in batches:
            yield batch.filter(pc.is_valid(batch["settled"])).select(["owner", *kinds])
            open_rows.append(batch.filter(pc.is_null(batch["settled"])))
        whole = received(open_rows, kinds)
        again = repeats(whole["anchors"])[0] & (whole["docs"] != NOBODY)
        yield dealt(whole["docs"] % owners, np.flatnonzero(again), whole, list(kinds))

    def collect(batches):
        whole = received(batches, kinds)
        order = np.argsort(whole["docs"], kind="stable")
        ids, cuts = np.unique(whole["docs"][order], return_index=True)
        rows = np.split(whole["anchors"][order], cuts[1:]) if len(ids) else []
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids), pa.array([np.unique(row).tobytes() for row in rows], pa.binary())], names=["doc_id", "anchors"]
        )

    sent = texts.mapInArrow(read, "owner int, anchors binary, docs binary, settled binary").repartition("owner")
    settled = sent.mapInArrow(settle, "owner int, anchors binary, docs binary").repartition("owner")
    return settled.mapInArrow(collect, "doc_id long, anchors binary")


def whole_copies(texts: DataFrame, length: int) -> DataFrame:
    """(doc_id, size) of texts of at least ``length`` bytes that also stand in a document with a smaller doc_id."""
    digests = texts.select("doc_id", F.sha2("text", 256).alias("digest"), F.octet_length("text").alias("size")).filter(F.col("size") >= length)
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first"))
    return digests.join(first, "digest").filter("doc_id > first").select("doc_id", "size")


def repeated_strings(texts: DataFrame, length: int = LENGTH, seed: int = SEED) -> DataFrame:
    """(doc_id, begins, ends): ranges of starts whose string of ``length`` bytes also starts earlier.

    Whole copies of earlier texts, which ``whole_copies`` names, are left out.
    ``texts`` has doc_id and text, without nulls.  Both columns hold little-endian unsigned 32-bit numbers, ends exclusive.
    """
    owners = 4 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kinds = {"owners": np.uint32, "prints": np.uint64, "docs": np.int64, "places": np.uint32, "at": np.uint32}
    stretches = {"docs": np.int64, "places": np.uint32, "sizes": np.uint32, "letters": np.uint8}
    ranges = {"docs": np.int64, "begins": np.uint32, "ends": np.uint32}
    names = [*stretches, *list(ranges)[1:]]
    marked = repeated_anchors(texts, owners, length, seed).withColumnRenamed("doc_id", "of")
    copies = whole_copies(texts, length).select(F.col("doc_id").alias("copy"))
    marked = marked.join(copies, F.col("of") == F.col("copy"), "left_anti")
    candidates = compressed(texts).join(marked, F.col("doc_id") == F.col("of"))

    def later(whole):
        """Whether an equal string starts earlier among the given ones."""
        same = whole["prints"]
        order = np.argsort(same)
        starts = np.flatnonzero(np.append(True, same[order][1:] != same[order][:-1]))
        sizes = np.diff(np.append(starts, len(same)))
        docs, places = whole["docs"][order], whole["places"][order]
        first_doc = docs == np.repeat(np.minimum.reduceat(docs, starts), sizes)
        places = np.where(first_doc, places, np.uint32(2**32 - 1))
        first = first_doc & (places == np.repeat(np.minimum.reduceat(places, starts), sizes))
        found = np.ones(len(same), bool)
        found[order] = ~first
        return found

    def joined(whole, chosen, columns):
        """The chosen starts as ranges, dealt to the owners of their documents."""
        docs, places = whole["docs"][chosen], whole["places"][chosen]
        order = np.lexsort((places, docs))
        docs, places = docs[order], places[order]
        new = np.append(True, (docs[1:] != docs[:-1]) | (places[1:] != places[:-1] + np.uint32(1)))[: len(docs)]
        begins = np.flatnonzero(new)
        last = np.append(begins[1:], len(docs))[: len(begins)] - 1
        packed = {"docs": docs[begins], "begins": places[begins], "ends": places[last] + np.uint32(1)}
        return dealt(packed["docs"] % owners, np.arange(len(begins)), packed, columns)

    def stretched(whole, text, chosen):
        """The chosen strings, which start at ``at`` in ``text``, as stretches dealt to the owners of their anchors."""
        at, owner = whole["at"][chosen], whole["owners"][chosen]
        begins = np.flatnonzero(np.append(True, (at[1:] != at[:-1] + np.uint32(1)) | (owner[1:] != owner[:-1]))[: len(at)])
        sizes = np.diff(np.append(begins, len(at)))
        letters = np.empty(len(begins), object)
        letters[:] = [text[start : start + size + length - 1] for start, size in zip(at[begins].tolist(), sizes.tolist())]
        first = chosen[begins]
        packed = {"docs": whole["docs"][first], "places": whole["places"][first], "sizes": sizes.astype(np.uint32), "letters": letters}
        return dealt(owner[begins], np.arange(len(begins)), packed, names)

    def unstretched(whole):
        """Fingerprint, document and place of every string that starts in a stretch."""
        sizes = whole["sizes"].astype(np.int64)
        before = np.cumsum(sizes) - sizes
        count = np.arange(sizes.sum())
        places = np.repeat(whole["places"] - before.astype(np.uint32), sizes) + count.astype(np.uint32)
        # Each stretch before a string holds length - 1 letters more than strings.
        count += np.repeat(np.arange(len(sizes)) * (length - 1), sizes)
        prints = np.empty(len(count), np.uint64)
        for start, data in _pieces(whole["letters"], length):
            first, last = np.searchsorted(count, [start, start + PIECE])
            prints[first:last] = run_hashes(data, length)[count[first:last] - start]
        return {"prints": prints, "docs": np.repeat(whole["docs"], sizes), "places": places}

    def sent_on(found, texts):
        whole = {name: np.concatenate(found[name]) for name in kinds}
        found.update({name: [] for name in kinds})
        text = b"".join(texts)
        texts.clear()
        repeated = later(whole)
        yield joined(whole, repeated, names)
        yield stretched(whole, text, np.flatnonzero(~repeated))

    def read(batches):
        found, gathered = {name: [] for name in kinds}, 0
        texts, n_letters = [], 0
        for batch in batches:
            sizes, data = batch["size"].to_pylist(), batch["data"]
            for doc_id, size, packed, anchors in zip(batch["doc_id"].to_pylist(), sizes, data, batch["anchors"]):
                wanted = np.frombuffer(anchors.as_buffer(), np.uint64)
                for start, piece in _pieces(_restored(size, packed), length):
                    least = _anchors(piece, length, seed)[0]
                    at = wanted[np.minimum(np.searchsorted(wanted, least), len(wanted) - 1)] == least
                    if not at.any():
                        continue
                    places = np.flatnonzero(at)
                    found["owners"].append((least[at] % np.uint64(owners)).astype(np.uint32))
                    found["prints"].append(run_hashes(piece, length)[at])
                    found["places"].append((places + start).astype(np.uint32))
                    found["docs"].append(np.full(len(places), doc_id, np.int64))
                    found["at"].append((places + n_letters).astype(np.uint32))
                    texts.append(piece)
                    n_letters += len(piece)
                    gathered += len(places)
                    if gathered >= ITEMS or n_letters >= 8 * ITEMS:
                        yield from sent_on(found, texts)
                        gathered = n_letters = 0
        if gathered:
            yield from sent_on(found, texts)

    def settle(batches):
        for rows in owned(batches):
            for row in rows:
                yield row.filter(pc.is_valid(row["begins"])).select(["owner", *ranges])
            whole = unstretched(received([row.filter(pc.is_null(row["begins"])) for row in rows], stretches))
            if len(whole["docs"]):
                yield joined(whole, later(whole), list(ranges))

    def collect(batches):
        whole = received(batches, ranges)
        order = np.lexsort((whole["begins"], whole["docs"]))
        ids, cuts = np.unique(whole["docs"][order], return_index=True)
        split = [np.split(whole[name][order], cuts[1:]) if len(ids) else [] for name in ("begins", "ends")]
        packed = [pa.array([row.tobytes() for row in rows], pa.binary()) for rows in split]
        yield pa.RecordBatch.from_arrays([pa.array(ids), *packed], names=["doc_id", "begins", "ends"])

    sent = candidates.select("doc_id", "size", "data", "anchors").mapInArrow(
        read, "owner int, " + ", ".join(f"{name} binary" for name in names)
    )
    settled = sent.repartition(owners, "owner").sortWithinPartitions("owner").mapInArrow(settle, "owner int, docs binary, begins binary, ends binary")
    return settled.repartition("owner").mapInArrow(collect, "doc_id long, begins binary, ends binary")


def _one(number: Column) -> Column:
    """A single number as the bytes of a little-endian unsigned 32-bit integer."""
    bytes_up = [F.shiftright(number.cast("long"), 8 * place).bitwiseAND(F.lit(255)) for place in range(4)]
    return F.concat(*[F.unhex(F.lpad(F.hex(byte), 2, "0")) for byte in bytes_up])


def _remove_in_order(docs: DataFrame, length: int, seed: int) -> DataFrame:
    """``remove_strings`` for documents whose ids repeat: it works on the numbers of their rows."""
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), whole_text().alias("text"))
    rows = ranked(texts, Workspace(docs.sparkSession, "strings"), F.col("id"), F.col("text"))
    rows = rows.withColumn("doc_id", F.when(F.col("id").isNotNull(), F.col("place")))
    found = remove_strings(rows.select("doc_id", "text"), length, seed)
    ids = rows.filter("id is not null").select("id", F.col("place").alias("of"))
    named = found.join(ids, F.col("doc_id") == F.col("of"), "left")
    return named.select(F.col("id").alias("doc_id"), *found.columns[1:])


def remove_strings(docs: DataFrame, length: int = LENGTH, seed: int = SEED) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row of ``docs`` (doc_id, text).

    A byte of the UTF-8 text is removed if a string of ``length`` bytes that
    covers it also starts earlier: in a document with a smaller doc_id, or
    before it in the same one.  Strings never cross documents and are judged on
    the texts as they came.  n_spans counts the maximal removed runs; ``kept``
    is what is left, joined.  Null and empty texts have no bytes.  Rows without
    doc_id have no place in the order and stay whole.  doc_id must be unique.
    """

    @F.arrow_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(sizes: pa.Array, texts: pa.Array, begins: pa.Array, ends: pa.Array) -> pa.Array:
        rows = []
        for size, packed, begin, end in zip(sizes.to_pylist(), texts, begins, ends):
            text = _restored(size, packed)
            if not begin.is_valid:
                rows.append((size, 0, 0, text))
                continue
            begin = np.frombuffer(begin.as_buffer(), np.uint32).astype(np.int64)
            # Ranges come in order, so a span ends where the next range starts beyond all before it.
            end = np.maximum.accumulate(np.frombuffer(end.as_buffer(), np.uint32).astype(np.int64)) + length - 1
            opens = np.append(True, begin[1:] > end[:-1])
            closes = np.append(opens[1:], True)
            spans = list(zip(begin[opens].tolist(), end[closes].tolist()))
            kept = b"".join(text[a:b] for a, b in zip([0, *(b for _, b in spans)], [*(a for a, _ in spans), size]))
            rows.append((size, size - len(kept), len(spans), kept))
        columns = list(zip(*rows)) or [[]] * 4
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["n_bytes", "n_removed", "n_spans", "kept"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    named, unnamed = texts.filter("doc_id is not null"), texts.filter("doc_id is null")
    strings = repeated_strings(named, length, seed)
    copied = whole_copies(named, length).select("doc_id", _one(F.lit(0)).alias("begins"), _one(F.col("size") - length + 1).alias("ends"))
    found = strings.union(copied).withColumnRenamed("doc_id", "of")
    judged = compressed(named).join(found, F.col("doc_id") == F.col("of"), "left").drop("of")
    nothing = F.lit(None).cast("binary")
    rows = judged.union(compressed(unnamed).withColumns({"begins": nothing, "ends": nothing}))
    return rows.select("doc_id", cut("size", "data", "begins", "ends").alias("cut")).select("doc_id", "cut.*")
