"""Token ids in binary files of length-delimited records, with an offset index.

A file is a sequence of records.  A record is the length of its data (8
bytes), the masked checksum of those 8 bytes (4 bytes), the data, and the
masked checksum of the data (4 bytes), all little-endian.  The data is a doc_id
(8 bytes) and its token ids, of 2 bytes each where the vocabulary allows it,
else 4.  A checksum is a CRC-32, rotated and shifted by a constant, so that
data which holds checksums of its own is still checked well.

The index has one row for each record: file, offset and length.  With it,
records can be read in any order without reading whole files.
"""

from __future__ import annotations

import posixpath
import struct
import zlib
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reckon.llm.pieces import PATTERN, encode_pieces, split_pieces
from reckon.llm.texts import whole_text
from reckon.session import Workspace

MASK = 0xA282EAD8
REMEMBERED = 300_000
NO_ID = -(2**63)


def masked(data: bytes) -> int:
    check = zlib.crc32(data)
    return ((check >> 15 | check << 17) + MASK) & 0xFFFFFFFF


def framed(data: bytes) -> bytes:
    """A record of the given data."""
    length = struct.pack("<Q", len(data))
    return b"".join((length, struct.pack("<I", masked(length)), data, struct.pack("<I", masked(data))))


def unframed(record: bytes) -> bytes:
    """The data of a record; a wrong length or checksum is an error."""
    (length,), (length_check,), (check,) = (
        struct.unpack("<Q", record[:8]), struct.unpack("<I", record[8:12]), struct.unpack("<I", record[-4:]),
    )
    data = record[12:-4]
    if length != len(data) or length_check != masked(record[:8]) or check != masked(data):
        raise ValueError("damaged record")
    return data


class PieceEncoder:
    """Encodes the pieces of a byte-level vocabulary with its tokenizer's model.

    Ids of pieces seen before are remembered, up to ``REMEMBERED`` of them.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_str(definition).model
        # These vocabularies write every byte as a printable character: itself, or the next one from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [byte for byte in range(256) if byte not in shown]
        self.letters = {**{byte: byte for byte in shown}, **{byte: 256 + place for place, byte in enumerate(hidden)}}
        self.known: dict[str, bytes] = {}

    def __call__(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        pieces = pieces.to_pylist()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known = self.known
        for piece in pieces:
            if piece not in known:
                written = piece.encode().decode("latin-1").translate(self.letters)
                known[piece] = np.array([token.id for token in self.model.tokenize(written)], "<u4").tobytes()
        found = [known[piece] for piece in pieces]
        return np.frombuffer(b"".join(found), "<u4"), np.array([len(ids) // 4 for ids in found], np.int64)


@lru_cache(1)
def _encoder(definition: str) -> PieceEncoder:
    return PieceEncoder(definition)


def write_records(docs: DataFrame, work: Workspace, definition: str, end_id: int, pattern: str = PATTERN) -> DataFrame:
    """Write every document's ids, then ``end_id``, in ascending doc_id order; return the index.

    ``definition`` is the JSON text of a byte-level tokenizer.  Each task
    writes the file of one range of ids.  A repeated task writes a file of its
    own, and the index names only files of tasks that ended well.  Index
    columns: doc_id, file, offset, length, width (bytes of an id), n_tokens and
    start, the number of ids in all documents before.  A null or empty text has
    the end id alone; rows without doc_id come first, with the
    lowest number in the file and null in the index.
    """
    from tokenizers import Tokenizer

    width = 2 if max(Tokenizer.from_str(definition).get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    root = work.path("records")
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def write(batches):
        task = TaskContext.get()
        store, folder = fs.FileSystem.from_uri(root)
        store.create_dir(folder, recursive=True)
        name = f"{task.partitionId():06d}-{task.taskAttemptId()}.records"
        encode, offset, start = _encoder(shared.value), 0, 0
        with store.open_output_stream(posixpath.join(folder, name)) as out:
            for batch in batches:
                rows = []
                ids_of = encode_pieces(batch["pieces"], encode)
                for doc_id, ids in zip(batch["doc_id"].to_pylist(), ids_of):
                    tokens = np.append(np.frombuffer(ids.as_buffer(), "<u4"), np.uint32(end_id))
                    record = framed(struct.pack("<q", NO_ID if doc_id is None else doc_id) + tokens.astype(f"<u{width}").tobytes())
                    out.write(record)
                    rows.append((doc_id, f"{root}/{name}", task.partitionId(), offset, len(record), width, len(tokens), start))
                    offset, start = offset + len(record), start + len(tokens)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)] if rows else [pa.array([], kind) for kind in kinds],
                    names=["doc_id", "file", "part", "offset", "length", "width", "n_tokens", "start_in_file"],
                )

    kinds = [pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64()]
    schema = "doc_id long, file string, part int, offset long, length long, width int, n_tokens long, start_in_file long"
    in_order = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .select("doc_id", split_pieces(F.col("text"), pattern).alias("pieces"))
    )
    entries = work.write(in_order.mapInArrow(write, schema), "index")
    # One row for each file, in order of the ranges.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = entries.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("file_start")
    )
    return entries.join(files, "part").select(
        "doc_id", "file", "offset", "length", "width", "n_tokens", (F.col("file_start") + F.col("start_in_file")).alias("start")
    )


def read_records(index: DataFrame) -> DataFrame:
    """``start`` and what the files hold for each row of the index: doc_id and ids, as unsigned 32-bit integers.

    Rows are read in the order in which they come, so a shuffled index gives a shuffled read.
    """

    def read(batches):
        name, opened = None, None
        for batch in batches:
            rows = []
            for row in batch.itertuples():
                if row.file != name:
                    store, path = fs.FileSystem.from_uri(row.file)
                    name, opened = row.file, store.open_input_file(path)
                data = unframed(opened.read_at(row.length, row.offset))
                ids = np.frombuffer(data, f"<u{row.width}", offset=8).astype("<u4")
                rows.append((struct.unpack("<q", data[:8])[0], row.start, ids.tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "start", "ids"])

    found = index.select("file", "offset", "length", "width", "start").mapInPandas(read, "doc_id long, start long, ids binary")
    return found.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
