"""Token ids as length-delimited binary records, with an offset index for reads in any order.

A data file is a run of records, each framed as

    length of the data, 8 bytes | checksum of those 8 bytes | data | checksum of the data

with little-endian numbers and 4-byte checksums. The data of a record are the document's id (8 bytes)
and its token ids, 2 bytes each if the vocabulary allows it and else 4. The index file beside it
holds the byte offset of every record and of the end, 8 bytes each, so that a reader fetches any
record, or any run of records, with one range read.

Checksums are CRC-32 values, masked (rotated and shifted by a constant) because the checksum of data
that contain their own checksums is weak.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtally.llm.common import parts_for, settled
from tagtally.llm.files import new_file, storage
from tagtally.llm.tokens import encoder
from tagtally.session import new_work_dir

MASK_DELTA = 0xA282EAD8

#: Stands for a null document id.
NO_ID = -(1 << 63)

#: Text bytes in one data file, and bytes fetched by one range read, about.
FILE_BYTES, READ_BYTES = 64 << 20, 8 << 20

MANIFEST = "part int, data string, index string, id_bytes int, records long, tokens long"


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK_DELTA) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    """One record around ``data``."""
    length = struct.pack("<Q", len(data))
    return b"".join((length, struct.pack("<I", masked_crc(length)), data, struct.pack("<I", masked_crc(data))))


def unframe(record: bytes) -> bytes:
    """The data of one record; raises ``ValueError`` if a length or checksum is wrong."""
    if len(record) < 16 or struct.unpack("<QI", record[:12]) != (len(record) - 16, masked_crc(record[:8])):
        raise ValueError("damaged record length")
    data = record[12:-4]
    if struct.unpack("<I", record[-4:])[0] != masked_crc(data):
        raise ValueError("damaged record data")
    return data


def write_records(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the ids of all texts, each closed by ``end_id``, in ascending order of document id.

    Returns the manifest: one row per data file with its place in the order (``part``), the names of
    data and index file in ``folder``, ``id_bytes`` of a token id, and how many records and tokens
    it has. Ids must be whole numbers. A null id comes first; a null text counts as empty; rows with
    equal ids are written one after the other. An empty table gives no files.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer_path)
        width = 2 if max(encode.tokenizer.get_vocab_size(), end_id) < 1 << 16 else 4
        kind, end = f"<u{width}", end_id.to_bytes(width, "little")
        stream, offsets, tokens = None, [0], 0
        for batch in batches:
            if stream is None and len(batch):
                data_name, stream = new_file(folder, ".tokens")
            for key, ids in zip(batch["id"], encode(batch["text"])):
                record = frame(struct.pack("<q", key) + ids.astype(kind).tobytes() + end)
                stream.write(record)
                offsets.append(offsets[-1] + len(record))
                tokens += len(ids) + 1
        if stream is not None:
            stream.close()
            index_name, index = new_file(folder, ".index")
            with index:
                index.write(np.array(offsets, "<u8").tobytes())
            yield pd.DataFrame([(TaskContext.get().partitionId(), data_name, index_name, width,
                                 len(offsets) - 1, tokens)],
                               columns=["part", "data", "index", "id_bytes", "records", "tokens"])

    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
                       F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange(parts_for(docs, FILE_BYTES), "id").sortWithinPartitions("id")
    return settled(ordered.mapInPandas(write, MANIFEST), "token-manifest")


def read_range(folder: str, data: str, offsets: np.ndarray) -> Iterator[bytes]:
    """The data of neighbouring records, given the offsets of each and of the end of the last."""
    store, path = storage(folder)
    with store.open_input_file(f"{path}/{data}") as file:
        low = 0
        while low < len(offsets) - 1:
            high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + READ_BYTES, "right")) - 1)
            block = file.read_at(int(offsets[high] - offsets[low]), int(offsets[low]))
            for a, b in zip(offsets[low:high] - offsets[low], offsets[low + 1:high + 1] - offsets[low]):
                yield unframe(block[a:b])
            low = high


def read_index(folder: str, index: str) -> np.ndarray:
    """The offsets of a data file's records and of its end."""
    store, path = storage(folder)
    with store.open_input_stream(f"{path}/{index}") as file:
        return np.frombuffer(file.read(), "<u8").astype(np.int64)


def record_summary(manifest: DataFrame, folder: str, id_col: str = "doc_id") -> DataFrame:
    """What the files hold: ``<id_col>, start, n_tokens, ids_crc32`` of every record.

    ``start`` counts the tokens of all records before it, over all files; ``ids_crc32`` is taken over
    the ids as little-endian 32-bit numbers.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in batch.itertuples():
                rows, start = [], int(part.before)
                for data in read_range(folder, part.data, read_index(folder, part.index)):
                    ids = np.frombuffer(data, f"<u{part.id_bytes}", offset=8)
                    key = struct.unpack("<q", data[:8])[0]
                    rows.append((key, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    start += len(ids)
                yield pd.DataFrame(rows, columns=["id", "start", "n_tokens", "ids_crc32"])

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.withColumn("before", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))
    spread = files.repartition(max(1, manifest.count()), "part")
    return (spread.mapInPandas(read, "id long, start long, n_tokens long, ids_crc32 long")
            .select(F.when(F.col("id") != NO_ID, F.col("id")).alias(id_col), "start", "n_tokens", "ids_crc32"))


def tokenize_to_files(docs: DataFrame, tokenizer_path: str, end_id: int, folder: str | None = None,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the records of all documents and describe them from the files; see the functions above."""
    folder = folder or new_work_dir(docs.sparkSession, "tokens")
    return record_summary(write_records(docs, folder, tokenizer_path, end_id, id_col, text_col), folder, id_col)
