"""Token ids in compressed files from which single documents can be read.

A file holds one independent zstandard frame for each document, in ascending
order of the document's id, then two frames that plain zstandard readers skip:

* the document ids in frame order, as an Arrow stream;
* the seek table: compressed size, plain size and checksum of every frame (the
  low half of the XXH64 of its plain bytes), then the number of frames, a flag
  byte and a closing mark. This is zstandard's published seekable format.

A reader takes the two tables from the end of the file, then fetches, checks
and decompresses the frames of the documents it was asked for and no others.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.files import locate, new_file
from touchline.llm.tokens import encode_column

SKIPPED, SEEK_TABLE, SEEKABLE, CHECKSUMS = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1, 0x80
ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])


def _checksum(plain: bytes) -> int:
    return xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF


def write_frames(out, documents: Iterable[tuple[pa.Array, Iterable[bytes]]]) -> int:
    """Write (ids, contents) blocks to ``out``; returns the number of documents."""
    pack, table, ids = zstandard.ZstdCompressor(level=3), [], []
    for block_ids, contents in documents:
        ids.append(block_ids)
        for plain in contents:
            frame = pack.compress(plain)
            out.write(frame)
            table.append((len(frame), len(plain), _checksum(plain)))
    sink = pa.BufferOutputStream()
    names = pa.table({"id": pa.chunked_array(ids)})
    with pa.ipc.new_stream(sink, names.schema) as stream:
        stream.write_table(names)
    index = sink.getvalue().to_pybytes()
    out.write(struct.pack("<II", SKIPPED, len(index)) + index)
    table.append((8 + len(index), 0, _checksum(b"")))
    entries = np.array(table, ENTRY).tobytes()
    out.write(struct.pack("<II", SEEK_TABLE, len(entries) + 9) + entries + struct.pack("<IBI", len(table), CHECKSUMS, SEEKABLE))
    return len(table) - 1


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, uri: str):
        store, path = locate(uri)
        self.source, self.uri = store.open_input_file(path), uri
        size = self.source.size()
        frames, flags, mark = struct.unpack("<IBI", self.source.read_at(9, size - 9))
        if mark != SEEKABLE or not flags & CHECKSUMS:
            raise ValueError(f"{uri} has no seek table with checksums")
        entries = self.source.read_at(frames * ENTRY.itemsize, size - 9 - frames * ENTRY.itemsize)
        self.table = np.frombuffer(entries, ENTRY)
        self.at = np.concatenate([[0], np.cumsum(self.table["packed"], dtype=np.int64)])
        index = self.source.read_at(int(self.table["packed"][-1]) - 8, int(self.at[-2]) + 8)
        self.ids = pa.ipc.open_stream(index).read_all()["id"].combine_chunks()
        self.unpack = zstandard.ZstdDecompressor()

    def read(self, frame: int) -> bytes:
        """The content of one document; raises if its checksum differs."""
        packed = self.source.read_at(int(self.table["packed"][frame]), int(self.at[frame]))
        plain = self.unpack.decompress(packed, max_output_size=int(self.table["plain"][frame]))
        if _checksum(plain) != self.table["checksum"][frame]:
            raise ValueError(f"frame {frame} of {self.uri} is damaged")
        return plain


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    ordered: bool = True,
) -> None:
    """Encode whole texts and write them to ``folder`` in ascending order of ``id_col``.

    Every task writes one file of a range of ids, so the files follow each
    other in order. ``folder/manifest`` lists them with their token counts. A
    null text has no tokens but the end id. Rows without an id come first;
    repeated ids are written as often as they occur. No rows: no files. With
    ``ordered`` off, documents stay in the order in which they are read, which
    saves the shuffle of all texts.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, size = TaskContext.get().partitionId(), 0
        batches = (b for b in batches if b.num_rows)
        first = next(batches, None)
        if first is None:
            return

        def blocks():
            nonlocal size
            for batch in chain([first], batches):
                ids = encode_column(batch.column(1), tokenizer, end_id)
                contents = ids.to_pylist()
                size += sum(map(len, contents)) // 4
                yield batch.column(0), contents

        with new_file(f"{folder}/{part:08d}.ids.zst") as out:
            documents = write_frames(out, blocks())
        yield pa.RecordBatch.from_pydict({"part": [part], "documents": [documents], "tokens": [size]})

    texts = docs.select(F.col(id_col), F.col(text_col))
    if ordered:
        texts = texts.repartitionByRange(id_col).sortWithinPartitions(id_col)
    texts.mapInArrow(write, "part long, documents long, tokens long").write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str, ids: list | None = None) -> DataFrame:
    """The documents of ``folder``, or only those named in ``ids``.

    Returns id, start (tokens of all documents before it), n_tokens and tokens
    (bytes of little-endian unsigned 32-bit integers).
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = manifest.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))
    wanted = None if ids is None else set(ids)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                file = TokenFile(f"{folder}/{part:08d}.ids.zst")
                sizes = file.table["plain"][:-1].astype(np.int64) // 4
                starts = start + np.cumsum(sizes) - sizes
                names = file.ids.to_pylist()
                frames = [k for k, name in enumerate(names) if wanted is None or name in wanted]
                for k in range(0, len(frames), 1000):
                    some = frames[k : k + 1000]
                    yield pa.RecordBatch.from_arrays(
                        [file.ids.take(pa.array(some)), pa.array(starts[some]), pa.array(sizes[some]), pa.array([file.read(f) for f in some], pa.binary())],
                        ["id", "start", "n_tokens", "tokens"],
                    )

    files = max(1, manifest.count())
    return parts.repartition(files, "part").mapInArrow(read, "id long, start long, n_tokens long, tokens binary")
