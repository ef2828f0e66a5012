"""Token id files: every document compressed on its own with a shared dictionary.

A folder holds ``dictionary`` and files ``part-00000.ids`` and so on, in
ascending order of ``doc_id``.  A file is

- the magic bytes, and the dictionary's SHA-256 (32 bytes);
- the documents' ids, each document one zstandard frame;
- the index: ``doc_id``, offset and number of ids of every document, as three
  arrays of 8-byte integers;
- the number of documents and the index's offset, as 8-byte integers.

All numbers are little-endian.  Short documents compress well because the
dictionary is trained on id arrays, and one document is read with its own bytes
and the index alone.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow.fs as pafs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.llm.expressions import full_text
from sensorlake.llm.token_ids import encoder, in_parts, read_tokenizer

MAGIC = b"TOKENIDS"
_FOOTER = struct.Struct("<qq")
SHARD_SCHEMA = "part long, name string, n_docs long, n_ids long"
READ_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

#: Documents that the dictionary is trained on, the characters read of each, and its largest size in bytes.
TRAINING_DOCUMENTS = 1000
TRAINING_CHARACTERS = 20_000
DICTIONARY_BYTES = 65_536
#: Pieces in which arrays are handed to the trainer, their least number and least total size.
_PIECE_BYTES, _LEAST_PIECES, _LEAST_BYTES = 4096, 100, 20_000


def id_type(vocabulary: int) -> str:
    """Smallest unsigned type for ids below ``vocabulary``."""
    return "<u2" if vocabulary <= 65_536 else "<u4"


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary from serialized id arrays, about a tenth of their size; empty if there are none.

    The trainer refuses small input, so few samples are handed to it several times.
    """
    pieces = [s[i : i + _PIECE_BYTES] for s in samples for i in range(0, len(s), _PIECE_BYTES)]
    if not pieces:
        return b""
    total = sum(map(len, pieces))
    times = max(-(-_LEAST_PIECES // len(pieces)), -(-_LEAST_BYTES // total))
    return zstandard.train_dictionary(min(DICTIONARY_BYTES, max(1024, total // 10)), pieces * times).as_bytes()


class IdFileWriter:
    """Writes one file document by document; only the index stays in memory."""

    def __init__(self, out, dictionary: bytes) -> None:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        self._compress = zstandard.ZstdCompressor(level=3, dict_data=shared).compress
        self.out, self.at = out, 0
        self.doc_ids, self.offsets, self.sizes = array("q"), array("q"), array("q")
        self._write(MAGIC + hashlib.sha256(dictionary).digest())

    def _write(self, data: bytes) -> None:
        self.out.write(data)
        self.at += len(data)

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        """Write the next document; ids ascend."""
        self.doc_ids.append(doc_id)
        self.offsets.append(self.at)
        self.sizes.append(len(ids))
        self._write(self._compress(ids.tobytes()))

    def finish(self) -> None:
        """Write the index."""
        end = self.at
        for column in (self.doc_ids, self.offsets, self.sizes):
            self._write(np.array(column, "<i8").tobytes())
        self._write(_FOOTER.pack(len(self.doc_ids), end))


class IdFile:
    """Reads documents of one file, given its bytes or a seekable file."""

    def __init__(self, source, dictionary: bytes, dtype: str) -> None:
        self.source, self.dtype = source, dtype
        source.seek(0, 2)
        end = source.tell()
        source.seek(0)
        if source.read(len(MAGIC)) != MAGIC or source.read(32) != hashlib.sha256(dictionary).digest():
            raise ValueError("not a token id file of this dictionary")
        source.seek(end - _FOOTER.size)
        n, self.end = _FOOTER.unpack(source.read(_FOOTER.size))
        source.seek(self.end)
        self.doc_ids, self.offsets, self.sizes = np.frombuffer(source.read(24 * n), "<i8").reshape(3, n)
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        self._decompress = zstandard.ZstdDecompressor(dict_data=shared).decompress

    def ids(self, i: int) -> np.ndarray:
        """Ids of the file's document number ``i``, from its own bytes only."""
        stop = self.offsets[i + 1] if i + 1 < len(self.offsets) else self.end
        self.source.seek(int(self.offsets[i]))
        return np.frombuffer(self._decompress(self.source.read(int(stop - self.offsets[i]))), self.dtype)


def _folder(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def write_id_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 1, plain: bool = False
) -> DataFrame:
    """Write the ids of ``docs (doc_id, text)`` to the new folder ``path``; one row per file.

    ``path`` lies in storage that all workers share.  A document's ids end with
    ``end_id``; a null or empty text has that id only; rows with equal
    ``doc_id`` are written each.  Other columns are ignored.  A file appears
    under its name only when it is whole, so a task can run again after a loss.
    With ``plain``, strings of special tokens in texts count as ordinary text.
    The dictionary is trained on ``TRAINING_DOCUMENTS`` documents, chosen by
    the hash of their id, of which it sees ``TRAINING_CHARACTERS`` at most.
    """
    definition = read_tokenizer(tokenizer_path)
    encode = encoder(definition).encode
    dtype = id_type(encoder(definition).vocabulary)
    texts = docs.select("doc_id", full_text().alias("text"))
    sampled = texts.select("doc_id", F.left("text", F.lit(TRAINING_CHARACTERS)).alias("text"))
    chosen = sampled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    narrow = lambda ids: np.frombuffer(ids, "<u4").astype(dtype)
    dictionary = train_dictionary([narrow(encode(r["text"], end_id, plain)).tobytes() for r in chosen.toLocalIterator()])
    files, folder = _folder(path)
    files.create_dir(folder, recursive=True)
    with files.open_output_stream(f"{folder}/dictionary") as f:
        f.write(dictionary)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, encode = TaskContext.get().partitionId(), encoder(definition).encode
        first = next((b for b in batches if len(b)), None)
        if first is None:
            return
        files, folder = _folder(path)
        name = f"part-{part:05d}.ids"
        draft = f"{folder}/_{uuid.uuid4().hex}"
        with files.open_output_stream(draft, buffer_size=1 << 20) as f:
            file = IdFileWriter(f, dictionary)
            for batch in chain([first], batches):
                for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"]):
                    file.add(doc_id, narrow(encode(text, end_id, plain)))
            file.finish()
        files.move(draft, f"{folder}/{name}")
        yield pd.DataFrame({"part": [part], "name": [name], "n_docs": [len(file.sizes)], "n_ids": [sum(file.sizes)]})

    shards = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInPandas(write, SHARD_SCHEMA)
    shards.write.parquet(f"{path}/_files")
    return docs.sparkSession.read.parquet(f"{path}/_files")


def read_id_files(spark: SparkSession, path: str, tokenizer_path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids`` of every document in a folder.

    ``start`` counts the ids of all documents before it, and ``ids`` are
    little-endian unsigned 32-bit numbers.  Each task reads whole files.
    """
    dtype = id_type(encoder(read_tokenizer(tokenizer_path)).vocabulary)
    shards = spark.read.parquet(f"{path}/_files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = shards.withColumn("first", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, folder = _folder(path)
        with files.open_input_stream(f"{folder}/dictionary") as f:
            dictionary = f.read()
        for batch in batches:
            for name, first in zip(batch["name"], batch["first"]):
                with files.open_input_file(f"{folder}/{name}") as source:
                    file = IdFile(source, dictionary, dtype)
                    starts = first + np.cumsum(file.sizes) - file.sizes
                    for part in in_parts(file.sizes.tolist()):
                        rows = range(len(file.sizes))[part]
                        yield pd.DataFrame(
                            {
                                "doc_id": file.doc_ids[part],
                                "start": starts[part],
                                "n_tokens": file.sizes[part],
                                "ids": [file.ids(i).astype("<u4").tobytes() for i in rows],
                            }
                        )

    return placed.repartition(max(spark.sparkContext.defaultParallelism, 1) * 4, "part").mapInPandas(read, READ_SCHEMA)
