"""Remove passages of text that occur more than once, by blockwise suffix comparison.

A byte goes if a string of ``length`` bytes around it starts at any other
place, in the same document or another.  Sorting all suffixes of a corpus at
once would need many times its size, so suffixes are named and compared in
steps that each hold one bucket:

1. A difference cover picks offsets of every text such that any two positions
   have, less than a period further on, two picked offsets.  The strings that
   start there get names (hashes), bucket by bucket; equal names are ties.
2. Only suffixes that run into a tied name can agree over the whole length.
   These few are named over that length and sorted, bucket by bucket.
3. Each block of documents learns which of its names occur again and cuts them.

A block sends each name once however often it holds it, so a passage that a
third of all documents share costs one entry per block, not one per copy.  The
answer is one bit per name: the block derives the names again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.expressions import full_text

#: Offsets modulo ``PERIOD`` whose differences cover every residue.
PERIOD = 133
COVER = (0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109)

#: Text bytes of a block, and names of a bucket, that one task holds.
BLOCK_BYTES = 8_000_000
BUCKET_NAMES = 1_000_000
#: Bytes hashed at a time within a block.
_PART_BYTES = 500_000

_BASE = 0x9E3779B97F4A7C15
_BLOCKS_SCHEMA = "block long, doc_ids array<long>, sizes array<long>, texts binary"
_NAMES_SCHEMA = "bucket long, block long, names binary, again binary"
_TIES_SCHEMA = "bucket long, block long, step int, repeated binary"
RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start:long,length:long>>, kept binary"


class _Powers:
    """Powers of the hash's base and of its inverse, modulo 2**64, as far as needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, "u8")

    def reach(self, n: int) -> None:
        if len(self.up) < n:
            grow = lambda base: np.multiply.accumulate(np.r_[np.ones(1, "u8"), np.full(n, base, "u8")])
            self.up, self.down = grow(_BASE), grow(pow(_BASE, -1, 2**64))


_POWERS = _Powers()
_LETTERS = np.random.default_rng(5).integers(1, 2**63, 256, dtype="u8") * np.uint64(2) + np.uint64(1)


class Part:
    """Some documents of a block as one run of bytes, with hashes of any of its strings."""

    def __init__(self, texts: list[bytes]) -> None:
        self.sizes = np.array([len(t) for t in texts], "i8")
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(texts), "u1")
        n = len(self.data)
        _POWERS.reach(n + 1)
        self.sums = np.zeros(n + 1, "u8")
        np.cumsum(_LETTERS[self.data] * _POWERS.up[:n], out=self.sums[1:])

    def names(self, at: np.ndarray, length: int) -> np.ndarray:
        """Hashes of the strings of ``length`` bytes that start at ``at``."""
        h = (self.sums[at + length] - self.sums[at]) * _POWERS.down[at]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(29))

    def sampled(self, length: int) -> np.ndarray:
        """Places that the difference cover picks and where ``length`` bytes follow in the document."""
        longest = int(self.sizes.max(initial=0))
        offsets = (np.arange(longest // PERIOD + 1)[:, None] * PERIOD + np.array(COVER)).ravel()
        counts = np.searchsorted(offsets, self.sizes - length, side="right")
        return np.concatenate([offsets[:c] + s for c, s in zip(counts, self.starts) if c] or [np.zeros(0, "i8")])

    def near(self, ties: np.ndarray, length: int) -> np.ndarray:
        """Places whose string of ``length`` bytes runs into a tie less than a period on."""
        n = len(self.data)
        step = np.zeros(n + 1, "i4")
        np.add.at(step, np.maximum(ties - PERIOD + 1, 0), 1)
        np.add.at(step, ties + 1, -1)
        return np.flatnonzero((np.cumsum(step[:n]) > 0) & self._fits(length))

    def _fits(self, length: int) -> np.ndarray:
        """Whether ``length`` bytes of the same document start at each place."""
        fits = np.ones(len(self.data), bool)
        for start, size in zip(self.starts, self.sizes):
            fits[start + max(size - length + 1, 0) : start + size] = False
        return fits

    def cut(self, repeated: np.ndarray, length: int) -> Iterator[tuple[int, list[tuple[int, int]], bytes]]:
        """Per document its size, removed runs and remaining bytes, given where repeated strings start."""
        n = len(self.data)
        step = np.zeros(n + 1, "i4")
        np.add.at(step, repeated, 1)
        np.add.at(step, repeated + length, -1)
        covered = np.cumsum(step[:n]) > 0
        for start, size in zip(self.starts, self.sizes):
            gone = covered[start : start + size]
            edges = np.flatnonzero(np.diff(np.r_[False, gone, False])).reshape(-1, 2)
            spans = [(int(a), int(b - a)) for a, b in edges]
            yield int(size), spans, self.data[start : start + size][~gone].tobytes()


def _parts(texts: list[bytes]) -> Iterator[tuple[int, Part]]:
    """Parts of a block with the number of their first document."""
    first = total = 0
    for i, t in enumerate(texts):
        total += len(t)
        if total >= _PART_BYTES or i == len(texts) - 1:
            yield first, Part(texts[first : i + 1])
            first, total = i + 1, 0


class _Known:
    """Fast membership in a set of names: a table of flags first, then a search."""

    def __init__(self, names: np.ndarray) -> None:
        self.names = np.sort(names)
        self.mask = np.uint64((1 << max(10, min(24, (8 * len(names)).bit_length()))) - 1)
        self.flags = np.zeros(int(self.mask) + 1, bool)
        self.flags[self.names & self.mask] = True

    def places(self, names: np.ndarray) -> np.ndarray:
        """Where in ``names`` known ones stand."""
        maybe = np.flatnonzero(self.flags[names & self.mask])
        if not len(maybe):
            return maybe
        found = np.searchsorted(self.names, names[maybe])
        return maybe[self.names[np.minimum(found, len(self.names) - 1)] == names[maybe]]


def _written(names: np.ndarray) -> bytes:
    """Sorted names as differences, byte plane by byte plane, whose high planes compress to nothing."""
    return np.diff(names, prepend=np.uint64(0)).view("u1").reshape(-1, 8).T.tobytes()


def _read(names: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(names, "u1").reshape(8, -1).T.copy().view("u8").ravel(), dtype="u8")


class _Buckets:
    """A block's distinct names, sorted and cut into ``n`` ranges."""

    def __init__(self, names: list[np.ndarray], n: int) -> None:
        self.names, self.counts = np.unique(np.concatenate([*names, np.zeros(0, "u8")]), return_counts=True)
        limits = np.array([(i << 64) // n for i in range(1, n)], "u8")
        self.edges = [0, *np.searchsorted(self.names, limits).tolist(), len(self.names)]

    def rows(self, block: int) -> pd.DataFrame:
        """One row per range: the names, and a bit for each that the block holds twice or more."""
        ranges = [(i, slice(a, b)) for i, (a, b) in enumerate(zip(self.edges[:-1], self.edges[1:])) if a < b]
        rows = [(i, block, _written(self.names[r]), np.packbits(self.counts[r] > 1).tobytes()) for i, r in ranges]
        return pd.DataFrame(rows, columns=["bucket", "block", "names", "again"])

    def repeated(self, answers: pd.DataFrame) -> _Known:
        """The names whose bit is set in the answers."""
        found = [np.zeros(0, "u8")]
        for bucket, bits in zip(answers["bucket"], answers["repeated"]):
            names = self.names[self.edges[bucket] : self.edges[bucket + 1]]
            found.append(names[np.unpackbits(np.frombuffer(bits, "u1"), count=len(names)).view(bool)])
        return _Known(np.concatenate(found))


def _ties(step: int):
    """For each block of one bucket a bit per name: whether it occurs again, there or in another block."""

    def ties(bucket: pd.DataFrame) -> pd.DataFrame:
        held = [_read(x) for x in bucket["names"]]
        again = [n[np.unpackbits(np.frombuffer(x, "u1"), count=len(n)).view(bool)] for n, x in zip(held, bucket["again"])]
        every = np.sort(np.concatenate(held))
        known = _Known(np.unique(np.concatenate([every[1:][every[1:] == every[:-1]], *again])))
        rows = []
        for number, block, names in zip(bucket["bucket"], bucket["block"], held):
            repeated = np.zeros(len(names), bool)
            repeated[known.places(names)] = True
            if repeated.any():
                rows.append((number, block, step, np.packbits(repeated).tobytes()))
        return pd.DataFrame(rows, columns=["bucket", "block", "step", "repeated"])

    return ties


def _blocks(texts: DataFrame) -> DataFrame:
    """Rows of up to about ``BLOCK_BYTES`` of text, compressed, as they lie in the input."""

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, compress = TaskContext.get().partitionId() << 32, zstandard.ZstdCompressor(level=5).compress
        held: list[tuple[int, bytes]] = []
        size = 0

        def row() -> pd.DataFrame:
            doc_ids, texts = zip(*held)
            sizes = [len(t) for t in texts]
            return pd.DataFrame({"block": [block], "doc_ids": [doc_ids], "sizes": [sizes], "texts": [compress(b"".join(texts))]})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"]):
                held.append((doc_id, text))
                size += len(text)
                if size >= BLOCK_BYTES:
                    yield row()
                    block, held, size = block + 1, [], 0
        if held:
            yield row()

    return texts.mapInPandas(gather, _BLOCKS_SCHEMA)


def _opened(block: pd.DataFrame) -> tuple[list[int], list[bytes]]:
    """Ids and texts of a block's documents."""
    row = block.iloc[0]
    texts, ends = zstandard.decompress(row["texts"]), np.cumsum(row["sizes"]).tolist()
    return list(row["doc_ids"]), [texts[a:b] for a, b in zip([0, *ends], ends)]


def find_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Cut every repeated string of ``length`` bytes from ``docs (doc_id, text)``.

    Returns per row ``doc_id``, ``n_bytes`` of the text as UTF-8, the removed
    ``spans`` (start and length in bytes, none touching) and the ``kept`` bytes
    in between, joined.  A null text is empty, and texts shorter than
    ``length`` stay whole.  Repeated rows are separate documents and so remove
    each other.  Other columns are ignored.

    ``length`` must exceed the cover's period.  Names are 64-bit hashes; only
    strings that already tie on a shorter name can be taken for equal wrongly,
    with a chance of about one in 2**64 per pair.
    """
    short = length - PERIOD + 1
    if short < 16:
        raise ValueError(f"length must be at least {PERIOD + 15}")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), full_text().cast("binary").alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    samples = int(total * len(COVER) / PERIOD)
    buckets = samples // BUCKET_NAMES + 1
    # Sample names only pick candidates, so they need no more bits than keep chance ties rare.
    spare = np.uint64(max(0, 64 - 14 - max(samples, 1).bit_length()))
    blocked = _blocks(texts).groupBy("block")

    def sample_names(part: Part) -> tuple[np.ndarray, np.ndarray]:
        at = part.sampled(short)
        return at, part.names(at, short) >> spare << spare

    def candidates(parts: list[Part], answers: pd.DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
        """Places that may start a repeated string, and its name, for each part."""
        sampled = [sample_names(p) for p in parts]
        known = _Buckets([n for _, n in sampled], buckets).repeated(answers[answers["step"] == 1])
        near = [p.near(at[known.places(names)], length) for p, (at, names) in zip(parts, sampled)]
        return [(at, p.names(at, length)) for p, at in zip(parts, near)]

    def name_samples(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        return _Buckets([sample_names(p)[1] for _, p in _parts(_opened(block)[1])], buckets).rows(key[0])

    def name_candidates(key: tuple, block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        parts = [p for _, p in _parts(_opened(block)[1])] if len(answers) else []
        return _Buckets([names for _, names in candidates(parts, answers)], buckets).rows(key[0])

    def cut(key: tuple, block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        doc_ids, texts = _opened(block)
        firsts, parts = zip(*_parts(texts))
        found = candidates(parts, answers)
        known = _Buckets([names for _, names in found], buckets).repeated(answers[answers["step"] == 2])
        rows = []
        for first, part, (at, names) in zip(firsts, parts, found):
            rows += [(doc_ids[first + i], *r) for i, r in enumerate(part.cut(at[known.places(names)], length))]
        return pd.DataFrame(rows, columns=["doc_id", "n_bytes", "spans", "kept"])

    ties = lambda named, step: named.groupBy("bucket").applyInPandas(_ties(step), _TIES_SCHEMA)
    first = ties(blocked.applyInPandas(name_samples, _NAMES_SCHEMA), 1)
    second = ties(blocked.cogroup(first.groupBy("block")).applyInPandas(name_candidates, _NAMES_SCHEMA), 2)
    return blocked.cogroup(first.union(second).groupBy("block")).applyInPandas(cut, RESULT_SCHEMA)


def without_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """The rows of ``docs`` with repeated passages cut from ``text``; emptied rows go.

    Bytes of a character that a cut splits are dropped, as are replacement
    characters (U+FFFD) of texts that were cut.  ``n_chars``, if there is one,
    follows the text.  Rows are matched by ``doc_id``, which must be unique;
    texts without a repeat are left as they are, null and empty ones too.
    """
    changed = find_repeats(docs, length).where("size(spans) > 0")
    cut = changed.select(F.col("doc_id").alias("id"), "kept")
    # Within a struct, columns of any name stay apart from those added here.
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
    valid = F.make_valid_utf8(F.col("kept").cast("string"))
    text = F.when(F.col("id").isNull(), F.col("doc.text")).otherwise(F.replace(valid, F.lit("\ufffd"), F.lit("")))
    out = whole.join(cut, F.col("doc.doc_id") == F.col("id"), "left").withColumn("text", text)
    changed_columns = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        changed_columns["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    columns = [changed_columns.get(c, F.col("doc")[c]).alias(c) for c in docs.columns]
    return out.where("id is null or length(trim(text)) > 0").select(*columns)
