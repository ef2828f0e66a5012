"""Pack documents into training sequences by harmonic packing.

A piece of ``n`` tokens belongs to the class ``k`` of the largest reciprocal
capacity ``capacity / k`` that holds it, and a sequence of class ``k`` takes
exactly ``k`` pieces.  Documents are cut so that their pieces nearly fill their
class.  Every worker fills its own sequences, so packing needs no shuffle and
padding does not depend on how the documents are dealt.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.expressions import full_text
from sensorlake.llm.token_ids import encoder, in_parts, read_tokenizer

PACKED_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)
ID_BYTES = 4


class HarmonicPacker:
    """Fills sequences of ``capacity`` tokens from one worker's documents.

    A piece is ``(doc_id, start, ids, doc_tokens)``; rows add the sequence and
    the offset in it.  At most one unfinished sequence per class is held.
    """

    def __init__(self, capacity: int, spare: int, first_sequence: int) -> None:
        self.capacity, self.spare, self.sequence = capacity, spare, first_sequence
        self.open: dict[int, list[tuple]] = {}

    def _rows(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            length = len(ids) // ID_BYTES
            yield doc_id, start, length, ids, doc_tokens, self.sequence, offset
            offset += length
        self.sequence += 1

    def _class_and_length(self, left: int) -> tuple[int, int]:
        """Class and length of the next piece of a document with ``left`` tokens to place.

        What is left stays whole if a sequence of such pieces wastes at most
        ``spare`` tokens; otherwise the next smaller class is filled exactly.
        """
        if left >= self.capacity:
            return 1, self.capacity
        k = self.capacity // left
        return (k, left) if self.capacity - k * left <= self.spare else (k + 1, self.capacity // (k + 1))

    def add(self, doc_id: int, ids: bytes) -> Iterator[tuple]:
        """Rows of the sequences that the document completes."""
        tokens = len(ids) // ID_BYTES
        start = 0
        while start < tokens:
            k, length = self._class_and_length(tokens - start)
            pieces = self.open.setdefault(k, [])
            pieces.append((doc_id, start, ids[start * ID_BYTES : (start + length) * ID_BYTES], tokens))
            start += length
            if len(pieces) == k:
                yield from self._rows(self.open.pop(k))

    def finish(self) -> Iterator[tuple]:
        """Rows of what is left: full sequences, then ones whose length is a power of two.

        Those lengths need no padding; at most one of each is made.
        """
        rest = [p for k in sorted(self.open) for p in self.open[k]]
        left = sum(len(p[2]) for p in rest) // ID_BYTES
        at = 0
        self.open = {}
        while left:
            room = min(self.capacity, 1 << (left.bit_length() - 1))
            left -= room
            pieces = []
            while room:
                doc_id, start, ids, tokens = rest[at]
                take = min(room, len(ids) // ID_BYTES)
                pieces.append((doc_id, start, ids[: take * ID_BYTES], tokens))
                if take * ID_BYTES == len(ids):
                    at += 1
                else:
                    rest[at] = (doc_id, start + take, ids[take * ID_BYTES :], tokens)
                room -= take
            yield from self._rows(pieces)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int = 1, capacity: int = 2048, spare: int = 48, plain: bool = False
) -> DataFrame:
    """Pieces of ``docs (doc_id, text)`` with their place in a sequence.

    Returns per piece ``doc_id``, ``start`` and ``length`` in the document's
    ids, the ``ids`` themselves (little-endian unsigned 32-bit), the document's
    ``doc_tokens``, ``sequence_id`` and ``offset`` there.  A document's ids end
    with ``end_id``, so a null or empty text is one token.  Repeated rows are
    packed each; other columns are ignored.  ``capacity`` is a power of two.
    With ``plain``, strings of special tokens in texts count as ordinary text.
    Sequence ids carry the partition's number: a task that runs again after a
    loss gives the same rows.
    """
    definition = read_tokenizer(tokenizer_path)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(definition).encode
        packer = HarmonicPacker(capacity, spare, TaskContext.get().partitionId() << 40)
        frame = lambda rows: pd.DataFrame(rows, columns=[c.split()[0] for c in PACKED_SCHEMA.split(", ")])
        for batch in batches:
            texts, doc_ids = batch["text"].tolist(), batch["doc_id"].tolist()
            for part in in_parts([len(t) for t in texts]):
                yield frame([r for d, t in zip(doc_ids[part], texts[part]) for r in packer.add(d, encode(t, end_id, plain))])
        yield frame(list(packer.finish()))

    return docs.select("doc_id", full_text().alias("text")).mapInPandas(pack, PACKED_SCHEMA)
