"""Find near copies of documents by SimHash and covering locality-sensitive hashing.

A document's fingerprint has a bit set where more than half of its shingles'
hashes have it set, so documents with most shingles in common differ in few
bits.  To find all fingerprints within a radius of each other, every bit gets a
label, a non-zero vector of ``radius + 1`` bits, and every non-zero vector
gives a table, whose mask holds the bits with a label of odd overlap.  At most
``radius`` labels leave some vector orthogonal to all of them.  Its mask has
none of the bits that two such fingerprints differ in, so both fall into the
same bucket of that table: no pair within the radius is missed.

Members of a bucket are not compared pair by pair.  Two of them differ in two
bits at most if some value is within one bit of both, so each member names the
values within one bit of itself, flipping only bits that its tables leave open,
and members that name the same value are linked.  At most 65 can do so, however
many share the bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.components import components
from sensorlake.llm.expressions import full_text

BITS = 64
#: Differing bits up to which fingerprints are linked.
RADIUS = 2
SHINGLE_WORDS = 3
HASH_SEED = 42
#: Shingles whose bits are counted at once, which bounds the memory for long texts.
SHINGLES_AT_ONCE = 65_536
#: A fingerprint of more than one in so many documents is joined apart from the others.
HEAVY_SHARE = 256


def fingerprint(text: str, size: int = SHINGLE_WORDS) -> int:
    """SimHash of a text as a signed number; 0 without words.

    A-Z are lower-cased, words end at ASCII white space, and repeated shingles
    count each time.  A text of fewer words than a shingle is one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    runs = zip(*(islice(words, k, None) for k in range(min(size, len(words)))))
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(HASH_SEED))
    set_bits, n = np.zeros(BITS, "i8"), 0
    while len(some := np.fromiter(islice(hashes, SHINGLES_AT_ONCE), "<u8")):
        bits = np.unpackbits(some.view("u1").reshape(-1, BITS // 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype="i8")
        n += len(some)
    return int(np.packbits(2 * set_bits > n, bitorder="little").view("<i8")[0])


def fingerprinted(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every row of ``docs (doc_id, text)``."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": [fingerprint(t) for t in batch["text"]]})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), full_text().alias("text"))
    return texts.mapInPandas(sketch, "doc_id long, fingerprint long")


def covering_masks(radius: int = RADIUS, bits: int = BITS) -> list[int]:
    """One mask per table; for any ``radius`` bits, some mask has none of them."""
    last = 2 ** (radius + 1) - 1
    labels = [i % last + 1 for i in range(bits)]
    return [sum(1 << i for i, label in enumerate(labels) if (label & v).bit_count() % 2) for v in range(1, last + 1)]


def _long(bits: int) -> Column:
    """A literal of 64 bits as the signed number that Spark holds them in."""
    return F.lit(int(np.uint64(bits).astype("i8")))


def near_links(prints: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that join all of the distinct ``prints (fingerprint)`` within ``RADIUS`` bits.

    Fingerprints within the radius end up in one component; only such are linked.
    """
    one = F.col("fingerprint")
    tables = [
        F.struct(F.xxhash64(F.lit(t), one.bitwiseAND(_long(mask))).alias("bucket"), _long(2**BITS - 1 - mask).alias("open"))
        for t, mask in enumerate(covering_masks())
    ]
    placed = prints.select("fingerprint", F.inline(F.array(*tables)))
    shared = placed.groupBy("bucket").count().where("count > 1")
    members = placed.join(shared, "bucket", "left_semi").groupBy("fingerprint").agg(F.bit_or("open").alias("open"))
    flips = F.array(*(_long(1 << i) for i in range(BITS)))
    flipped = F.transform(F.filter(flips, lambda bit: F.col("open").bitwiseAND(bit) != 0), one.bitwiseXOR)
    named = members.select("fingerprint", F.explode(F.concat(F.array(one), flipped)).alias("value"))
    meeting = named.groupBy("value").agg(F.min("fingerprint").alias("a"), F.collect_list("fingerprint").alias("all"))
    return meeting.where(F.size("all") > 1).select("a", F.explode("all").alias("b")).where("a != b").distinct()


def linked_fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row of ``docs (doc_id, text)``.

    Documents are in one component if a chain of fingerprints joins them of
    which each differs from the next in at most ``RADIUS`` bits.  It is named
    by its smallest ``doc_id`` (null if none of its documents has an id).  Null
    and empty texts have the fingerprint 0, which is linked like any other.
    Every row comes back, repeated ones too; other columns are ignored.

    Needs a checkpoint folder.  Documents with equal fingerprints take part as
    one, so the work depends on the number of different ones.
    """
    marked = fingerprinted(docs).checkpoint()
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).checkpoint()
    classes = components(near_links(prints)).withColumnRenamed("id", "fingerprint")
    names = classes.join(prints, "fingerprint").groupBy("class_id").agg(F.min("first").alias("least"))
    named = prints.join(classes.join(names, "class_id"), "fingerprint", "left").select(
        "fingerprint", "n", F.when(F.col("class_id").isNull(), F.col("first")).otherwise(F.col("least")).alias("component_id")
    ).checkpoint()
    # A fingerprint that many documents share would all go to one task; there are at most HEAVY_SHARE such.
    total = marked.count()
    heavy = F.broadcast(named.where(F.col("n") * HEAVY_SHARE > total).drop("n"))
    others = marked.join(heavy, "fingerprint", "left_anti").join(named.drop("n"), "fingerprint")
    return marked.join(heavy, "fingerprint").unionByName(others).select("doc_id", "fingerprint", "component_id")
