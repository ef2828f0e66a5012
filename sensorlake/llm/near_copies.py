"""Find near copies of documents by order MinHash and banded alignment.

A document is the sequence of its five-word shingles, each with a number that
tells repeats apart.  A sketch takes the few shingles with the smallest hash
and keeps the order in which they stand in the text, so two documents share a
sketch if the same passages follow each other, which is what a small edit
distance means.  Documents that share one of several sketches are candidates;
each is aligned with the hub of the sketch's bucket, the document that shares
most sketches with others, as an original does with its edited copies.

Exact copies are set aside first: one document per text takes part, and its
copies get its class.  A bucket's members meet its hub, not each other.  Those
that are no near copies of the hub choose another hub among themselves, and so
on, until a bucket's hub finds no near copy.  So the pairs compared grow with
the number of documents in a bucket, not with its square.

A hub can miss near copies that its bucket's other members have in each other.
So the documents of every bucket that still holds several classes are searched
for all near copies among them.  At least ``least`` of a document's words stand
in shingles that it shares with a near copy.  Without its rarest shared
shingles it falls short of that, so near copies always have one of these in
common, and only documents that do are aligned.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.components import components
from sensorlake.llm.expressions import full_text

SHINGLE_WORDS = 5
SKETCHES = 16
#: Shingles of one sketch.
SKETCH_SHINGLES = 3
#: Pairs that share one copy of their hub's shingles.
PAIRS_PER_HUB_COPY = 256

_mix_seeds = np.random.default_rng(11).integers(1, 2**63, SKETCHES, dtype="u8")


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def labelled_shingles(text: str, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of the text's shingles in order, equal ones told apart by their count so far.

    A text of fewer words than a shingle is one shingle; without words it has none.
    """
    words = np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), "u8")
    if not len(words):
        return words
    n = max(len(words) - size + 1, 1)
    shingles = np.zeros(n, "u8")
    for i in range(min(size, len(words))):
        shingles = _mixed(shingles * np.uint64(3) + words[i : i + n])
    order = np.argsort(shingles, kind="stable")
    ranked = shingles[order]
    first = np.r_[True, ranked[1:] != ranked[:-1]]
    if first.all():
        return shingles
    at = np.arange(n)
    seen = np.empty(n, "u8")
    seen[order] = at - np.maximum.accumulate(np.where(first, at, 0))
    # First occurrences keep their hash, so a text with repeats still shares them with one without.
    return np.where(seen > 0, _mixed(shingles + seen * np.uint64(0x9E3779B97F4A7C15)), shingles)


def sketches(shingles: np.ndarray) -> list[int]:
    """Order MinHash sketches, as signed numbers that differ from one sketch to the next."""
    if not len(shingles):
        return []
    # Very long texts take one sketch at a time, which bounds the memory.
    step = max(1, min(SKETCHES, 2_000_000 // len(shingles)))
    out = []
    for seeds in (_mix_seeds[i : i + step, None] for i in range(0, SKETCHES, step)):
        h = _mixed(shingles ^ seeds)
        if len(shingles) > SKETCH_SHINGLES:
            h = np.take_along_axis(h, np.sort(np.argpartition(h, SKETCH_SHINGLES, axis=1)[:, :SKETCH_SHINGLES]), axis=1)
        name = seeds[:, 0]
        for k in range(h.shape[1]):
            name = _mixed(name * np.uint64(3) + h[:, k])
        out += name.view("i8").tolist()
    return out


def _longest_rise(j: np.ndarray) -> np.ndarray:
    """Positions of a longest rising subsequence of ``j``."""
    ends: list[int] = []
    at: list[int] = []
    before = np.empty(len(j), "i8")
    for k, x in enumerate(j.tolist()):
        n = bisect_left(ends, x)
        before[k] = at[n - 1] if n else -1
        ends[n : n + 1], at[n : n + 1] = [x], [k]
    chain = [at[-1]]
    while before[chain[-1]] >= 0:
        chain.append(int(before[chain[-1]]))
    return np.array(chain[::-1])


def _covered(at: np.ndarray, size: int = SHINGLE_WORDS) -> int:
    """Words that the shingles at the rising positions ``at`` cover."""
    return size + int(np.minimum(np.diff(at), size).sum()) if len(at) else 0


def similarity(a: np.ndarray, b: np.ndarray, least: float, size: int = SHINGLE_WORDS) -> float:
    """Edit similarity of two texts given by their shingles: the share of the longer one's words that align.

    Shingles that stand in both texts in the same order are aligned inside a
    band around the diagonal, and every word that such a shingle covers counts.
    So a changed word costs one word, not all shingles that hold it.  The band
    is as wide as texts with a similarity of ``least`` can be shifted by.  Pairs
    that cannot reach ``least`` in any order get 0 without an alignment.
    """
    longest = max(len(a), len(b)) + size - 1
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if size * len(i) < least * longest or min(len(a), len(b)) + size - 1 < least * longest:
        return 0.0
    near = np.abs(i - j) <= (1 - least) * longest + 1
    order = np.argsort(i[near])
    i, j = i[near][order], j[near][order]
    if len(i) == 0:
        return 0.0
    if not (np.diff(j) > 0).all():
        rise = _longest_rise(j)
        i, j = i[rise], j[rise]
    return min(_covered(i, size), _covered(j, size)) / longest


def _sketched(texts: DataFrame) -> DataFrame:
    """``texts`` as ``(doc_id, digest, buckets)``."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            buckets = [sketches(labelled_shingles(t)) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "digest": batch["digest"], "buckets": buckets})

    return texts.withColumn("digest", F.md5("text")).mapInPandas(sketch, "doc_id long, digest string, buckets array<long>")


def _sequences(texts: DataFrame) -> DataFrame:
    """``texts`` as ``(doc_id, shingles)``, eight bytes per shingle."""

    def shingled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            shingles = [labelled_shingles(t).tobytes() for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "shingles": shingles})

    return texts.select("doc_id", "text").mapInPandas(shingled, "doc_id long, shingles binary")


def _linked(pairs: DataFrame, sequences: DataFrame, least: float) -> DataFrame:
    """Those of the ``pairs (a, b, part)`` that are near copies.

    A hub ``b`` of many pairs is copied for each ``part`` of them, so that
    several tasks share its pairs.
    """

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        read = lambda x: np.frombuffer(x, "u8")
        for batch in batches:
            near = [similarity(read(x), read(y), least) >= least for x, y in zip(batch["left"], batch["right"])]
            yield batch.loc[near, ["a", "b"]]

    hubs = pairs.select("b", "part").distinct().join(sequences.toDF("b", "right"), "b")
    return pairs.join(sequences.toDF("a", "left"), "a").join(hubs, ["b", "part"]).mapInPandas(align, "a long, b long")


def rarest_shared(order: np.ndarray, at: np.ndarray, words: int, least: float) -> np.ndarray:
    """The first of a document's shared shingles in ``order``, as few as leave the others short of ``least`` of its words.

    ``order`` lists the shingles from the rarest to the most common one and ``at``
    holds their positions.  Without any if all of them together fall short.
    """
    enough = lambda k: _covered(np.sort(at[order[k:]])) / words >= least
    return order[: bisect_left(range(len(order) + 1), True, key=lambda k: not enough(k))]


def _search_keys(docs: DataFrame, sequences: DataFrame, least: float) -> DataFrame:
    """``(shingle, doc_id, class_id, words)``: the rarest shingles that ``docs (doc_id, class_id)`` share with other classes."""

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc, name, shingles in zip(batch["doc_id"], batch["class_id"], batch["shingles"]):
                h = np.frombuffer(shingles, "i8")
                yield pd.DataFrame({"shingle": h, "at": np.arange(len(h), dtype="i4"), "doc_id": doc, "class_id": name})

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared = batch.column("shared")
            n, shingle, at = (shared.flatten().field(k).to_numpy() for k in range(3))
            ends = np.cumsum(shared.value_lengths().to_numpy())
            picked, rows = [], []
            for row, (start, end, words) in enumerate(zip(np.r_[0, ends], ends, batch.column("words").to_pylist())):
                order = np.lexsort((shingle[start:end], n[start:end]))
                keys = shingle[start:end][rarest_shared(order, at[start:end], words, least)]
                picked.append(keys)
                rows.append(np.full(len(keys), row))
            if rows:
                docs = batch.select(["doc_id", "class_id", "words"]).take(pa.array(np.concatenate(rows)))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(picked)), *docs.columns], ["shingle", *docs.schema.names])

    texts = docs.join(sequences, "doc_id")
    words = (F.octet_length("shingles") / 8 + SHINGLE_WORDS - 1).cast("long").alias("words")
    sized = texts.select("doc_id", "class_id", words).checkpoint()
    postings = texts.mapInPandas(spread, "shingle long, at int, doc_id long, class_id long")
    held = postings.groupBy("shingle").agg(F.count("*").alias("n"), F.min("class_id").alias("low"), F.max("class_id").alias("high"))
    shared = postings.drop("class_id").join(held.where("low != high").select("shingle", "n"), "shingle")
    lists = shared.groupBy("doc_id").agg(F.collect_list(F.struct("n", "shingle", "at")).alias("shared"))
    return lists.join(sized, "doc_id").mapInArrow(choose, "shingle long, doc_id long, class_id long, words long")


def _links_between(docs: DataFrame, sequences: DataFrame, least: float) -> DataFrame:
    """Links ``(a, b)`` between the classes of ``docs (doc_id, class_id)`` that hold near copies of each other.

    One link is enough to join two classes, so a 32nd of their pairs is aligned
    first, and the rest follows only if none of these are near copies.
    """
    keys = _search_keys(docs, sequences, least).checkpoint()
    # Classes meet before their documents do, so that the many documents of one class never meet each other.
    classes = keys.select("shingle", "class_id").distinct()
    met = classes.toDF("shingle", "class_a").join(classes.toDF("shingle", "class_b"), "shingle").where("class_a < class_b")
    both = ["class_a", "class_b"]
    side = lambda x: met.join(keys.toDF("shingle", x, f"class_{x}", f"words_{x}"), ["shingle", f"class_{x}"]).select(*both, x, f"words_{x}").distinct()
    alike = F.least("words_a", "words_b") / F.greatest("words_a", "words_b") >= least
    part = F.pmod(F.xxhash64("a", "b"), F.lit(32)).alias("part")
    pairs = side("a").join(side("b"), both).where(alike).select(*both, "a", "b", part).checkpoint()
    first = _linked(pairs.where("part = 0").select("a", "b", "part"), sequences, least).checkpoint()
    joined = pairs.join(first, ["a", "b"], "left_semi").select(*both).distinct()
    others = pairs.where("part > 0").join(joined, both, "left_anti").select("a", "b", "part")
    return first.union(_linked(others, sequences, least))


def near_links(members: DataFrame, sequences: DataFrame, least: float) -> DataFrame:
    """Links ``(a, b)`` that join all near copies among ``members (bucket, doc_id)`` into classes.

    Near copies that share a bucket are always joined, by a link or a chain of links.
    """
    classes = components(_hub_links(members, sequences, least))
    placed = members.join(classes.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn("class_id", F.coalesce("class_id", "doc_id"))
    mixed = placed.groupBy("bucket").agg((F.min("class_id") != F.max("class_id")).alias("mixed")).where("mixed")
    docs = placed.join(mixed, "bucket", "left_semi").select("doc_id", "class_id").distinct().checkpoint()
    return classes.toDF("a", "b").union(_links_between(docs, sequences, least))


def _hub_links(members: DataFrame, sequences: DataFrame, least: float) -> DataFrame:
    """Links ``(a, b)`` between near copies among ``members (bucket, doc_id)`` and the hubs of their buckets.

    In each round, every member is aligned with its bucket's hub, the member
    with most company in all of its buckets.  Hubs and the members linked to
    them leave the bucket.  A bucket is done once its hub is linked to nobody.
    """
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n"))
    degrees = members.join(sizes, "bucket").groupBy("doc_id").agg(F.sum("n").alias("degree"))
    members = members.join(degrees, "doc_id").checkpoint()
    links = None
    while True:
        hub = F.max(F.struct("degree", "doc_id"))["doc_id"].alias("hub")
        hubs = members.groupBy("bucket").agg(hub, F.count("*").alias("n")).where("n > 1")
        part = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("n") / PAIRS_PER_HUB_COPY)).alias("part")
        met = members.join(hubs, "bucket").where("doc_id != hub").withColumn("part", part).checkpoint()
        pairs = met.groupBy(F.col("doc_id").alias("a"), F.col("hub").alias("b")).agg(F.min("part").alias("part"))
        found = _linked(pairs, sequences, least).checkpoint()
        links = found if links is None else links.union(found)
        if found.isEmpty():
            return links
        ends = found.toDF("doc_id", "hub")
        active = met.join(ends, ["doc_id", "hub"], "left_semi").select("bucket").distinct()
        members = (
            met.join(ends, ["doc_id", "hub"], "left_anti")
            .join(active, "bucket", "left_semi")
            .select("bucket", "doc_id", "degree")
        )


def near_copy_classes(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``doc_id`` and ``class_id`` of every row of ``docs (doc_id, text)``.

    Documents are in one class if a chain of near copies joins them; the class
    is named by its smallest ``doc_id``.  In near copies, at least ``least`` of
    the longer text's words stand in shared five-word shingles in the same
    order.  Equal texts are always in one class, null and empty ones too.  Other
    columns are ignored, and rows with equal ids get one class if their texts
    are equal.

    Needs a checkpoint folder.  Only sketches, and the shingles of candidates,
    are kept between the steps.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), full_text().alias("text"))
    sketched = _sketched(texts).checkpoint()
    firsts = sketched.groupBy("digest").agg(F.min_by("buckets", "doc_id").alias("buckets"), F.min("doc_id").alias("doc_id"))
    members = firsts.select(F.explode("buckets").alias("bucket"), "doc_id")
    shared = members.groupBy("bucket").count().where("count > 1")
    members = members.join(shared, "bucket", "left_semi").checkpoint()
    candidates = members.select("doc_id").distinct()
    sequences = _sequences(texts.join(candidates, "doc_id", "left_semi")).dropDuplicates(["doc_id"]).checkpoint()
    classes = components(near_links(members, sequences, least))
    of_text = (
        firsts.select("digest", "doc_id")
        .join(classes.withColumnRenamed("id", "doc_id"), "doc_id", "left")
        .select("digest", F.coalesce("class_id", "doc_id").alias("class_id"))
    )
    return sketched.select("doc_id", "digest").join(of_text, "digest").select("doc_id", "class_id")
