"""SimHash components against a comparison of all pairs, on made-up texts."""

from __future__ import annotations

import random
import re
from itertools import combinations

import xxhash
from pyspark.sql import functions as F

from sensorlake.llm import simhash
from sensorlake.session import checkpoint_root


def plain_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_masks_cover_all_pairs_of_bits():
    masks = simhash.covering_masks()
    assert len(masks) == 7
    assert all(any(not mask & (1 << i | 1 << j) for mask in masks) for i, j in combinations(range(64), 2))


def test_components_match_all_pairs(spark):
    checkpoint_root(spark)
    rng = random.Random(5)
    base = [f"w{rng.randrange(400)}" for _ in range(300)]
    texts = [None, "", " \n", "One", "one", "ÄÖ x", "a b c", " ".join(base), " ".join(base).upper(), "long " * 100_000]
    for _ in range(150):
        copy = list(base)
        for _ in range(rng.randrange(1, 4)):
            copy[rng.randrange(len(copy))] = "edited"
        texts.append(" ".join(copy))
    rows = [(1000 - i, t) for i, t in enumerate(texts)] + [(None, "one"), (None, "without an id"), (7, "one"), (7, "one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit("clash"))
    got = sorted(map(tuple, simhash.linked_fingerprints(docs).collect()), key=repr)

    prints = [plain_fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= 2 and group[i] != group[j]:
            group = [group[i] if g == group[j] else g for g in group]
    names = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    signed = lambda x: x - 2**64 if x >> 63 else x
    assert got == sorted(((r[0], signed(p), names[g]) for r, p, g in zip(rows, prints, group)), key=repr)
    # The edited copies differ in few bits, so that links and chains of them are really tested.
    assert 1 < len({g for g in group}) < len(set(prints))


def test_empty_table(spark):
    checkpoint_root(spark)
    assert simhash.linked_fingerprints(spark.createDataFrame([], "doc_id long, text string")).collect() == []
