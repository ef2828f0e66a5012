"""Merkle manifests against plain recursive trees, on made-up rows."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from sensorlake.llm import merkle
from sensorlake.session import checkpoint_root

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(row) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and per leaf the neighbours' hashes from the leaf up."""
    if len(leaves) <= 1:
        return leaves[0], [[]]
    runs = [leaves[i : i + 8] for i in range(0, len(leaves), 8)]
    root, above = tree([digest("".join(run)) for run in runs])
    return root, [run[:i] + run[i + 1 :] + up for run, up in zip(runs, above) for i in range(len(run))]


def expected(rows) -> list[tuple]:
    order = lambda r: (r[0] is not None, r[0] or 0, leaf(r))
    by_lang = {}
    for row in sorted(rows, key=order):
        by_lang.setdefault(row[2], []).append(row)
    langs = sorted(by_lang, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: tree([leaf(r) for r in by_lang[lang]]) for lang in langs}
    root, tops = tree([trees[lang][0] for lang in langs])
    return [
        (row[0], leaf(row), trees[lang][0], root, digest("".join(path + top)))
        for lang, top in zip(langs, tops)
        for row, path in zip(by_lang[lang], trees[lang][1])
    ]


def proved(spark, rows):
    checkpoint_root(spark)
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("tree", F.lit("a clashing name"))
    return merkle.prove(docs, copy=F.when(F.col("doc_id") == 3, merkle.document_leaf(F.lit("another text"))))


def check(spark, rows):
    found = proved(spark, rows)
    digests = found.select("doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("proof")))
    assert sorted(map(tuple, digests.collect()), key=repr) == sorted(expected(rows), key=repr)
    passes = merkle.folded(F.coalesce("copy", "leaf"), F.col("proof")) == F.col("root")
    assert {(r[0] == 3, r[1]) for r in found.select("doc_id", passes).collect()} <= {(True, False), (False, True)}


def test_odd_rows_and_several_languages(spark):
    rows = [(i, "web", "en", 4, f"t {i}") for i in range(75)]
    rows += [(None, None, None, None, None), (2, "", None, 0, ""), (2, "", None, 0, ""), (2, "x", None, 0, "ä\n")]
    rows += [(9, "lone", "zz", 1, "Ω" * 50_000), (10, "lone", "Zz", 1, "-")]
    check(spark, rows)


def test_trees_of_several_blocks(spark):
    rows = [(i * 3, "s", "de" if i % 9 else "fr", i, "same") for i in range(5 * merkle.BLOCK // 4)]
    check(spark, rows)


def test_one_row_and_none(spark):
    check(spark, [(3, "a", "en", 1, "b")])
    assert proved(spark, []).collect() == []
