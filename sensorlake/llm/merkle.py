"""A Merkle manifest of a dataset: one hash that vouches for every row, and proofs for single rows.

Leaves are hashes of rows.  The rows of each language form a tree in which
eight neighbours at a time are hashed together until one hash remains; the
trees' hashes form the top tree in the same way.  Whoever holds the root can
check a row with its proof, the hashes beside its path to the root.

All rows are proved at once.  Each tree is cut into blocks of ``BLOCK`` leaves.
A block works out which nodes its proofs need that do not follow from its own
leaves: the neighbours of the block's own path.  It fetches these once, for all
of its leaves, derives the nodes inside the block once, and then writes out the
proofs.  Only hashes are shuffled, never texts, and no step gathers a tree: the
rows of one language are numbered and cut into blocks however many there are.

A proof is a list of steps ``[left, right]``, the joined hashes of the
neighbours before and after the path's node, from the leaf up.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Nodes that are hashed together.
FAN = 8
#: Levels of a tree that one task derives from the leaves of a block.
BLOCK_LEVELS = 4
BLOCK = FAN**BLOCK_LEVELS
_STEPS = "array<array<string>>"


def row_digest(*fields: Column) -> Column:
    """SHA-256 of a row: each field's length in UTF-8 bytes, a colon and its text; ``-`` for null."""
    text = lambda c: c.cast("string")
    marked = [F.coalesce(F.concat(F.octet_length(text(c)), F.lit(":"), text(c)), F.lit("-")) for c in fields]
    return F.sha2(F.concat(*marked), 256)


def document_leaf(text: Column | None = None) -> Column:
    """The leaf of a document; ``text`` takes the place of its own text."""
    named = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    return row_digest(*named, F.col("text") if text is None else text)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that ``proof`` leads to from ``leaf``."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step[0], node, step[1]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all hashes of a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.flatten(proof), ""), 256)


def numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` with ``place`` in their ``tree``, by ``order``, and the tree's number of leaves, ``width``.

    Rows are dealt by range over tree and order, so a tree may fill many tasks;
    each takes its offset from the number of rows before it.
    """
    sort = [F.col("tree"), *(F.col(c).asc_nulls_first() for c in order)]
    # The id holds the number of the partition above 33 bits that count its rows.
    dealt = leaves.repartitionByRange(*sort).sortWithinPartitions(*sort).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_at", 33)
    parts = dealt.groupBy("tree", part.alias("_part")).agg(F.count("*").alias("_n"), F.min("_at").alias("_from"))
    in_tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("_n").over(in_tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = parts.select("tree", "_part", (before - F.col("_from")).alias("_shift"), F.sum("_n").over(in_tree).alias("width"))
    return (
        dealt.withColumn("_part", part)
        .join(offsets, ["tree", "_part"])
        .withColumn("place", F.col("_at") + F.col("_shift"))
        .drop("_part", "_at", "_shift")
    )


def _block_levels(block: pd.DataFrame) -> list[list[str]]:
    """The nodes that follow from a block's leaves alone, level by level from the leaves up to a lone node."""
    levels = [block.sort_values("place")["leaf"].tolist()]
    # In a tree of several blocks, a short last block rises to the level of the others.
    least = BLOCK_LEVELS if block["width"].iloc[0] > BLOCK else 0
    while len(levels[-1]) > 1 or len(levels) <= least:
        runs = (levels[-1][i : i + FAN] for i in range(0, len(levels[-1]), FAN))
        levels.append([sha256("".join(run).encode()).hexdigest() for run in runs])
    return levels


def _upper(placed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What blocks need of the rest of their trees, and the trees' hashes.

    The first has per ``tree`` and ``block`` the steps ``above`` the block's
    node.  The second has ``tree`` and ``subroot``.
    """

    def top(block: pd.DataFrame) -> pd.DataFrame:
        first = block.iloc[0]
        node = _block_levels(block)[-1][0]
        return pd.DataFrame({"tree": [first["tree"]], "width": [first["width"]], "at": [first["place"] // BLOCK], "node": [node]})

    nodes = placed.groupBy("tree", F.shiftright("place", 3 * BLOCK_LEVELS))
    nodes = nodes.applyInPandas(top, "tree string, width long, at long, node string").checkpoint()
    blocks, widest = nodes, nodes.agg(F.max("width")).first()[0] or 0
    done = lambda level: F.col("width") <= FAN ** (BLOCK_LEVELS + level)
    roots, runs, level = nodes.where(done(0)), None, 0
    while widest > FAN ** (BLOCK_LEVELS + level):
        in_order = F.transform(F.array_sort(F.collect_list(F.struct("at", "node"))), lambda x: x["node"])
        run = (
            nodes.where(~done(level))
            .groupBy("tree", "width", F.shiftright("at", 3).alias("up"))
            .agg(in_order.alias("run"))
            .withColumn("level", F.lit(level))
            .checkpoint()
        )
        runs = run if runs is None else runs.unionByName(run)
        nodes, level = run.select("tree", "width", F.col("up").alias("at"), F.sha2(F.array_join("run", ""), 256).alias("node")), level + 1
        roots = roots.unionByName(nodes.where(done(level)))
    roots = roots.select("tree", F.col("node").alias("subroot"))
    if runs is None:
        return blocks.select("tree", F.col("at").alias("block"), F.array().cast(_STEPS).alias("above")), roots
    # A block's missing nodes lie in one run of neighbours per level.
    path = blocks.select("tree", F.col("at").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(level - 1))).alias("level"))
    path = path.withColumn("_node", F.expr("shiftright(block, 3 * level)")).withColumn("up", F.shiftright("_node", 3))
    own = F.col("_node").bitwiseAND(FAN - 1).cast("int")
    step = F.array(F.array_join(F.slice("run", 1, own), ""), F.array_join(F.slice("run", own + 2, FAN), ""))
    steps = F.array_sort(F.collect_list(F.when(F.col("run").isNotNull(), F.struct("level", step.alias("step")))))
    above = F.transform(steps, lambda x: x["step"]).alias("above")
    return path.join(runs.drop("width"), ["tree", "level", "up"], "left").groupBy("tree", "block").agg(above), roots


def _expanded(placed: DataFrame, fetched: DataFrame, kept: list[str]) -> DataFrame:
    """Every leaf of ``placed`` with its proof, the texts ``kept`` beside it, and its block's ``subroot`` and ``root``."""

    def expand(block: pd.DataFrame, upper: pd.DataFrame) -> pd.DataFrame:
        shared = upper.iloc[0]
        above = [list(step) for step in shared["above"]]
        levels = []
        for nodes in _block_levels(block)[:-1]:
            runs = [nodes[i : i + FAN] for i in range(0, len(nodes), FAN)]
            levels.append([["".join(run[:i]), "".join(run[i + 1 :])] for run in runs for i in range(len(run))])
        proofs = [[steps[i >> 3 * k] for k, steps in enumerate(levels)] + above for i in range(len(block))]
        rows = block.sort_values("place")[[*kept, "leaf"]]
        return rows.assign(subroot=shared["subroot"], root=shared["root"], proof=proofs)

    schema = "".join(f"`{c}` string, " for c in kept) + f"leaf string, subroot string, root string, proof {_STEPS}"
    leaves = placed.groupBy("tree", F.shiftright("place", 3 * BLOCK_LEVELS))
    return leaves.cogroup(fetched.groupBy("tree", "block")).applyInPandas(expand, schema)


def prove(docs: DataFrame, **beside: Column) -> DataFrame:
    """``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof`` of every row of ``docs``.

    ``docs`` has the columns ``doc_id, source, lang, n_chars, text``; others do
    not count.  Rows of a language are ordered by ``doc_id``, those with equal
    ids by their hash, so equal rows share a set of neighbouring places.  Null
    ids come first, and rows without a language are a tree of their own, before
    the others.  An empty table has no root and gives no rows.

    ``beside`` names texts to return with each row, such as the leaf of a copy
    that is to be checked with the row's proof.  Needs a checkpoint folder.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit("")).alias("tree")
    kept = [f"beside_{name}" for name in beside]
    leaves = docs.select("doc_id", tree, document_leaf().alias("leaf"), *(c.alias(k) for k, c in zip(kept, beside.values())))
    placed = numbered(leaves, ["doc_id", "leaf"]).withColumn("doc_id", F.col("doc_id").cast("string"))
    fetched, subroots = _upper(placed)

    tops = numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("of"), F.col("subroot").alias("leaf")), ["of"])
    further, lone = _upper(tops)
    root = F.lit(next((r["subroot"] for r in lone.collect()), None)).cast("string")
    ends = _expanded(tops, further.withColumns({"subroot": root, "root": root}), ["of"])
    ends = ends.select(F.col("of").alias("tree"), F.col("leaf").alias("subroot"), "root", F.col("proof").alias("more"))
    fetched = fetched.join(ends, "tree").withColumn("above", F.concat("above", "more"))
    proved = _expanded(placed, fetched.select("tree", "block", "above", "subroot", "root"), ["doc_id", *kept])
    doc_id = F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id")
    return proved.select(doc_id, "leaf", "subroot", "root", "proof", *(F.col(k).alias(name) for k, name in zip(kept, beside)))
