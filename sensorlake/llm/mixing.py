"""Mix sources to target weights by repeating documents a random number of times.

Each document is written as often as a Poisson variable says whose mean is its
source's repetition rate: the target size of the source over its present size.
The variable is drawn by inverting the distribution at a number hashed from the
document and a seed, so a rerun gives the same mixture.  The copies are then
shuffled globally.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.expressions import full_text

#: Beyond this number of sources, rates are joined by a shuffle instead of a broadcast.
MAX_BROADCAST_SOURCES = 100_000

#: Means above this are drawn as a sum of several smaller variables.
LARGEST_MEAN = 16.0


def _uniform(*parts: Column) -> Column:
    """A number in (0, 1) from the hash of ``parts``."""
    return (F.call_function("shiftrightunsigned", F.xxhash64(*parts), F.lit(12)) + F.lit(0.5)) / F.lit(float(2**52))


def poisson_count(mean: Column, *seeds: Column) -> Column:
    """A Poisson variable with ``mean``, fixed by ``seeds``.

    The inverse distribution is a walk over its terms: the count is the number
    of partial sums below a uniform number.  A sum of independent variables has
    the sum of their means, so large means are drawn in parts.
    """
    parts = F.greatest(F.ceil(mean / LARGEST_MEAN), F.lit(1)).cast("int")
    terms = int(LARGEST_MEAN + 12 * math.sqrt(LARGEST_MEAN) + 12)

    def one(part: Column) -> Column:
        u, m = _uniform(*seeds, part), mean / parts
        state = F.struct(F.exp(-m).alias("term"), F.exp(-m).alias("sum"), F.lit(0).alias("count"))

        def step(s: Column, k: Column) -> Column:
            term = s["term"] * m / k
            passed = s["sum"] < u
            return F.struct(
                term.alias("term"), (s["sum"] + term).alias("sum"), (s["count"] + passed.cast("int")).alias("count")
            )

        return F.aggregate(F.sequence(F.lit(1), F.lit(terms)), state, step, lambda s: s["count"])

    return F.when(mean > 0, F.aggregate(F.transform(F.sequence(F.lit(1), parts), one), F.lit(0), lambda a, b: a + b)).otherwise(0)


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None, epochs: float, balance: float) -> DataFrame:
    """Rows ``(source, rate)``: mean copies per document that give the target weights.

    Only one row per source is shuffled, and one row of totals reaches the driver.
    """
    size = F.sum(F.length(full_text())).cast("double")
    sizes = docs.select("source", "text").groupBy(F.col("source").alias("_source")).agg(size.alias("_size")).where("_size > 0")
    if weights is None:
        weight = F.pow("_size", F.lit(balance))
    else:
        weight = F.lit(0.0)
        for source, share in weights.items():
            weight = F.when(F.col("_source") == source, float(share)).otherwise(weight)
    weighed = sizes.withColumn("_weight", weight)
    total = weighed.agg(F.sum("_size").alias("size"), F.sum("_weight").alias("weight"), F.count("*").alias("n")).first()
    scale = epochs * total["size"] / total["weight"] if total["weight"] else 0.0
    rates = weighed.select("_source", (F.col("_weight") / F.col("_size") * scale).alias("_rate"))
    return F.broadcast(rates) if total["n"] <= MAX_BROADCAST_SOURCES else rates


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    epochs: float = 1.0,
    balance: float = 0.7,
    seed: int = 17,
) -> DataFrame:
    """Documents repeated to the target weights, in random order, with the number of each copy.

    ``weights`` gives the wanted share of the characters per source; a source
    it leaves out gets none.  By default a source weighs its size to the power
    ``balance``, which tempers large sources.  The result has about ``epochs``
    times the characters of ``docs``.

    Needs ``doc_id``, ``text`` and ``source``; all columns are returned.  The
    copy's number, from 1, is a last column ``copy``; if ``docs`` has one of
    that name, underscores are added until the name is free.  A null source is a source of its own in the default weights.  Sources that
    hold no text are left out.  Rows that are equal get equal counts.
    Documents are dealt to partitions by a hash of document and copy, so a
    source that holds most rows is spread like any other.
    """
    number = "copy"
    while number.lower() in map(str.lower, docs.columns):
        number += "_"
    # Within a struct, columns of any name stay apart from those added here.
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
    rates = repetition_rates(docs, weights, epochs, balance)
    count = poisson_count(F.col("_rate"), F.lit(seed), F.col("doc.doc_id"))
    copies = F.filter(F.sequence(F.lit(0), count), lambda i: i > 0)
    return (
        whole.join(rates, F.col("doc.source").eqNullSafe(F.col("_source")))
        .withColumn("copies", copies)
        .select("doc", F.explode("copies").alias("copy"))
        .withColumn("order", F.xxhash64(F.lit(seed + 1), "doc.doc_id", "copy"))
        .repartition("order")
        .sortWithinPartitions("order")
        .select("doc.*", F.col("copy").alias(number))
    )
