"""Mixing sources to target weights over a tree such as domain, language, source.

The token budget flows down the tree by the weights of siblings. What a node
cannot use goes to its siblings first, and only what a whole branch cannot use
goes to that branch's siblings. Each leaf then takes the first tokens of a
seeded order of its documents, epoch after epoch, up to its budget.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudframe.session import broadcast_if_small, materialize

BUCKETS = 4096
SMALL_TREE = 100_000


def _weight(level: str, weights: Mapping[str, float]) -> Column:
    """Target weight of the node named in column ``level``; 1 if it has none."""
    if not weights:
        return F.lit(1.0)
    table = F.create_map(*(F.lit(x) for name, w in weights.items() for x in (name, float(w))))
    return F.coalesce(F.try_element_at(table, F.col(level)), F.lit(1.0))


def leaf_budgets(
    leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], budget: Column, epochs: float
) -> DataFrame:
    """``leaves`` (the levels and ``size`` in tokens) with each one's ``budget``.

    Siblings share their parent's budget in proportion to weight, none above
    ``epochs`` times the tokens below it. Raising a common level until the
    budget is used makes it exact: a node gets the smaller of its capacity and
    its weight times that level. Nodes of weight zero get nothing.
    """
    nodes = leaves.withColumn("budget", budget.cast("double"))
    for depth, level in enumerate(levels):
        above = list(levels[:depth])
        siblings = nodes.groupBy(*above, level).agg(
            (F.sum("size") * F.lit(float(epochs))).alias("capacity"), F.first("budget").alias("budget")
        )
        siblings = siblings.withColumn("weight", _weight(level, weights.get(level, {})))
        full_at = F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")).otherwise(F.lit(float("inf")))
        parent = Window.partitionBy(*above) if above else Window.partitionBy(F.lit(0))
        so_far = parent.orderBy("full_at", level).rowsBetween(Window.unboundedPreceding, 0)
        filled = F.sum("capacity").over(so_far) - F.col("capacity")
        open_weight = F.sum("weight").over(parent) - F.sum("weight").over(so_far) + F.col("weight")
        siblings = siblings.withColumn("full_at", full_at).withColumn(
            "water", F.when(F.col("weight") > 0, (F.col("budget") - filled) / open_weight)
        )
        share = F.least("capacity", F.col("weight") * F.max("water").over(parent))
        siblings = siblings.select(*above, level, F.coalesce(share, F.lit(0.0)).alias("budget"))
        nodes = nodes.drop("budget").join(siblings, [*above, level])
    return nodes


def mix(
    docs: DataFrame,
    id_column: str,
    levels: Sequence[str],
    weights: Mapping[str, Mapping[str, float]],
    share: float,
    epochs: float = 1,
    least: float = 0,
    seed: int = 0,
) -> DataFrame:
    """The rows of ``docs`` that fill a budget of ``share`` times all tokens.

    ``docs`` has ``tokens`` and the string columns ``levels``, outermost first.
    ``weights`` maps a level to the weights of its names. No leaf repeats more
    than ``epochs`` times, and each gets ``least`` epochs even where its weight
    gives it less: with 1, every document is taken, and a budget of one corpus
    grows to less than two.

    A row comes once for each ``epoch`` (from 0) that takes it; ``docs`` should
    have no other column of that name, which would be replaced. The document in
    which a leaf's budget ends is taken whole. Null names count as empty ones,
    null tokens as 0, and leaves without tokens give no rows. ``docs`` is read
    several times and must not change in between.
    """
    names = [f"level{i}" for i in range(len(levels))]
    named = docs.withColumns({c: F.coalesce(F.col(c), F.lit("")) for c in levels})
    named = named.withColumn("tokens", F.coalesce(F.col("tokens").cast("bigint"), F.lit(0)))
    # The caller's columns travel in one struct, so that none can clash with those below.
    named = named.select(
        F.struct(*docs.columns).alias("row"), F.col(id_column).alias("id"), "tokens", *(F.col(c).alias(n) for c, n in zip(levels, names))
    )
    leaves = materialize(named.groupBy(*names).agg(F.sum("tokens").alias("size")).filter("size > 0"))
    total = leaves.agg(F.sum("size")).first()[0] or 0
    budgets = leaf_budgets(leaves, names, {n: weights.get(c, {}) for c, n in zip(levels, names)}, F.lit(share * total), epochs)
    budgets = budgets.withColumn("budget", F.greatest("budget", F.col("size") * F.lit(float(least))))
    budgets = budgets.withColumn("rounds", F.floor(F.col("budget") / F.col("size")))
    budgets = materialize(budgets.withColumn("rest", F.col("budget") - F.col("rounds") * F.col("size")))

    draw = F.xxhash64(F.lit(seed), "rounds", "id")
    rows = named.join(broadcast_if_small(budgets.drop("budget", "size"), SMALL_TREE), names)
    rows = rows.withColumn("draw", draw).withColumn("bucket", F.pmod(F.shiftrightunsigned("draw", 40), F.lit(BUCKETS)))
    sums = rows.groupBy(*names, "bucket", "rest").agg(F.sum("tokens").alias("in_bucket"))
    up_to = F.sum("in_bucket").over(Window.partitionBy(*names).orderBy("bucket"))
    cut = sums.withColumn("before", up_to - F.col("in_bucket")).filter("before < rest").groupBy(*names)
    cut = materialize(cut.agg(F.max(F.struct("bucket", "before")).alias("cut")))
    rows = rows.join(broadcast_if_small(cut, SMALL_TREE), names, "left")

    inside = Window.partitionBy(*names).orderBy("draw", "id", "tokens")
    ends = rows.filter("bucket = cut.bucket")
    ends = ends.withColumn("start", F.col("cut.before") + F.sum("tokens").over(inside) - F.col("tokens"))
    ends = ends.withColumn("times", F.col("rounds") + (F.col("start") < F.col("rest")).cast("int")).drop("start")
    whole = rows.filter("cut is null or bucket <> cut.bucket")
    whole = whole.withColumn("times", F.col("rounds") + F.coalesce(F.expr("bucket < cut.bucket"), F.lit(False)).cast("int"))
    taken = whole.unionByName(ends).filter("times > 0")
    taken = taken.withColumn("epoch", F.explode(F.sequence(F.lit(0), (F.col("times") - 1).cast("int"))))
    return taken.select(*(F.col("row")[c].alias(c) for c in docs.columns if c != "epoch"), "epoch")
