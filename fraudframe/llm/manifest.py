"""Merkle manifests: one hash for a whole dataset, and a short proof for each of its rows.

Rows are the leaves of one tree per group, in order of their ids; the groups'
roots are the leaves of the tree above. No sort finds a leaf's place. The ids
present in a group form a bitmap, in words of 64 ids of which only those with a
bit set exist, and a directory of bit counts says how many ids lie before each
word. A leaf's place is that number plus the bits below its own.

Nodes are then gathered by place into short arrays, and each array is reduced
several levels at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudframe.llm.numbering import numbered_in_order
from fraudframe.session import materialize

ARITY = 3
DEPTH = 4  # levels reduced at once
SPAN = ARITY**DEPTH
WORD_BITS = 6
FAN_BITS = 12  # a directory node covers 4096 of the level below
NO_ID = -(1 << 60)  # the word of rows without an id, before all others

PATH = "array<struct<left:string,right:string>>"


def record_hash(values: Sequence[Column]) -> Column:
    """SHA-256 of the values, each as its UTF-8 length, a colon and its text; null is a dash."""
    texts = [v.cast("string") for v in values]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


def _counts_before(nodes: DataFrame, width: int) -> DataFrame:
    """``nodes`` (tree, node, n) with ``before``: the sum of ``n`` over the tree's smaller nodes.

    ``width`` is the distance between the smallest and the largest node. No
    window holds more than a few thousand nodes, however many there are.
    """
    if width <= 1 << FAN_BITS:
        inside = Window.partitionBy("tree").orderBy("node")
        return nodes.withColumn("before", F.sum("n").over(inside) - F.col("n"))
    nodes = nodes.withColumn("parent", F.shiftright("node", FAN_BITS))
    parents = nodes.groupBy("tree", F.col("parent").alias("node")).agg(F.sum("n").alias("n"))
    parents = _counts_before(parents, width >> FAN_BITS).select("tree", F.col("node").alias("parent"), F.col("before").alias("base"))
    inside = Window.partitionBy("tree", "parent").orderBy("node")
    within = nodes.withColumn("within", F.sum("n").over(inside) - F.col("n"))
    return within.join(parents, ["tree", "parent"]).withColumn("before", F.col("base") + F.col("within")).drop("parent", "base", "within")


def with_places(rows: DataFrame) -> DataFrame:
    """``rows`` (tree, id and others) with ``at``: how many different ids of the tree are smaller."""
    rows = rows.withColumn("node", F.coalesce(F.shiftright("id", WORD_BITS), F.lit(NO_ID)))
    rows = rows.withColumn("bit", F.coalesce(F.col("id").bitwiseAND(F.lit((1 << WORD_BITS) - 1)), F.lit(0)).cast("int"))
    words = rows.groupBy("tree", "node").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    words = materialize(words.withColumn("n", F.bit_count("bits").cast("bigint")))
    ends = words.agg(F.min("node").alias("low"), F.max("node").alias("high")).first()
    directory = _counts_before(words, (ends["high"] or 0) - (ends["low"] or 0)).drop("n")
    smaller = F.expr("bit_count(bits & ~shiftleft(-1L, bit))")
    return rows.join(directory, ["tree", "node"]).withColumn("at", F.col("before") + smaller).drop("node", "bit", "bits", "before")


def _reduced(nodes: Column) -> Column:
    """Hashes of every ``ARITY`` nodes in a row; the last run may be shorter."""
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / ARITY).cast("int"))
    return F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(nodes, i * ARITY + 1, F.lit(ARITY)), ""), 256))


def _levels(members: Column) -> Column:
    """Levels above so many leaves, until one node is left."""
    return sum((F.when(members > ARITY**i, 1).otherwise(0) for i in range(1, 39)), F.when(members > 1, 1).otherwise(0))


def reduce_trees(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of every round, lowest first, and the roots (tree, node) of ``nodes`` (tree, at, node).

    Places count from 0 without gaps; of several nodes at one place, the smallest
    hash stands there. A block holds up to ``SPAN`` nodes and all rows above them
    that it determines alone.
    """
    sizes = nodes.groupBy("tree").agg((F.max("at") + 1).alias("members"))
    left = materialize(sizes.select("tree", _levels(F.col("members")).alias("left")))
    most = left.agg(F.max("left")).first()[0] or 0
    nodes = nodes.groupBy("tree", "at").agg(F.min("node").alias("node"))
    blocks = []
    for done in range(0, max(most, 1), DEPTH):
        block = F.floor(F.col("at") / SPAN).alias("block")
        row = F.sort_array(F.collect_list(F.struct("at", "node")))["node"]
        found = nodes.groupBy("tree", block).agg(row.alias("row")).join(left, "tree")
        depth = F.greatest(F.lit(0), F.least(F.lit(DEPTH), F.col("left") - done))
        steps = F.slice(F.sequence(F.lit(1), F.lit(DEPTH)), F.lit(1), depth)
        rows = F.aggregate(steps, F.array("row"), lambda rows, _: F.concat(rows, F.array(_reduced(F.element_at(rows, -1)))))
        found = materialize(found.select("tree", "block", rows.alias("rows")))
        blocks.append(found)
        nodes = found.select("tree", F.col("block").alias("at"), F.element_at(F.element_at("rows", -1), 1).alias("node"))
    return blocks, nodes.select("tree", "node")


def _step_down(nodes: DataFrame, blocks: DataFrame) -> DataFrame:
    """``nodes`` (tree, at, ...) with the ``path`` of siblings to the root, by way of their blocks'."""
    slot = F.pmod(F.col("at"), F.lit(SPAN)).cast("int")

    def siblings(level: Column) -> Column:
        place = F.floor(slot / F.pow(F.lit(ARITY), level)).cast("int")
        row, own = F.element_at("rows", level + 1), F.pmod(place, F.lit(ARITY))
        left = F.slice(row, place - own + 1, own)
        right = F.slice(row, place + 2, F.lit(ARITY - 1) - own)
        return F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right"))

    levels = F.slice(F.sequence(F.lit(0), F.lit(DEPTH - 1)), F.lit(1), F.size("rows") - 1)
    joined = nodes.withColumn("block", F.floor(F.col("at") / SPAN)).join(blocks, ["tree", "block"])
    return joined.withColumn("path", F.concat(F.transform(levels, siblings), "above")).drop("block", "rows", "above")


def _paths(nodes: DataFrame, blocks: list[DataFrame], above: DataFrame) -> DataFrame:
    """``nodes`` with the columns of ``above`` (tree, above, ...) for their tree and the whole ``path``."""
    upper = blocks[-1].join(above, "tree")
    for lower in reversed(blocks[:-1]):
        found = _step_down(lower.select("tree", F.col("block").alias("at"), F.col("rows").alias("own")), upper)
        upper = materialize(found.withColumnsRenamed({"at": "block", "own": "rows", "path": "above"}))
    return _step_down(nodes, upper)


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` and its siblings lead to."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def merkle_manifest(docs: DataFrame, group: str, id_column: str, leaf: Column, presented: Column | None = None) -> DataFrame:
    """Every row's leaf, its group's and the dataset's root, its proof, and whether a copy of it passes.

    ``leaf`` hashes a row as stored and ``presented`` a copy to be checked (the
    same, if not given). Returns the id, ``leaf``, ``subroot``, ``root``, ``path``
    (siblings left and right of the row, from its leaf up), ``folded_root`` and
    ``verified``. Leaves go by id, a null id first; groups by name, null first.

    Ids should be unique within a group. Equal rows share one place. Of different
    rows under one id, the smallest hash is the member and the others do not verify.
    """
    shown = leaf if presented is None else presented
    rows = docs.select(F.struct(F.col(group).alias("name")).alias("tree"), F.col(id_column).cast("bigint").alias("id"), leaf.alias("leaf"), shown.alias("shown"))
    rows = materialize(with_places(materialize(rows)))
    blocks, subroots = reduce_trees(rows.select("tree", "at", F.col("leaf").alias("node")))

    groups = subroots.select(F.lit(0).alias("one"), F.col("tree").alias("group"), F.col("node").alias("subroot"))
    groups = materialize(numbered_in_order(groups, "one", ["group"], "at").withColumnRenamed("one", "tree"))
    top_blocks, roots = reduce_trees(groups.select("tree", "at", F.col("subroot").alias("node")))
    no_path = roots.select("tree", F.array().cast(PATH).alias("above"), F.col("node").alias("root"))
    above = _paths(groups, top_blocks, no_path).select(F.col("group").alias("tree"), "subroot", "root", F.col("path").alias("above"))

    found = _paths(rows, blocks, materialize(above)).withColumn("folded_root", folded(F.col("shown"), F.col("path")))
    return found.select(
        F.col("id").alias(id_column), "leaf", "subroot", "root", "path", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )


def proof_hash(path: Column) -> Column:
    """SHA-256 of all siblings of a path, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)
