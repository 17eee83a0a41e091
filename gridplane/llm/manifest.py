"""Merkle manifest of a dataset: one digest for all rows, and a proof for every row.

Every row is a leaf. The leaves of a group, in order, are hashed in runs of ``fanout``
until one node remains, the group's subroot; the subroots are hashed likewise to the
root. Anyone who holds the root can check a single row with the few digests on its path.

Going up, conditional aggregates spread the children of a parent into slot columns, so
that joining the columns gives the parent's digest. A block of up to ``WIDTH`` leaves is
pivoted at once and hashed to its top in place, so tables shrink by that factor with each
shuffle. Going down, the columns of a run without a node's own slot are its siblings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridplane.session import stored

WIDTH = 16
"""Most nodes that one row of a pivoted table holds, unless the fanout is larger."""

ROW_BITS = 33
"""``monotonically_increasing_id`` counts the rows of a partition in its lowest bits."""


def digest(*values: Column) -> Column:
    """Lowercase hexadecimal SHA-256 of values, each as its UTF-8 size, a colon and its text.

    A null is a single ``-``, so it differs from an empty text (``0:``).
    """
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _levels(fanout: int) -> int:
    """Levels of the tree in one block: as many as ``WIDTH`` slots hold, but one at least."""
    levels = 1
    while fanout ** (levels + 1) <= WIDTH:
        levels += 1
    return levels


def _placed(nodes: DataFrame) -> DataFrame:
    """``tree, node, place, size``: the place of every node in its tree, and the tree's size.

    Rows are sorted by range, so a tree of any size is spread over tasks. Only one count
    for each tree in each partition is needed to number them without gaps.
    """
    key = ["tree", "order"]
    rows = nodes.repartitionByRange(*key).sortWithinPartitions(*key).drop("order")
    rows = stored(rows.withColumn("_row", F.monotonically_increasing_id()), "leaves")
    part = F.shiftright("_row", ROW_BITS)
    spans = rows.groupBy("tree", part.alias("_part")).agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    tree = Window.partitionBy("tree")
    before = F.sum("_n").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.select("tree", "_part", "_first", F.coalesce(before, F.lit(0)).alias("_before"), F.sum("_n").over(tree).alias("size"))
    placed = rows.withColumn("_part", part).join(stored(spans, "spans"), ["tree", "_part"])
    return placed.select("tree", "node", (F.col("_row") - F.col("_first") + F.col("_before")).alias("place"), "size")


def _pivoted(nodes: DataFrame, width: int) -> DataFrame:
    """One row per block of ``width`` nodes, in the columns ``s0``, ``s1`` and so on."""
    slot = F.col("place") % width
    slots = [F.max(F.when(slot == i, F.col("node"))).alias(f"s{i}") for i in range(width)]
    return nodes.groupBy("tree", "size", F.floor(F.col("place") / width).alias("place")).agg(*slots)


def _ended(level: int, fanout: int) -> Column:
    """Whether only one node remains on this level of the block's tree."""
    return F.col("size") <= fanout**level


def _hashed(blocks: DataFrame, fanout: int) -> DataFrame:
    """Add the digests of every level of a block: ``d0_0`` ... for its nodes, up to its top."""
    width = fanout ** _levels(fanout)
    blocks = blocks.withColumns({f"d0_{i}": F.col(f"s{i}.digest") for i in range(width)})
    for level in range(_levels(fanout)):
        width //= fanout
        runs = {i: [F.col(f"d{level}_{k}") for k in range(i * fanout, (i + 1) * fanout)] for i in range(width)}
        blocks = blocks.withColumns({
            f"d{level + 1}_{i}": F.when(_ended(level, fanout) | run[0].isNull(), run[0]).otherwise(F.sha2(F.concat_ws("", *run), 256))
            for i, run in runs.items()
        })
    return blocks


def _grown(nodes: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """The pivoted tables with all digests from the leaves up, and ``tree, digest`` with the top of every tree."""
    levels = _levels(fanout)
    width = fanout**levels
    nodes = _placed(nodes)
    left = nodes.agg(F.max("size")).first()[0] or 0
    tables = []
    while not tables or left > 1:
        tables.append(stored(_hashed(_pivoted(nodes, width), fanout), "blocks"))
        size = F.ceil(F.col("size") / width)
        nodes = tables[-1].select("tree", size.alias("size"), "place", F.struct(F.col(f"d{levels}_0").alias("digest")).alias("node"))
        left = -(-left // width)
    return tables, nodes.select("tree", F.col("node.digest").alias("digest"))


def _paths(tables: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """Every leaf of the trees in ``tops``: its ``node``, its ``path`` and the other columns of ``tops``.

    ``tops`` has ``tree`` and the ``path`` that leads on from its top.
    """
    levels = _levels(fanout)
    width = fanout**levels
    others = [F.col(c) for c in tops.columns if c not in ("tree", "path")]

    def path(slot: int) -> Column:
        steps = []
        for level in range(levels):
            own = slot // fanout**level
            run = range(own - own % fanout, own - own % fanout + fanout)
            left, right = (F.concat_ws("", *[F.col(f"d{level}_{k}") for k in side]) for side in (run[: own % fanout], run[own % fanout + 1:]))
            steps.append(F.when(~_ended(level, fanout), F.struct(left.alias("left"), right.alias("right"))))
        return F.array_compact(F.array(*steps))

    found = tops.withColumn("place", F.lit(0).cast("long"))
    for table in reversed(tables):
        inner = [F.struct(F.lit(i).alias("slot"), F.col(f"s{i}").alias("node"), path(i).alias("path")) for i in range(width)]
        blocks = table.select("tree", "place", F.filter(F.array(*inner), lambda n: n["node"].isNotNull()).alias("_inner"))
        found = blocks.join(found.drop("node"), ["tree", "place"]).select("tree", "place", "path", *others, F.explode("_inner").alias("_n")).select(
            "tree", (F.col("place") * width + F.col("_n.slot")).alias("place"), F.concat("_n.path", "path").alias("path"), *others, F.col("_n.node").alias("node"))
    return found


def manifest(rows: DataFrame, leaf: Column, keep: list[str], group: list[str], order: list[str], fanout: int = 2) -> DataFrame:
    """``keep..., leaf, subroot, root, path`` for every row.

    ``leaf`` is the row's digest, see ``digest``. Rows of one ``group`` form a subtree in
    ascending ``order``; rows that tie there are ordered by their leaf. Groups follow each
    other in ascending order too. Nulls come first and are a group of their own. ``path``
    lists, from the leaf to the root, the joined digests to the ``left`` and to the
    ``right`` of the row's own node. Repeated rows are leaves of their own. An empty table
    gives no rows.
    """
    named = rows.select(F.struct(*group).alias("tree"), F.struct(*order).alias("_order"), F.struct(*keep).alias("row"), leaf.alias("digest"))
    leaves = named.select("tree", F.struct("_order", "digest", "row").alias("order"), F.struct("digest", "row").alias("node"))
    tables, subroots = _grown(leaves, fanout)
    above = subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("order"), F.struct("digest", F.col("tree").alias("row")).alias("node"))
    upper, root = _grown(above, fanout)
    no_steps = F.array().cast("array<struct<left:string,right:string>>")
    groups = _paths(upper, root.select("tree", no_steps.alias("path"), F.col("digest").alias("root")), fanout)
    groups = groups.select(F.col("node.row").alias("tree"), "path", "root", F.col("node.digest").alias("subroot"))
    found = _paths(tables, groups, fanout)
    return found.select("node.row.*", F.col("node.digest").alias("leaf"), "subroot", "root", "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its ``path`` lead to. A changed row leads to another root."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings on a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)
