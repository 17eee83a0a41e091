"""Dissolving rectangles: outline vertices, connected pieces, area and perimeter.

No polygon clipping is needed. The outline of a union of axis-aligned
rectangles only turns where a vertical rectangle edge meets a horizontal one.
``sweep.outline`` finds those crossings tile by tile, with the quadrants around each that
are covered; a crossing with an uncovered quadrant is an outline vertex.

Those quadrant flags also give exact area and perimeter with plain sums:
with ``c = ne - nw - se + sw`` the indicator of the union is
``sum(c * H(x - xv) * H(y - yv))``, so ``area = sum(c * xv * yv)``, with coordinates
relative to the least ones of the group so that no digits are lost far out; and the
boundary runs right of a vertex exactly when ``ne != se``, up when
``ne != nw`` (and likewise left and down), so the boundary length is
``sum(xv * (left - right) + yv * (down - up))``.

Pieces (polygons) are the connected components of the "share more than a
point" graph, labelled by alternating large-star and small-star rounds until
every component is a star around its least id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridplane.operators import grid, sweep
from gridplane.session import cut_lineage, shuffles_removed, stored

MAX_ROUNDS = 200


def positive_area(rects: DataFrame) -> DataFrame:
    return rects.filter((F.col("xmin") < F.col("xmax")) & (F.col("ymin") < F.col("ymax")))


def quadrant_flags(rects: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Outline vertices of the union (per group) with their quadrant coverage.

    Input rows need ``xmin, ymin, xmax, ymax`` (and ``keys``); rectangles with
    zero width or height are ignored. Output: ``keys..., x, y, ne, nw, se, sw``
    for every edge crossing with at least one uncovered quadrant.
    """
    return sweep.outline(stored(positive_area(rects).select(*keys, "xmin", "ymin", "xmax", "ymax").distinct(), "rectangles"), keys)


def union_vertices(rects: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Outline vertices, holes included: ``keys..., x, y, is_corner``.

    ``is_corner`` is false where the outline runs straight through (two
    adjacent quadrants covered, the other two not).
    """
    flags = quadrant_flags(rects, keys)
    corner = (F.col("ne") == F.col("sw")) | (F.col("nw") == F.col("se"))
    return flags.select(*keys, "x", "y", corner.alias("is_corner"))


def _bit(c: Column) -> Column:
    return c.cast("int")


def union_measures(rects: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Covered area and boundary length of the union, per group."""
    flags = quadrant_flags(rects, keys)
    least = [F.min("xmin").alias("_x0"), F.min("ymin").alias("_y0")]
    if keys:
        flags = flags.join(positive_area(rects).groupBy(*keys).agg(*least), on=list(keys))
    else:
        origin = positive_area(rects).agg(*least).first()
        flags = flags.withColumns({c: F.lit(origin[c]).cast("double") for c in ("_x0", "_y0")})
    ne, nw, se, sw = (_bit(F.col(c)) for c in ("ne", "nw", "se", "sw"))
    x, y = F.col("x") - F.col("_x0"), F.col("y") - F.col("_y0")
    weight = ne - nw - se + sw
    left, right = _bit(F.col("nw") != F.col("sw")), _bit(F.col("ne") != F.col("se"))
    up, down = _bit(F.col("ne") != F.col("nw")), _bit(F.col("se") != F.col("sw"))
    terms = flags.select(
        *keys,
        (weight * x * y).alias("a"),
        (x * (left - right) + y * (down - up)).alias("p"),
    )
    agg = [F.sum("a").alias("area"), F.sum("p").alias("perimeter")]
    return terms.groupBy(*keys).agg(*agg) if keys else terms.agg(*agg)


# ---------------------------------------------------------------- components


def _canonical(edges: DataFrame, a: str, b: str) -> DataFrame:
    return edges.select(
        F.least(a, b).alias("lo"), F.greatest(a, b).alias("hi")
    ).filter(F.col("lo") != F.col("hi")).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select(F.col("lo").alias("u"), F.col("hi").alias("v")).unionByName(
        e.select(F.col("hi").alias("u"), F.col("lo").alias("v"))
    )
    m = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    out = both.filter(F.col("v") > F.col("u")).join(m, on="u").select("v", "m")
    return _canonical(out, "v", "m")


def _small_star(e: DataFrame) -> DataFrame:
    m = e.groupBy("hi").agg(F.min("lo").alias("m"))
    joined = e.join(m, on="hi")
    out = joined.select(F.col("lo").alias("a"), "m").unionByName(
        joined.select(F.col("hi").alias("a"), "m")
    )
    return _canonical(out, "a", "m")


def _not_stars(e: DataFrame) -> int:
    """Nodes breaking the star shape: a node with two smaller neighbors, or a
    node that is both someone's smaller neighbor and has a smaller neighbor."""
    roles = e.select(F.col("hi").alias("n"), F.lit(1).alias("as_hi"), F.lit(0).alias("as_lo")).unionByName(
        e.select(F.col("lo").alias("n"), F.lit(0).alias("as_hi"), F.lit(1).alias("as_lo"))
    )
    per = roles.groupBy("n").agg(F.sum("as_hi").alias("h"), F.max("as_lo").alias("l"))
    with shuffles_removed(e.sparkSession):
        return per.filter((F.col("h") > 1) | ((F.col("h") >= 1) & (F.col("l") == 1))).count()


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Label each node with the least node id of its component.

    ``nodes`` has ``id``; ``edges`` has ``src, dst`` (undirected). Rounds of
    large-star then small-star run until every component is a star around its
    least id; each round's edges are checkpointed. Raises if ``max_rounds``
    rounds do not converge.
    """
    e = cut_lineage(_canonical(edges, "src", "dst"))
    for _ in range(max_rounds):
        e = cut_lineage(_small_star(_large_star(e)))
        if _not_stars(e) == 0:
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    labels = e.select(F.col("hi").alias("id"), F.col("lo").alias("label"))
    return (
        nodes.select("id").distinct()
        .join(labels, on="id", how="left")
        .select("id", F.coalesce(F.col("label"), F.col("id")).alias("label"))
    )


def component_links(rects: DataFrame, id_col: str, keys: tuple[str, ...] = ()) -> DataFrame:
    """Pairs of ids whose rectangles share more than one point."""
    keys = list(keys)
    geo = stored(positive_area(rects).select(*keys, id_col, "xmin", "ymin", "xmax", "ymax").distinct(), "rectangles")
    pairs = grid.pairs_within(geo, id_col, tuple(keys))
    overlap_x = (F.col("xmin") < F.col("bxmax")) & (F.col("bxmin") < F.col("xmax"))
    overlap_y = (F.col("ymin") < F.col("bymax")) & (F.col("bymin") < F.col("ymax"))
    return pairs.filter(overlap_x | overlap_y).select(*keys, "src", "dst").distinct()


def union_components(rects: DataFrame, id_col: str = "rect_id", keys: tuple[str, ...] = ()) -> DataFrame:
    """``keys..., id_col, polygon_id`` for every id with a positive-area rectangle.

    Ids whose rectangles share more than a point are in one polygon; corner
    contact alone does not link. ``polygon_id`` is the least id in it. With
    ``keys`` (for example a layer) components never cross groups.
    """
    keys = list(keys)
    pos = positive_area(rects)
    if not keys and isinstance(rects.schema[id_col].dataType, T.IntegralType):
        nodes = pos.select(F.col(id_col).alias("id"))
        edges = component_links(pos, id_col)
        labels = connected_components(nodes, edges)
        return labels.select(F.col("id").alias(id_col), F.col("label").alias("polygon_id"))
    # Rounds over plain numbers are much cheaper than over ids of several columns, so nodes
    # are numbered, and the least id of each component is looked up once at the end. One run
    # handles every group.
    node = F.struct(*keys, F.col(id_col)).alias("node")
    nodes = stored(pos.select(node).distinct().withColumn("id", F.monotonically_increasing_id()), "nodes")
    placed = pos.select(node, *keys, "xmin", "ymin", "xmax", "ymax").distinct().join(nodes, "node").drop("node")
    labels = connected_components(nodes, component_links(stored(placed, "numbered"), "id", keys=tuple(keys)))
    named = stored(nodes.join(labels, "id").select("node", "label"), "labels")
    least = named.groupBy("label").agg(F.min("node").alias("least"))
    return named.join(least, "label").select(
        *[F.col(f"node.{k}").alias(k) for k in keys],
        F.col(f"node.{id_col}").alias(id_col),
        F.col(f"least.{id_col}").alias("polygon_id"),
    )


def polygon_members(rects: DataFrame, id_col: str = "rect_id", keys: tuple[str, ...] = ()) -> DataFrame:
    """Distinct rectangles of positive area with the ``piece`` that holds them.

    Here every distinct rectangle is a node of its own, so the distant outlines of one
    id fall into separate pieces. ``piece`` is the least rectangle in it, as text that
    starts with its id; ``polygon_id`` is that id.
    """
    bounds = ["xmin", "ymin", "xmax", "ymax"]
    nodes = positive_area(rects).select(*keys, F.struct(id_col, *bounds).alias("_node"), *bounds).distinct()
    nodes = cut_lineage(nodes)
    labels = union_components(nodes, "_node", keys)
    return nodes.join(labels, on=[*keys, "_node"]).select(
        *keys, F.col(f"polygon_id.{id_col}").alias("polygon_id"),
        F.concat_ws(" ", *[F.col(f"polygon_id.{c}").cast("string") for c in (id_col, *bounds)]).alias("piece"), *bounds,
    )
