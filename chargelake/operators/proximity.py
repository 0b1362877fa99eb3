"""Connect points within a radius, avoiding all-pairs comparisons in dense regions.

Space is divided into cubic grid cells whose diagonal equals the radius, so all points in a cell are
neighbours without any comparison. Two nearby cells are connected if *any* pair of their points is
within the radius. Most cell pairs are resolved by comparing one representative point (``witness``)
per cell, or by the distance between their bounding boxes. Unresolved cells are repeatedly
subdivided into smaller boxes until they are resolved or small enough to compare point by point.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelake.operators.components import build_shared_value_edges
from chargelake.operators.joins import anti_join_keys, join_on, semi_join_keys
from chargelake.sources.scratch import materialize, materialize_with_metrics

_AXES = ("x", "y", "z")
_CELLS_PER_TILE_SIDE = 16
_BOXES_PER_SPLIT = 2
_MAX_DIRECT_COMPARISONS = 256


def edges_within_radius(points: DataFrame, radius: float) -> DataFrame:
    """Return enough ``(a, b)`` edges to connect all ``(id, x, y, z)`` points within ``radius``."""
    grid_size = radius / math.sqrt(3) * (1 - 1e-9)
    points = materialize(points.withColumn("cell", _grid_index(grid_size)), "points")
    edge_dfs = [build_shared_value_edges(points, "id", ["cell"])]

    pairs = _find_nearby_cell_pairs(
        _summarize_boxes(points, F.col("cell"), F.col("cell")), radius, grid_size
    )
    while True:
        is_unresolved = ~F.col("linked")
        pairs, metrics = materialize_with_metrics(
            pairs,
            "near-boxes",
            comparisons=F.max(F.when(is_unresolved, F.expr("p.n * q.n"))),
        )
        linked_pairs = pairs.where("linked")
        edge_dfs.append(
            linked_pairs.selectExpr("p.witness.id AS a", "q.witness.id AS b")
        )
        if metrics["comparisons"] is None:
            return reduce(DataFrame.union, edge_dfs)

        cell_exprs = ["p.cell AS p_cell", "q.cell AS q_cell"]
        unresolved_pairs = anti_join_keys(
            pairs.where(is_unresolved).selectExpr(
                *cell_exprs, "p.box AS p_box", "q.box AS q_box"
            ),
            linked_pairs.selectExpr(*cell_exprs).distinct(),
            ["p_cell", "q_cell"],
        )
        cells = unresolved_pairs.selectExpr(
            "explode(array(p_cell, q_cell)) AS cell"
        ).distinct()
        parent_box = _grid_index(grid_size)
        grid_size = grid_size / _BOXES_PER_SPLIT
        box = (
            F.struct(*_AXES)
            if metrics["comparisons"] <= _MAX_DIRECT_COMPARISONS
            else _grid_index(grid_size)
        )
        child_boxes = _summarize_boxes(
            semi_join_keys(points, cells, "cell"), parent_box, box
        )
        for alias in ("p", "q"):
            aliased_boxes = child_boxes.withColumnRenamed("part", alias)
            unresolved_pairs = join_on(
                unresolved_pairs, aliased_boxes, {f"{alias}_box": "parent"}, "inner"
            )
        pairs = _prune_box_pairs(unresolved_pairs, radius)


def _grid_index(grid_size: float) -> Column:
    return F.struct(*(F.floor(F.col(axis) / grid_size).alias(axis) for axis in _AXES))


def _summarize_boxes(points: DataFrame, parent_box: Column, box: Column) -> DataFrame:
    """Aggregate points into one ``part`` struct per box.

    The struct holds the distinct position count, the bounding box and a representative point.
    """
    positions = points.groupBy("cell", *_AXES).agg(F.min("id").alias("id"))
    return (
        positions.groupBy("cell", parent_box.alias("parent"), box.alias("box"))
        .agg(
            F.count("*").cast("double").alias("n"),
            F.struct(*(F.min(axis).alias(axis) for axis in _AXES)).alias("low"),
            F.struct(*(F.max(axis).alias(axis) for axis in _AXES)).alias("high"),
            F.min(F.struct("id", *_AXES)).alias("witness"),
        )
        .selectExpr("parent", "struct(cell, box, n, low, high, witness) AS part")
    )


def _find_nearby_cell_pairs(
    cells: DataFrame, radius: float, grid_size: float
) -> DataFrame:
    """Find cell pairs within ``radius`` by joining on tiles with a bounded number of cells."""
    tile_size = grid_size * _CELLS_PER_TILE_SIDE
    probe_cells = cells.selectExpr("part AS p")
    for axis in _AXES:
        min_tile = f"floor((p.low.{axis} - {radius + grid_size}D) / {tile_size}D)"
        max_tile = f"floor((p.high.{axis} + {radius}D) / {tile_size}D)"
        probe_cells = probe_cells.selectExpr(
            "*", f"explode(sequence({min_tile}, {max_tile})) AS tile_{axis}"
        )
    tile_exprs = (
        f"floor(part.low.{axis} / {tile_size}D) AS tile_{axis}" for axis in _AXES
    )
    indexed_cells = cells.selectExpr("part AS q", *tile_exprs)
    candidates = join_on(
        probe_cells, indexed_cells, [f"tile_{axis}" for axis in _AXES], "inner"
    )
    return _prune_box_pairs(candidates.where("p.cell < q.cell"), radius)


def _prune_box_pairs(pairs: DataFrame, radius: float) -> DataFrame:
    """Drop pairs whose bounding boxes are more than ``radius`` apart.

    Pairs whose representative points are within ``radius`` are flagged as ``linked``.
    """
    box_gaps = (
        f"greatest(p.low.{a} - q.high.{a}, q.low.{a} - p.high.{a}, 0D)" for a in _AXES
    )
    point_deltas = (f"p.witness.{a} - q.witness.{a}" for a in _AXES)
    box_dist_sq, point_dist_sq = (
        " + ".join(f"pow({d}, 2)" for d in deltas)
        for deltas in (box_gaps, point_deltas)
    )
    radius_sq = f"{radius**2}D"
    return pairs.where(f"{box_dist_sq} <= {radius_sq}").selectExpr(
        "p", "q", f"{point_dist_sq} <= {radius_sq} AS linked"
    )
