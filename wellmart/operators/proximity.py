"""Exact single-linkage clustering of geographic points by a distance threshold.

Points are converted to 3D Cartesian coordinates and compared by chord length, which is monotonic
in great-circle distance and has no special cases at the poles or the date line. Space is divided
into a grid of cubes small enough that all points in a cube are neighbours (Gan and Tao, "DBSCAN
revisited", 2015), which reduces the problem to finding edges between nearby cubes.

Each cube is summarised by its six extreme points. Two cubes are connected if a pair of their
extreme points are neighbours, and ruled out if their bounding boxes are too far apart. The few
unresolved pairs are subdivided until resolved, so dense areas never need an all-pairs point join.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, floor, struct

from wellmart.functions.geo import EARTH_RADIUS_METRES, to_cartesian
from wellmart.operators.components import with_connected_components
from wellmart.sources.scratch import materialize

_AXES = ("x", "y", "z")
# A power of two, so that the smaller cubes nest exactly in floating point.
_SUBDIVISION_FACTOR = 4
# Floating-point resolution of Earth-scale coordinates, in metres.
_MIN_CUBE_SIDE = 1e-9


def with_proximity_groups(
    df: DataFrame, latitude_col: str, longitude_col: str, radius_metres: float
) -> DataFrame:
    """Add a ``component`` ID shared by points connected by hops of at most ``radius_metres``.

    ``df`` is scanned several times and should be materialized.
    """
    max_chord = (
        2 * EARTH_RADIUS_METRES * math.sin(radius_metres / (2 * EARTH_RADIUS_METRES))
    )
    cube_side = 0.999 * max_chord / math.sqrt(3)
    points = df.withColumns(to_cartesian(col(latitude_col), col(longitude_col)))
    points = points.withColumn("cell", _cube_index(cube_side).cast("string"))
    edges = _find_cell_edges(
        points.select("cell", *_AXES).distinct(), cube_side, max_chord
    )
    return with_connected_components(points.drop(*_AXES), "cell", edges).drop("cell")


def _find_cell_edges(
    points: DataFrame, cube_side: float, max_chord: float
) -> DataFrame:
    """Return the pairs of cells (top-level cubes) with points at most ``max_chord`` apart."""
    candidates = _filter_candidate_pairs(
        _find_neighbour_pairs(
            _summarise_cubes(points, cube_side), cube_side, max_chord
        ),
        max_chord,
    )
    edges = candidates.filter("linked").select("cell_a", "cell_b")
    while True:
        unresolved = candidates.filter("NOT linked").join(
            edges, ["cell_a", "cell_b"], "left_anti"
        )
        if unresolved.isEmpty():
            return edges
        parent_cubes = unresolved.select(
            explode(array("cube_a", "cube_b")).alias("parent")
        )
        parent_points = points.withColumn("parent", _cube_index(cube_side)).join(
            parent_cubes, "parent", "left_semi"
        )
        cube_side /= _SUBDIVISION_FACTOR
        child_cubes = _summarise_cubes(parent_points, cube_side, "parent")
        pairs = (
            unresolved.select("cube_a", "cube_b")
            .join(
                child_cubes.selectExpr("summary.parent AS cube_a", "summary AS a"),
                "cube_a",
            )
            .join(
                child_cubes.selectExpr("summary.parent AS cube_b", "summary AS b"),
                "cube_b",
            )
        )
        candidates = _filter_candidate_pairs(pairs, max_chord)
        edges = edges.union(
            candidates.filter("linked").select("cell_a", "cell_b").distinct()
        )


def _cube_index(cube_side: float) -> Column:
    return struct(*(floor(col(axis) / cube_side).alias(axis) for axis in _AXES))


def _squared_length(component_template: str) -> str:
    """Build SQL for a vector's squared length from a template for its ``{axis}`` component."""
    return " + ".join(
        f"pow({component_template.format(axis=axis)}, 2)" for axis in _AXES
    )


def _summarise_cubes(
    points: DataFrame, cube_side: float, *extra_group_cols: str
) -> DataFrame:
    """Return one ``summary`` per non-empty cube, ``complete`` if all its points are extremes."""
    point = "struct(x, y, z)"
    extremes = ", ".join(
        f"{agg_func}(struct({axis}, {point} AS point)).point"
        for axis in _AXES
        for agg_func in ("min", "max")
    )
    cubes = points.groupBy(
        *extra_group_cols, "cell", _cube_index(cube_side).alias("cube")
    ).agg(
        expr(f"array_distinct(array({extremes})) AS extremes"),
        struct(*(F.min(axis).alias(axis) for axis in _AXES)).alias("low"),
        struct(*(F.max(axis).alias(axis) for axis in _AXES)).alias("high"),
        count("*").alias("points"),
    )
    is_complete = expr("points = size(extremes)") | (cube_side < _MIN_CUBE_SIDE)
    return materialize(
        cubes.select(struct("*", is_complete.alias("complete")).alias("summary"))
    )


def _find_neighbour_pairs(
    summaries: DataFrame, cube_side: float, max_chord: float
) -> DataFrame:
    """Pair each cube with the cubes within ``max_chord`` that intersect the Earth's surface.

    Only lexicographically greater cube indices are considered, so each pair appears once.
    """
    offsets = [
        offset
        for offset in itertools.product(range(-2, 3), repeat=3)
        if offset > (0, 0, 0)
    ]
    offsets_sql = ", ".join(
        f"struct({x} AS x, {y} AS y, {z} AS z)" for x, y, z in offsets
    )
    neighbour_index = struct(
        *(expr(f"a.cube.{axis} + step.{axis} AS {axis}") for axis in _AXES)
    )
    box_distance_sq = _squared_length(
        f"greatest(0, other.{{axis}} * {cube_side}D - a.high.{{axis}},"
        f" a.low.{{axis}} - (other.{{axis}} + 1) * {cube_side}D)"
    )
    centre_norm_sq = _squared_length(f"(other.{{axis}} + 0.5D) * {cube_side}D")
    return (
        summaries.selectExpr("summary AS a", f"explode(array({offsets_sql})) AS step")
        .select("a", neighbour_index.alias("other"))
        .filter(
            f"abs(sqrt({centre_norm_sq}) - {EARTH_RADIUS_METRES}D) <= {max_chord / 2}D"
        )
        .filter(f"{box_distance_sq} <= {1.001 * max_chord**2}D")
        .join(summaries.selectExpr("summary.cube AS other", "summary AS b"), "other")
    )


def _filter_candidate_pairs(pairs: DataFrame, max_chord: float) -> DataFrame:
    """Keep the pairs of cube summaries ``a`` and ``b`` that are ``linked`` or still unresolved."""
    max_chord_sq = f"{max_chord**2}D"
    box_distance_sq = _squared_length(
        "greatest(0, a.low.{axis} - b.high.{axis}, b.low.{axis} - a.high.{axis})"
    )
    is_neighbour = f"{_squared_length('p.{axis} - q.{axis}')} <= {max_chord_sq}"
    return materialize(
        pairs.filter(f"{box_distance_sq} <= {max_chord_sq}")
        .withColumn(
            "linked",
            expr(f"exists(a.extremes, p -> exists(b.extremes, q -> {is_neighbour}))"),
        )
        .filter("NOT (a.complete AND b.complete) OR linked")
        .selectExpr(
            "a.cell AS cell_a",
            "b.cell AS cell_b",
            "a.cube AS cube_a",
            "b.cube AS cube_b",
            "linked",
        )
    )
