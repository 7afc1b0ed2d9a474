"""Exact geospatial nearest-neighbour search without a cross join.

Targets are indexed in a hierarchy of increasingly fine grid cells. Each point descends the tree,
pruning cells that cannot contain anything closer than the nearest target found so far. Pruning uses
the 3D bounding box of each cell's targets, so the poles and the antimeridian need no special
handling, and a point far from all targets costs no more than one close to them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleanery.operators.joins import join_on
from gleanery.workspace import materialize, repartition_small_input

EARTH_RADIUS_KM = 6371.0
AXES = "xyz"
# Level 0 has a western and an eastern cell; each level subdivides a cell into an 8 x 8 grid.
BITS_PER_LEVEL, FINEST_LEVEL = 3, 10
FINEST_CELLS_PER_AXIS = 2 ** (BITS_PER_LEVEL * FINEST_LEVEL)
TARGETS_PER_CELL = 32
# These levels have at most 8,192 cells, too few join keys to distribute a shuffle evenly.
BROADCAST_LEVELS = 2
# Unit-sphere distance (about 6 mm on Earth). Exceeds any rounding error, so ties are never pruned.
DISTANCE_TOLERANCE = 1e-9


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance in kilometres between two coordinates given in degrees."""
    cos_product = F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b))
    haversine = (
        F.sin(F.radians(lat_b - lat_a) / 2) ** 2
        + cos_product * F.sin(F.radians(lon_b - lon_a) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))


def filter_valid_coordinates(df: DataFrame) -> DataFrame:
    """Keep the rows whose `latitude` and `longitude` are within valid ranges."""
    return df.filter("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")


def _unit_vector() -> Column:
    return F.expr(
        "struct(cos(radians(latitude)) * cos(radians(longitude)) AS x,"
        " cos(radians(latitude)) * sin(radians(longitude)) AS y, sin(radians(latitude)) AS z)"
    )


def _cell(level: int | str) -> Column:
    """Return the cell ID for a row's coordinates at `level`, an integer or SQL expression."""
    shift = f"{BITS_PER_LEVEL} * ({FINEST_LEVEL} - ({level}))"
    row = f"least(floor((latitude + 90) / 180 * {FINEST_CELLS_PER_AXIS}), {FINEST_CELLS_PER_AXIS - 1})"
    column = f"least(floor((longitude + 180) / 180 * {FINEST_CELLS_PER_AXIS}), {2 * FINEST_CELLS_PER_AXIS - 1})"
    return F.expr(
        f"shiftleft(shiftright({row}, {shift}), 32) + shiftright({column}, {shift})"
    )


def _build_cell_tree(targets: DataFrame) -> tuple[DataFrame, int]:
    """Return the non-empty cells at every level and the search depth.

    The depth is the first level at which no cell exceeds `TARGETS_PER_CELL`, capped at
    `FINEST_LEVEL`, or 0 if there are no targets.
    """
    target_cells = targets.withColumn(
        "_level", F.explode(F.sequence(F.lit(1), F.lit(FINEST_LEVEL)))
    )
    target_cells = target_cells.select(
        "_level",
        _cell("_level - 1").alias("_cell"),
        _cell("_level").alias("_child"),
        _unit_vector().alias("at"),
    )
    tree = target_cells.groupBy("_level", "_cell", "_child").agg(
        F.count("*").alias("_targets"),
        F.min("at").alias("_sample"),
        F.struct(*[F.min(f"at.{axis}").alias(axis) for axis in AXES]).alias("_low"),
        F.struct(*[F.max(f"at.{axis}").alias(axis) for axis in AXES]).alias("_high"),
    )
    tree = materialize(tree)
    oversized_level = F.when(
        F.col("_targets") > TARGETS_PER_CELL, F.col("_level")
    ).otherwise(0)
    max_oversized_level = tree.agg(F.max(oversized_level)).first()[0]
    return tree, (
        0 if max_oversized_level is None else min(max_oversized_level + 1, FINEST_LEVEL)
    )


def _chord_length(delta_template: str) -> Column:
    """Return a vector's Euclidean norm, given a SQL template for its component on axis `{0}`."""
    squares = [f"({delta_template}) * ({delta_template})".format(axis) for axis in AXES]
    return F.expr(f"sqrt({' + '.join(squares)})")


def join_nearest(
    points: DataFrame, targets: DataFrame, label_cols: Sequence[str]
) -> DataFrame:
    """Return each distinct point with its nearest target's `label_cols` and `distance_km`.

    Both inputs must have valid `latitude` and `longitude`. Ties are broken by the lowest labels.
    If there are no targets, the labels and distance are null.
    """
    point_cols = points.columns
    locations = targets.groupBy("latitude", "longitude").agg(
        F.min(F.struct(*label_cols)).alias("_label")
    )
    locations = materialize(locations)
    tree, depth = _build_cell_tree(locations)
    if depth == 0:
        null_labels = {
            name: F.lit(None).cast(targets.schema[name].dataType) for name in label_cols
        }
        return points.distinct().withColumns(
            {**null_labels, "distance_km": F.lit(None).cast("double")}
        )

    sample_distance = _chord_length("_at.{0} - _sample.{0}")
    bbox_distance = _chord_length(
        "greatest(_low.{0} - _at.{0}, _at.{0} - _high.{0}, 0D)"
    )
    within_radius = bbox_distance <= F.col("_reach") + DISTANCE_TOLERANCE
    hemispheres = F.explode(F.expr("array(0L, 1L)"))
    initial_state = {"_at": _unit_vector(), "_reach": F.lit(2.0), "_cell": hemispheres}
    candidates = repartition_small_input(points.distinct()).withColumns(initial_state)
    for level in range(1, depth + 1):
        children = tree.filter(F.col("_level") == level)
        if level <= BROADCAST_LEVELS:
            children = F.broadcast(children)
        candidates = (
            join_on(candidates, children, ["_cell"])
            .filter(within_radius)
            .withColumn(
                "_reach", F.min(sample_distance).over(Window.partitionBy(*point_cols))
            )
            .filter(within_radius)
            .select(*point_cols, "_at", "_reach", F.col("_child").alias("_cell"))
        )

    leaves = locations.select(
        _cell(depth).alias("_cell"),
        _unit_vector().alias("_sample"),
        F.struct("latitude", "longitude").alias("_spot"),
        "_label",
    )
    coord_cols = ("latitude", "longitude", "_spot.latitude", "_spot.longitude")
    nearest = F.min(
        F.struct(
            great_circle_km(*map(F.col, coord_cols)).alias("distance_km"), "_label"
        )
    )
    return (
        join_on(candidates, leaves, ["_cell"])
        .filter(sample_distance <= F.col("_reach") + DISTANCE_TOLERANCE)
        .groupBy(*point_cols)
        .agg(nearest.alias("_best"))
        .select(*point_cols, "_best._label.*", "_best.distance_km")
    )
