"""Exact grid-based DBSCAN in two dimensions (Gunawan, 2013).

Cells are small enough that all points in a cell are neighbours. In a cell with at least ``min_points`` points, every
point is therefore a core point, and only points in sparse cells need a neighbour search. Clusters are connected
components of cells rather than of points, so the denser the data, the less of it needs distance checks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchloom.functions.columns import union_all
from watchloom.functions.numbers import exceeds
from watchloom.operators.graph import connected_components
from watchloom.operators.joins import join_skewed
from watchloom.session import materialize

# Cell side as a fraction of the radius: just under 1 / sqrt(2). Neighbours are then at most two cells apart.
_CELL_SIDE_RATIO = 0.7

_SITE_KEYS = ("scope", "x", "y")
_CELL_KEYS = ("scope", "column", "row")
_EDGE_COLUMNS = ("scope", "source", "target")


def dbscan(points: DataFrame, radius: float, min_points: int) -> DataFrame:
    """Add ``role`` and ``cluster_id`` to ``(scope, id, x, y)``, clustering each scope independently.

    A cluster's id is its lowest core point id. A border point is assigned to the adjacent cluster with the lowest id.
    """
    sites = materialize(_aggregate_sites(points, _CELL_SIDE_RATIO * radius, min_points))
    neighbours = materialize(_find_sparse_site_neighbours(sites, radius))
    neighbour_counts = neighbours.groupBy(*_SITE_KEYS, "cell", "first_id").agg(
        F.sum("other.weight").alias("neighbours")
    )
    cores = union_all(
        [
            sites.filter("dense"),
            neighbour_counts.filter(F.col("neighbours") >= min_points),
        ]
    )
    cores = materialize(cores.select(*_SITE_KEYS, "cell", "first_id"))

    neighbour_exprs = (
        "scope",
        "struct(x, y) AS own",
        "cell AS source",
        "other.cell AS target",
        "other.x",
        "other.y",
    )
    core_neighbours = neighbours.selectExpr(*neighbour_exprs).join(
        cores, list(_SITE_KEYS), "left_semi"
    )
    edges = [
        cores.selectExpr("scope", "cell AS source", "cell AS target"),
        core_neighbours.select(*_EDGE_COLUMNS, "own.*")
        .join(cores, list(_SITE_KEYS), "left_semi")
        .select(*_EDGE_COLUMNS),
        _find_connected_dense_cells(
            sites.filter("dense"), _CELL_SIDE_RATIO * radius, radius
        ),
    ]
    memberships = [
        cores.selectExpr(*_SITE_KEYS, "cell", "'core' AS role"),
        core_neighbours.selectExpr(
            "scope", "own.*", "target AS cell", "'border' AS role"
        ),
    ]
    roles = (
        union_all(memberships)
        .join(_assign_cell_clusters(union_all(edges), cores), ["scope", "cell"])
        .groupBy(*_SITE_KEYS)
        .agg(F.max("role").alias("role"), F.min("cluster_id").alias("cluster_id"))
    )
    return join_skewed(points, roles, _SITE_KEYS, "left").fillna({"role": "noise"})


def _aggregate_sites(points: DataFrame, cell_side: float, min_points: int) -> DataFrame:
    """Group points into sites (distinct positions) with a point count ``weight``, a ``cell`` id and its ``dense`` flag."""
    sites = points.groupBy(*_SITE_KEYS).agg(
        F.count("*").alias("weight"), F.min("id").alias("first_id")
    )
    sites = sites.selectExpr(
        "*", f"rint(x / {cell_side}d) AS column", f"rint(y / {cell_side}d) AS row"
    )
    cells = sites.groupBy(*_CELL_KEYS).agg(
        (F.sum("weight") >= min_points).alias("dense"), F.min("first_id").alias("cell")
    )
    return join_skewed(sites, cells, _CELL_KEYS)


def _find_sparse_site_neighbours(sites: DataFrame, radius: float) -> DataFrame:
    """Pair each site in a sparse cell with every ``other`` site within ``radius``, searching at most 25 cells per site."""
    candidates = sites.select(
        *_CELL_KEYS, F.struct("x", "y", "weight", "cell").alias("other")
    )
    return (
        _explode_neighbour_cells(sites.filter("NOT dense"))
        .join(candidates, list(_CELL_KEYS))
        .filter(_is_within_radius(F.expr("x - other.x"), F.expr("y - other.y"), radius))
        .select(*_SITE_KEYS, "cell", "first_id", "other")
    )


def _assign_cell_clusters(edges: DataFrame, cores: DataFrame) -> DataFrame:
    """Return the ``cluster_id`` of each ``cell`` that contains a core point."""
    components = connected_components(materialize(edges.distinct()), "scope")
    components = materialize(components.withColumnRenamed("node", "cell"))
    members = cores.join(components, ["scope", "cell"])
    cluster_ids = members.groupBy("scope", "component").agg(
        F.min("first_id").alias("cluster_id")
    )
    return join_skewed(components, cluster_ids, ["scope", "component"])


def _is_within_radius(dx: Column, dy: Column, radius: float) -> Column:
    return ~exceeds(dx * dx + dy * dy, radius**2)


def _explode_neighbour_cells(df: DataFrame) -> DataFrame:
    for axis in ("column", "row"):
        neighbour_indices = F.expr(
            f"transform(sequence(-2, 2), step -> `{axis}` + step)"
        )
        df = df.withColumn(axis, F.explode(F.array_distinct(neighbour_indices)))
    return df


def _find_connected_dense_cells(
    sites: DataFrame, cell_side: float, radius: float
) -> DataFrame:
    """Find pairs of dense cells with points within ``radius`` of each other, without comparing all point pairs.

    Two bounding boxes are connected if any of their extreme points are neighbours, and disconnected if their bounds
    are more than ``radius`` apart. The few undecided pairs are subdivided into smaller boxes until all are resolved.
    """

    def build_box_key(level: int) -> str:
        size = cell_side / 4**level
        return (
            f"struct(rint(x / {size}d) AS x, rint(y / {size}d) AS y)"
            if level
            else "struct(0d AS x, 0d AS y)"
        )

    def build_boxes(level: int) -> DataFrame:
        """Group each cell's sites into bounding boxes. ``path`` holds the keys of a box and its ancestors."""
        path = F.expr(
            f"array({', '.join(build_box_key(depth) for depth in range(level + 1))}) AS path"
        )
        extreme_points = ", ".join(
            f"{agg}_by(struct(x, y), {axis})"
            for agg in ("min", "max")
            for axis in ("x", "y", "x + y", "x - y")
        )
        bounds = "min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1"
        box_expr = f"struct({bounds}, array_distinct(array({extreme_points})) AS rim)"
        return sites.groupBy(*_CELL_KEYS, "cell", path).agg(
            F.expr(box_expr).alias("box")
        )

    def as_endpoint(df: DataFrame, endpoint: str, *extra_exprs: str) -> DataFrame:
        return df.selectExpr(
            "scope",
            f"cell AS {endpoint}",
            f"path AS {endpoint}_path",
            f"box AS {endpoint}_box",
            *extra_exprs,
        )

    def box_gap(axis: str) -> Column:
        return F.expr(
            f"greatest(source_box.{axis}0 - target_box.{axis}1, target_box.{axis}0 - source_box.{axis}1, 0d)"
        )

    def is_near_target(point: Column) -> Column:
        return F.exists(
            "target_box.rim",
            lambda other: _is_within_radius(
                point["x"] - other["x"], point["y"] - other["y"], radius
            ),
        )

    is_connected = F.exists("source_box.rim", is_near_target)
    source, target = (
        as_endpoint(build_boxes(0), endpoint, "column", "row")
        for endpoint in ("source", "target")
    )
    pairs = (
        _explode_neighbour_cells(source)
        .join(target, list(_CELL_KEYS))
        .filter("source < target")
    )
    edges, level = [], 0
    while True:
        pairs = pairs.filter(_is_within_radius(box_gap("x"), box_gap("y"), radius))
        pairs = materialize(
            pairs.select(
                *_EDGE_COLUMNS,
                "source_path",
                "target_path",
                is_connected.alias("touch"),
            )
        )
        edges.append(pairs.filter("touch").select(*_EDGE_COLUMNS))
        if pairs.filter("NOT touch").isEmpty():
            return union_all(edges)
        level += 1
        pairs = pairs.join(edges[-1], list(_EDGE_COLUMNS), "left_anti")
        pairs = pairs.selectExpr(
            *_EDGE_COLUMNS, "source_path AS source_outer", "target_path AS target_outer"
        )
        for endpoint in ("source", "target"):
            child_boxes = as_endpoint(
                build_boxes(level),
                endpoint,
                f"slice(path, 1, {level}) AS {endpoint}_outer",
            )
            pairs = pairs.join(child_boxes, ["scope", endpoint, f"{endpoint}_outer"])
