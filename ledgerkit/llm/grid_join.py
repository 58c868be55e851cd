"""Exact near-duplicate embedding detection using an epsilon grid order join (Boehm et al., 2001).

For unit vectors, a cosine similarity of at least t means a distance of at most
epsilon = sqrt(2 - 2t). Vectors are projected onto their leading principal axes, which never
increases distances, and sorted by cell in a grid of width epsilon. The sorted sequence is then
self-joined recursively: interval pairs whose bounding boxes are more than epsilon apart are pruned,
and the rest are split.

The upper levels of the recursion are Spark joins on bounding boxes only. Each remaining pair of
leaf intervals becomes a *tile*, a task that continues the recursion down to small matrix products.
Tiles are processed in two passes. The filter pass prunes most pairs using half-precision
projections onto a larger set of axes (the ``outline`` column). The verification pass loads full
vectors for the remaining candidates only. Tiles return link counts and a spanning forest instead
of pairs, and identical vectors are deduplicated before the join.

The result is exact for any input. Pruning is effective when the leading axes explain much of the
variance; otherwise the filter pass remains quadratic within a label. Each projection is shuffled
once per tile of its leaf, so labels with many vectors use larger leaves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm import ragged
from ledgerkit.llm.columns import (
    quoted_col,
    make_struct_array,
    apply_arrow_udf,
    with_struct_fields,
)
from ledgerkit.operators.dedupe import latest_by
from ledgerkit.operators.graph import connected_components
from ledgerkit.operators.grouping import summarize
from ledgerkit.operators.joins import join_dimension
from ledgerkit.operators.stages import StagingArea
from ledgerkit.session import materialize

FAN_OUT = 8
_GROUP_KEY = ["label", "width"]
_TILE_KEY = [*_GROUP_KEY, "left", "right"]
_BLOCK_ROWS, _OUTLINE_BLOCK_ROWS = 256, 1_024
# Cap leaf growth at this many vector components. Each vector counts as at least _LEAST_WIDTH.
_LEAF_COMPONENTS, _LEAST_WIDTH = 1 << 21, 64
# Added to epsilon so that rounding error never prunes a pair exactly at the threshold.
_TOLERANCE = 1e-7
# float16 rounding shifts each of two projections by at most 2 ** -11; allow twice the total error.
_PROJECTION_TOLERANCE = 2**-9


def link_embeddings(
    vectors: DataFrame,
    threshold: float = 0.98,
    *,
    grid_axes: int = 8,
    leaf_size: int = 2_048,
    leaves_per_label: int = 32,
    sample_size: int = 2_048,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Link same-label vectors whose double-precision cosine similarity is at least ``threshold``.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of other vectors directly
    linked to it), ``component_id`` (the minimum id in its connected component) and ``kept``
    (whether it has that minimum id).

    Ids must be integers. A vector has no links if its label is null, or if it is null, all zeros or
    contains a null or non-finite value. Vectors of different dimensions never link. Rows with the
    same id count as one vector and get the same result. Rows with a null id are kept and unlinked.
    If ``label_column`` is None, all vectors are compared. The threshold is inclusive, other columns
    are ignored, and empty input gives empty output.

    Each leaf holds ``leaf_size`` vectors. If a label would have more than ``leaves_per_label``
    leaves, they grow up to a per-task memory limit. The principal axes are fitted on at most
    ``sample_size`` vectors. These settings and ``grid_axes`` affect performance, never the result.
    """
    if not -1 <= threshold < 1:
        raise ValueError("the threshold must be a cosine below 1")
    reach = math.sqrt(2 - 2 * threshold) + _TOLERANCE
    input_df = vectors.select(
        quoted_col(id_column).cast("long").alias("id"),
        (quoted_col(label_column) if label_column else F.lit(0)).alias("label"),
        quoted_col(vector_column).alias("vector"),
    )
    valid_df = input_df.filter(
        "id IS NOT NULL AND label IS NOT NULL AND exists(vector, x -> x != 0)"
        " AND forall(vector, x -> abs(x) < double('inf'))"
    )
    with StagingArea(vectors.sparkSession) as staging:
        valid_df = staging.write(latest_by(valid_df, ["id"], "xxhash64(label, vector)"))
        points = staging.write(
            summarize(
                valid_df, ["label", "vector"], "min(id) AS point", "count(*) AS copies"
            )
        )
        axes = _compute_principal_axes(points, grid_axes, sample_size)
        sorted_df = staging.write(_sort_in_grid_order(points, axes, grid_axes, reach))
        sorted_df = assign_leaves(sorted_df, leaf_size, leaves_per_label)
        leaf_pairs = _find_candidate_leaf_pairs(sorted_df, grid_axes, reach, staging)
        candidates = staging.write(
            _find_candidate_points(sorted_df, leaf_pairs, grid_axes, reach)
        )
        tiles = sorted_df.drop("outline").join(candidates, "point").groupBy(*_TILE_KEY)

        def join_tile(tile: pa.Table) -> pa.Table:
            return _join_tile(tile, threshold, reach)

        matches = staging.write(
            tiles.applyInArrow(join_tile, "point long, links long, leader long")
        )
        forest = matches.filter("point != leader").selectExpr(
            "point AS source", "leader AS target"
        )
        components = connected_components(forest).selectExpr(
            "node AS point", "component"
        )
        linked_points = (
            points.join(
                summarize(matches, ["point"], "sum(links) AS links"), "point", "left"
            )
            .join(components, "point", "left")
            .filter("copies > 1 OR links > 0")
        )
        component_members = materialize(
            join_dimension(
                valid_df, linked_points, ["label", "vector"], "inner"
            ).selectExpr(
                "id",
                "copies - 1 + coalesce(links, 0) AS n_links",
                "coalesce(component, point) AS component",
            )
        )
    return join_dimension(input_df.select("id"), component_members, ["id"]).selectExpr(
        "id AS vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component, id) AS component_id",
        "coalesce(component = id, true) AS kept",
    )


def _compute_principal_axes(
    points: DataFrame, grid_axes: int, sample_size: int
) -> np.ndarray:
    """Return the principal axes as orthonormal columns, in descending order of variance.

    Returns enough axes for the ``outline`` projection, whose size grows with the vector dimension,
    and pads with zero columns if too few are available.
    """
    sample = (
        points.orderBy(F.xxhash64("point"))
        .limit(sample_size)
        .select("vector")
        .toArrow()
    )
    vectors = sample["vector"].combine_chunks()
    if not len(vectors):
        return np.zeros((1, grid_axes))
    unit_vectors = _normalize_vectors(
        vectors, int(np.median(vectors.value_lengths().to_numpy()))
    )
    num_axes = 2 * grid_axes + unit_vectors.shape[1] // 8
    axes = (
        np.linalg.svd(unit_vectors - unit_vectors.mean(axis=0), full_matrices=False)
        .Vh[:num_axes]
        .T
    )
    return np.pad(axes, ((0, 0), (0, num_axes - axes.shape[1])))


def _sort_in_grid_order(
    points: DataFrame, axes: np.ndarray, grid_axes: int, reach: float
) -> DataFrame:
    """Add ``position`` and ``outline`` projections and a ``sequence`` increasing in grid order."""

    def project(vectors: pa.Array) -> pa.Array:
        projected = _normalize_vectors(vectors, len(axes)) @ axes
        offsets = np.arange(len(vectors) + 1) * axes.shape[1]
        return make_struct_array(
            position=ragged.to_list_array(
                projected[:, :grid_axes].ravel(), [grid_axes] * len(vectors)
            ),
            outline=ragged.to_binary_array(np.float16(projected).ravel(), offsets).cast(
                pa.binary()
            ),
        )

    projection = apply_arrow_udf(
        project, "position array<double>, outline binary", F.col("vector")
    )
    projected_df = with_struct_fields(
        points.withColumn("width", F.size("vector")), projection
    )
    sort_keys = [
        *_GROUP_KEY,
        F.transform("position", lambda x: F.floor(x / reach)),
        "point",
    ]
    return (
        projected_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"run": F.spark_partition_id(), "sequence": F.monotonically_increasing_id()}
        )
    )


def assign_leaves(
    sorted_df: DataFrame, leaf_size: int, leaves_per_label: int
) -> DataFrame:
    """Split each sorted group into numbered leaves using only per-partition row counts."""
    run_stats = summarize(
        sorted_df, [*_GROUP_KEY, "run"], "min(sequence) AS first", "count(*) AS size"
    )
    window = f"PARTITION BY {', '.join(_GROUP_KEY)}"
    target_size = f"ceil(sum(size) OVER ({window}) / {leaves_per_label})"
    max_size = f"{_LEAF_COMPONENTS} DIV greatest(width, {_LEAST_WIDTH})"
    offsets_df = run_stats.selectExpr(
        *_GROUP_KEY,
        "run",
        f"sum(size) OVER ({window} ORDER BY run) - size - first AS shift",
        f"greatest({leaf_size}, least({target_size}, {max_size})) AS step",
    )
    leaf_expr = "(sequence + shift) DIV step AS leaf"
    return join_dimension(sorted_df, offsets_df, [*_GROUP_KEY, "run"]).selectExpr(
        "* EXCEPT (run, shift, step)", leaf_expr
    )


def _find_candidate_leaf_pairs(
    sorted_df: DataFrame, grid_axes: int, reach: float, staging: StagingArea
) -> DataFrame:
    """Return the leaf pairs (``left`` <= ``right``) whose bounding boxes are within ``reach``."""

    def compute_bounding_boxes(
        df: DataFrame, interval_expr: str, low_column: str, high_column: str
    ) -> DataFrame:
        min_exprs = ", ".join(f"min({low_column}[{axis}])" for axis in range(grid_axes))
        max_exprs = ", ".join(
            f"max({high_column}[{axis}])" for axis in range(grid_axes)
        )
        keys = [*_GROUP_KEY, f"{interval_expr} AS part"]
        return summarize(
            df, keys, f"array({min_exprs}) AS low", f"array({max_exprs}) AS high"
        )

    squared_distance = " + ".join(
        f"pow(greatest(left_low[{axis}] - right_high[{axis}],"
        f" right_low[{axis}] - left_high[{axis}], 0), 2)"
        for axis in range(grid_axes)
    )
    leaves, max_leaf = staging.measure(
        compute_bounding_boxes(sorted_df, "leaf", "position", "position"), "max(part)"
    )
    span = 1
    while span <= (max_leaf or 0):
        span *= FAN_OUT

    pairs = leaves.filter("part = 0").selectExpr(
        *_GROUP_KEY, "0L AS left", "0L AS right"
    )
    while span > 1:
        span //= FAN_OUT
        intervals = compute_bounding_boxes(leaves, f"part DIV {span}", "low", "high")
        for side in ("left", "right"):
            children = (
                f"explode(sequence({side} * {FAN_OUT}, ({side} + 1) * {FAN_OUT} - 1))"
            )
            side_boxes = intervals.toDF(
                *_GROUP_KEY, side, f"{side}_low", f"{side}_high"
            )
            pairs = pairs.withColumn(side, F.expr(children)).join(
                side_boxes, [*_GROUP_KEY, side]
            )
        candidates = pairs.filter(
            f"left <= right AND {squared_distance} <= {reach**2!r}D"
        )
        pairs = staging.write(candidates.select(*_GROUP_KEY, "left", "right"))
    return pairs


def _find_candidate_points(
    sorted_df: DataFrame, leaf_pairs: DataFrame, grid_axes: int, reach: float
) -> DataFrame:
    """Return a row for each ``point`` and tile in which it may have a link.

    Each leaf is aggregated into a single row before being shuffled to its tiles.
    """

    def filter_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("leaf")
        points, projections = (
            tile[name].combine_chunks() for name in ("points", "outlines")
        )
        ids, (coords, _) = points.flatten(), ragged.from_binary_array(
            projections.flatten(), np.float16
        )
        ids = ids.filter(
            compute_candidate_mask(
                coords.reshape(len(ids), -1), len(points[0]), grid_axes, reach
            )
        )
        leaf_columns = {
            side: pa.repeat(tile[side][0], len(ids)) for side in ("left", "right")
        }
        return pa.table({"point": ids, **leaf_columns})

    members_expr = (
        "sort_array(collect_list(struct(sequence, point, outline))) AS members"
    )
    leaves = summarize(sorted_df, [*_GROUP_KEY, "leaf"], members_expr).selectExpr(
        *_GROUP_KEY, "leaf", "members.point AS points", "members.outline AS outlines"
    )
    tile_leaves = leaf_pairs.selectExpr(
        "*", "explode(array_distinct(array(left, right))) AS leaf"
    )
    tiles = leaves.join(tile_leaves, [*_GROUP_KEY, "leaf"]).groupBy(*_TILE_KEY)
    return tiles.applyInArrow(filter_tile, "point long, left long, right long")


def compute_candidate_mask(
    projections: np.ndarray, left_count: int, grid_axes: int, reach: float
) -> np.ndarray:
    """Flag the points in a tile that may be within ``reach`` of another, based on projections.

    The first ``left_count`` points are compared with the rest, or with each other if none remain.
    """
    projections, size = projections.astype(np.float32), len(projections)
    squared_norms = (projections**2).sum(axis=1, keepdims=True)
    # Append two columns so that the dot product of two rows equals their squared distance.
    left_matrix = np.hstack(
        (-2 * projections, squared_norms, np.ones_like(squared_norms))
    )
    right_matrix = np.hstack((projections, np.ones_like(squared_norms), squared_norms))
    reach += _PROJECTION_TOLERANCE
    max_squared_distance = (
        reach**2 + 4 * left_matrix.shape[1] * np.finfo(np.float32).eps
    )

    is_candidate = np.zeros(size, bool)
    indices = np.arange(size)
    find_blocks = partial(
        close_blocks, projections[:, :grid_axes], reach, rows=_OUTLINE_BLOCK_ROWS
    )
    for left, right in find_blocks(
        slice(0, left_count), slice(left_count % size, size)
    ):
        if (
            is_close := left_matrix[left] @ right_matrix[right].T
            <= max_squared_distance
        ).any():
            if right.start < left.stop:
                is_close &= indices[left, None] < indices[right]
            is_candidate[left] |= is_close.any(axis=1)
            is_candidate[right] |= is_close.any(axis=0)
    return is_candidate


def _join_tile(tile: pa.Table, threshold: float, reach: float) -> pa.Table:
    """Run the similarity join between two leaves, or within a single leaf.

    Returns each linked point with its link count (``links``) and the minimum id in its connected
    component within the tile (``leader``).
    """
    tile = tile.sort_by("sequence")
    size = len(tile)
    left_count = int((tile["leaf"].to_numpy() == tile["left"][0].as_py()).sum())
    unit_vectors = _normalize_vectors(
        tile["vector"].combine_chunks(), tile["width"][0].as_py()
    )
    positions = tile["position"].combine_chunks().flatten().to_numpy().reshape(size, -1)
    ids = tile["point"].to_numpy()
    copy_counts = tile["copies"].to_numpy()

    link_counts = np.zeros(size, np.int64)
    parents = np.arange(size)
    indices = np.arange(size)
    find_blocks = partial(close_blocks, positions, reach)
    for left, right in find_blocks(
        slice(0, left_count), slice(left_count % size, size)
    ):
        if (is_linked := unit_vectors[left] @ unit_vectors[right].T >= threshold).any():
            is_linked &= indices[left, None] < indices[right]
            link_counts[left] += is_linked @ copy_counts[right]
            link_counts[right] += copy_counts[left] @ is_linked
            parents = _union_pairs(
                parents, np.argwhere(is_linked).T + [[left.start], [right.start]]
            )

    min_ids = ids.copy()
    np.minimum.at(min_ids, parents, ids)
    return pa.table(
        {"point": ids, "links": link_counts, "leader": min_ids[parents]}
    ).filter(link_counts > 0)


def close_blocks(
    positions: np.ndarray,
    reach: float,
    left: slice,
    right: slice,
    rows: int = _BLOCK_ROWS,
) -> Iterator[tuple[slice, slice]]:
    """Recursively split two intervals and yield the block pairs that may contain a match.

    Each block has at most ``rows`` points. A match is a pair of points within ``reach`` whose left
    index is less than its right index.
    """
    if left.start >= right.stop - 1:
        return
    left_points = positions[left]
    right_points = positions[right]
    gaps = left_points.min(axis=0) - right_points.max(axis=0), right_points.min(
        axis=0
    ) - left_points.max(axis=0)
    if np.linalg.norm(np.maximum(*gaps).clip(min=0)) > reach:
        return
    if max(len(left_points), len(right_points)) <= rows:
        yield left, right
    elif len(left_points) >= len(right_points):
        for half in _split_interval(left):
            yield from close_blocks(positions, reach, half, right, rows)
    else:
        for half in _split_interval(right):
            yield from close_blocks(positions, reach, left, half, rows)


def _split_interval(interval: slice) -> tuple[slice, slice]:
    middle = (interval.start + interval.stop) // 2
    return slice(interval.start, middle), slice(middle, interval.stop)


def _union_pairs(parents: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Merge each pair in a union-find forest and return the fully path-compressed parent array."""
    while ((roots := parents[pairs])[0] != roots[1]).any():
        np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
        while (parents != (grandparents := parents[parents])).any():
            parents = grandparents
    return parents


def _normalize_vectors(vectors: pa.ListArray, width: int) -> np.ndarray:
    """L2-normalize vectors into float64 rows, then truncate or zero-pad them to ``width``."""
    sizes = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy().astype(np.float64)
    # Scale by the largest absolute value first to avoid overflow or underflow when squaring.
    values /= np.repeat(
        np.maximum.reduceat(np.abs(values), ragged.offsets(sizes)[:-1]), sizes
    )
    values /= np.repeat(np.sqrt(ragged.segment_sums(values**2, sizes)), sizes)
    matrix = np.zeros((len(sizes), width))
    matrix[np.arange(width) < sizes[:, None]] = values[
        ragged.concat_ranges(0, sizes) < width
    ]
    return matrix
