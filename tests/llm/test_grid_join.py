"""Test the grid order join against a brute-force cosine similarity matrix."""

import math

import numpy as np
import pytest

from ledgerkit.llm.grid_join import (
    close_blocks,
    assign_leaves,
    link_embeddings,
    compute_candidate_mask,
)
from ledgerkit.session import local_frame
from tests.llm.corpora import label_connected_components, with_clashing_columns
from tests.support import to_sorted_rows

COLUMNS = "vec_id long, embedding array<double>, label int"
GROUP_SIZES = "label int, width int, size int"


@pytest.mark.parametrize(("width", "leaf_size"), [(4, 25), (8, 3), (32, 2_048)])
def test_links_and_components_match_brute_force(spark, width, leaf_size):
    rng = np.random.default_rng(width)
    centroids = rng.normal(size=(120, width))
    vectors = np.vstack(
        (
            centroids[rng.integers(120, size=450)] + rng.normal(0, 0.14, (450, width)),
            centroids[0] + rng.normal(0, 0.05, (200, width)),
            np.repeat(centroids[:2], 25, axis=0),
        )
    )
    vectors = rng.permutation(vectors)
    labels = (rng.random(700) < 0.2).astype(int)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    components = label_connected_components(700, np.argwhere(adjacency).tolist())

    df = local_frame(
        spark, list(zip(range(700), vectors.tolist(), labels.tolist())), COLUMNS
    )
    expected = [
        (n, adjacency[n].sum() - 1, components[n], components[n] == n)
        for n in range(700)
    ]
    assert to_sorted_rows(link_embeddings(df, leaf_size=leaf_size)) == expected


def test_leaf_size_scales_with_label_size_up_to_task_limit(spark):
    labels_df = local_frame(
        spark, [(0, 8, 25), (1, 8, 200), (2, 1 << 16, 200)], GROUP_SIZES
    )
    ordered_df = labels_df.selectExpr(
        "label", "width", "explode(sequence(0, size - 1)) AS place"
    )
    ordered_df = ordered_df.selectExpr(
        "*", "place DIV 70 AS run", "run * 1000 + place AS sequence"
    )
    sizes_df = (
        assign_leaves(ordered_df, leaf_size=10, leaves_per_label=4)
        .groupBy("label", "leaf")
        .count()
    )
    assert [size for _, _, size in to_sorted_rows(sizes_df)] == [
        10,
        10,
        5,
        *[50] * 4,
        *[32] * 6,
        8,
    ]


def test_distant_blocks_are_skipped():
    positions = np.linspace(-1, 1, 8_192)[:, None]
    full_range = slice(0, 8_192)
    block_pairs = list(close_blocks(positions, 0.05, full_range, full_range))
    assert {(right.start - left.start) // 256 for left, right in block_pairs} == {0, 1}
    assert len(block_pairs) == 32 + 31


@pytest.mark.parametrize("reach", [1e-6, 1e-3, 0.2])
@pytest.mark.parametrize("in_left", [1_500, 2_500])
def test_candidate_mask_keeps_pairs_at_distance_threshold_and_prunes_distant_points(
    reach, in_left
):
    directions = np.random.default_rng(7).normal(size=(2_500, 24))
    unit_vectors, offsets = np.split(
        directions / np.linalg.norm(directions, axis=1, keepdims=True), [1_500]
    )
    points = (1 - reach) * unit_vectors
    quantized_points = np.vstack((points, points[:1_000] + reach * offsets)).astype(
        np.float16
    )
    expected = [True] * 1_000 + [False] * 500 + [True] * 1_000
    assert (
        compute_candidate_mask(quantized_points, in_left, 8, reach).tolist() == expected
    )


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *((n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)),
        *[(12, [1.0, 1.0], None), (13, [1.0, 1.0], None), (14, [1.0, 1.0, 0.0], 1)],
        *[
            (20, [1.0, 1.0], 1),
            (20, [1.0, 1.0], 1),
            (21, [1e300, 1e300], 1),
            (22, [1e-300] * 2, 1),
        ],
        (None, [1.0, 1.0], 1),
    ]
    result_df = link_embeddings(
        with_clashing_columns(local_frame(spark, rows, COLUMNS))
    )
    assert to_sorted_rows(result_df) == [
        (None, 0, None, True),
        *((n, 0, n, True) for n in range(15)),
        *((n, 2, 20, n == 20) for n in (20, 20, 21, 22)),
    ]


def test_empty_table_has_no_links(spark):
    assert (
        link_embeddings(local_frame(spark, [], COLUMNS), label_column=None).collect()
        == []
    )
