"""Test relational and graph operators against brute-force reference implementations."""

import random
import statistics
from collections import Counter
from pathlib import Path

import pytest

from ledgerkit.operators import graph
from ledgerkit.operators.dedupe import latest_by
from ledgerkit.operators.grouping import summarize, top_n_per_key
from ledgerkit.operators.joins import filter_by_keys, join_ranges, join_dimension
from ledgerkit.operators.median import exact_median
from ledgerkit.operators.ordered import (
    SEQUENCE_CHUNK_SIZE,
    explode_range,
    with_previous,
)
from ledgerkit.session import local_frame, shared_folder
from tests.support import get_physical_plan, to_sorted_rows


def make_edges_df(spark, edges):
    return local_frame(spark, edges, "source string, target string")


def generate_random_edges(seed, num_nodes, num_edges):
    rng = random.Random(seed)
    return [
        (f"n{rng.randrange(num_nodes)}", f"n{rng.randrange(num_nodes)}")
        for _ in range(num_edges)
    ]


def chain(prefix, length):
    return [(f"{prefix}{i}", f"{prefix}{i + 1}") for i in range(length)]


def compute_shortest_distances(edges, start):
    distances, frontier, distance = {}, {start}, 0
    while frontier:
        distance += 1
        frontier = {b for a, b in edges if a in frontier and b not in distances}
        distances |= dict.fromkeys(frontier, distance)
    return distances


def test_latest_by_keeps_latest_row_and_preserves_nulls(spark):
    rows = [("a", 1, "old"), ("a", 2, None), ("a", 2, None), (None, 1, "keyless")]
    df = local_frame(spark, rows, "key string, version int, `from` string")
    assert to_sorted_rows(latest_by(df, ["key"], "version")) == [
        (None, 1, "keyless"),
        ("a", 2, None),
    ]


def test_join_dimension_uses_skew_join_between_aggregations(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    fact_df = spark.range(0, 100_000, 1, 8).selectExpr(
        "if(id % 10 < 8, 0, id) AS key", "id"
    )
    dimension_df = summarize(spark.range(100_000), ["id AS key"], "count(*) AS weight")
    totals_df = summarize(
        join_dimension(fact_df, dimension_df, ["key"]),
        ["key"],
        "sum(weight)",
        "max(id)",
    )
    assert "skew=true" in get_physical_plan(totals_df)
    assert to_sorted_rows(totals_df)[0] == (0, 80_000, 99_997)


def test_top_n_per_key_applies_limit_before_shuffle(spark):
    numbers_df = spark.range(0, 100, 1, 4).selectExpr("id % 2 AS key", "id")
    top_df = top_n_per_key(numbers_df, ["key"], 2, "id")
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)
    assert to_sorted_rows(top_df) == [(0, 0, 1), (0, 2, 2), (1, 1, 1), (1, 3, 2)]


def test_join_ranges_matches_points_to_containing_ranges(spark):
    points = [5, 6, 7, 5_000, 10**12]
    ranges = [(0, 4), (0, 5), (6, 6), (7, 10**18), (8, 4_999), (10**13, 10**14)]
    joined_df = join_ranges(
        local_frame(spark, [(p,) for p in points], "p bigint"),
        local_frame(spark, ranges, "low bigint, high bigint"),
        "p",
        "low",
        "high",
    )
    assert to_sorted_rows(joined_df) == sorted(
        (p, a, b) for p in points for a, b in ranges if a <= p <= b
    )
    assert "NestedLoop" not in get_physical_plan(joined_df)


def test_with_previous_carries_value_across_empty_buckets(spark):
    rng = random.Random(1)
    times = rng.sample(range(900), 300)
    rows = [(rng.choice("aab"), t, t if rng.random() < 0.1 else None) for t in times]
    df = local_frame(spark, rows, "key string, t int, v int")
    expected = [
        (
            k,
            t,
            v,
            max(
                (w for j, s, w in rows if j == k and s < t and w is not None),
                default=None,
            ),
        )
        for k, t, v in sorted(rows)
    ]
    assert (
        to_sorted_rows(with_previous(df, ["key"], ["t"], "t DIV 10", "v")) == expected
    )


def test_explode_range_handles_multi_chunk_and_empty_ranges(spark):
    df = local_frame(spark, [(3, 2 * SEQUENCE_CHUNK_SIZE + 3), (5, 4)], "a int, b int")
    numbers = [row.n for row in explode_range(df, "a", "b", "n").collect()]
    assert numbers == list(range(3, 2 * SEQUENCE_CHUNK_SIZE + 4))


@pytest.mark.parametrize("sort_limit", [1, 1_000])
def test_medians_are_exact(spark, sort_limit):
    rng = random.Random(2)
    groups = {
        "one": [3.0],
        "far apart": [0.0, 1e300],
        "zeros": [0.0, 0.0, 0.0, 5e-324],
        "ties": [2.0] * 7 + [9.0] * 7,
        "narrow": [1 + rng.random() * 1e-13 for _ in range(200)],
        "two narrow": [
            base + rng.random() * 1e-7 for base in (1, 50) for _ in range(40)
        ],
        "wide": [rng.lognormvariate(0, 30) for _ in range(301)],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = local_frame(spark, [*rows, ("none", None)], "key string, v double")
    medians = dict(exact_median(df, ["key"], "v", sort_limit).collect())
    expected = {key: statistics.median(values) for key, values in groups.items()}
    assert medians == pytest.approx(expected, rel=3e-16, abs=0)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    star = [("hub", f"leaf{i}") for i in range(50)]
    edges = [
        *chain("c", 60),
        *star,
        *star,
        *generate_random_edges(3, 120, 70),
        ("alone", "alone"),
    ]
    undirected_edges = edges + [(b, a) for a, b in edges]
    components = {
        node: compute_shortest_distances(undirected_edges, node)
        for node, _ in undirected_edges
    }
    actual_df = graph.connected_components(make_edges_df(spark, edges))
    expected = [
        (node, min(component), len(component)) for node, component in components.items()
    ]
    assert to_sorted_rows(actual_df) == sorted(expected)


@pytest.mark.parametrize(
    "algorithm", [graph.connected_components, graph.page_rank, graph.shortest_distances]
)
def test_iterative_algorithms_clean_up_intermediate_results(spark, algorithm):
    shared_dir = Path(shared_folder(spark))
    existing_paths = set(shared_dir.iterdir())
    assert algorithm(make_edges_df(spark, chain("c", 5))).count() > 0
    assert len(set(shared_dir.iterdir()) - existing_paths) == 1


@pytest.mark.parametrize("broadcast_keys", [0, 10])
def test_filter_by_keys_returns_same_rows_with_and_without_broadcast(
    spark, broadcast_keys
):
    df, keys_df = spark.range(5), spark.range(3, 9)
    for how, expected in (("semi", [(3,), (4,)]), ("anti", [(0,), (1,), (2,)])):
        assert (
            to_sorted_rows(
                filter_by_keys(df, df["id"], keys_df, 6, how, broadcast_keys)
            )
            == expected
        )


def test_page_rank_redistributes_dangling_node_scores(spark):
    edges = generate_random_edges(4, 40, 70) * 2
    nodes = {node for edge in edges for node in edge}
    unique_edges = set(edges)
    out_degree = Counter(a for a, _ in unique_edges)
    in_degree = Counter(b for _, b in unique_edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(10):
        base_score = (
            0.15 + 0.85 * sum(scores[n] for n in nodes if not out_degree[n])
        ) / len(nodes)
        inflow = {
            n: sum(scores[a] / out_degree[a] for a, b in unique_edges if b == n)
            for n in nodes
        }
        scores = {n: base_score + 0.85 * inflow[n] for n in nodes}
    expected = sorted(
        (n, in_degree[n], out_degree[n], pytest.approx(scores[n], rel=1e-12))
        for n in nodes
    )
    assert to_sorted_rows(graph.page_rank(make_edges_df(spark, edges))) == expected


def test_shortest_distances_have_no_depth_limit(spark):
    edges = [
        *chain("c", 37),
        ("c37", "c20"),
        *generate_random_edges(5, 15, 20),
        ("self", "self"),
    ]
    expected = {
        (a, b, d)
        for a, _ in edges
        for b, d in compute_shortest_distances(edges, a).items()
    }
    assert to_sorted_rows(
        graph.shortest_distances(make_edges_df(spark, edges))
    ) == sorted(expected)


@pytest.mark.parametrize("length", [1, 2, 7, 8, 9])
def test_depths_are_null_only_for_nodes_reachable_from_cycle(spark, length):
    edges = [
        *chain("c", length),
        ("c0", f"c{length}"),
        *chain("r", 20),
        ("r3", "r0"),
        ("c1", "r9"),
    ]
    names = sorted({node for edge in edges for node in edge} | {"lone"})
    nodes_df = local_frame(spark, [(name,) for name in names], "node string")
    depths = dict(graph.longest_depths(nodes_df, make_edges_df(spark, edges)).collect())
    assert depths == {
        **dict.fromkeys(names),
        "lone": 0,
        **{f"c{i}": i for i in range(length + 1)},
    }
