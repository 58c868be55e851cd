"""Graph algorithms on edge DataFrames with ``source`` and ``target`` node names.

Each iteration is checkpointed to the shared folder, which keeps query plans small and limits
recomputation after executor loss to one iteration. Only the final result is retained.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame

from ledgerkit.operators.grouping import summarize
from ledgerkit.operators.joins import join_dimension
from ledgerkit.operators.stages import StagingArea
from ledgerkit.session import local_frame, materialize

_EDGES_PER_TASK = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (the minimum node name) and ``component_size``.

    Each node is contracted into its lowest neighbour until no edges remain, which collapses stars
    and cliques immediately. If an iteration fails to halve the edge count, the next one orders
    nodes by a reseeded hash instead of by name. This shrinks any graph, including long chains, by
    a constant factor (randomised contraction; Bögeholz, Brand and Todor, 2020).
    """
    with StagingArea(edges.sparkSession) as staging:
        graph, edge_count = staging.measure(_to_undirected(edges))
        if not edge_count:
            empty_df = graph.selectExpr(
                "source AS node", "source AS component", "0L component_size"
            )
            return local_frame(edges.sparkSession, [], empty_df.schema.toDDL())

        mappings, halved = [], True
        while edge_count:
            leaders = _lowest_neighbours(graph, None if halved else len(mappings))
            mappings.append(staging.write(_limit_partitions(leaders, edge_count)))
            merged = _relabel_nodes(
                _relabel_nodes(graph, "source", mappings[-1]), "target", mappings[-1]
            )
            contracted = _to_undirected(merged.filter("source != target"))
            contracted, new_count = staging.measure(
                _limit_partitions(contracted, edge_count)
            )
            staging.release(graph)
            graph, edge_count, halved = (
                contracted,
                new_count,
                2 * new_count <= edge_count,
            )

        roots = mappings.pop()
        for mapping in reversed(mappings):
            roots = _relabel_nodes(mapping, "leader", roots)
        roots = staging.write(roots) if mappings else roots
        components = summarize(
            roots, ["leader"], "min(node) AS component", "count(*) AS component_size"
        )
        return materialize(join_dimension(roots, components, ["leader"]).drop("leader"))


def page_rank(
    edges: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Return each ``node`` with its ``in_degree``, ``out_degree`` and PageRank ``score``.

    Each score is a base term shared by all nodes plus the damped ``inflow`` from incoming edges.
    Scores sum to one, so the base term, which includes the rank redistributed from dangling nodes,
    is derived from the total inflow. That total is computed while each iteration is written.
    """

    def with_scores(df: DataFrame) -> DataFrame:
        score = f"{(1 - damping * total_inflow) / node_count!r}D + {damping}D * coalesce(inflow, 0)"
        return join_dimension(df, inflows, ["id"]).selectExpr("*", f"{score} AS score")

    with StagingArea(edges.sparkSession) as staging:
        edges = staging.write(edges.select("source", "target").distinct())
        endpoints = edges.selectExpr(
            "stack(2, source, true, target, false) AS (node, sends)"
        )
        degrees = summarize(
            endpoints,
            ["node"],
            "count_if(NOT sends) AS in_degree",
            "count_if(sends) AS out_degree",
        )
        # Shuffle numeric IDs instead of names. Materialize the generated IDs to keep them stable.
        nodes, node_count = staging.measure(
            degrees.selectExpr("*", "monotonically_increasing_id() AS id"),
            "greatest(count(*), 1)",
        )
        sources = nodes.selectExpr("node AS source", "id", "out_degree")
        targets = nodes.selectExpr("node AS target", "id AS receiver")
        joined = join_dimension(
            join_dimension(edges, sources, ["source"]), targets, ["target"]
        )
        indexed_edges = staging.write(joined.drop("source", "target"))
        staging.release(edges)

        inflows, total_inflow = (
            nodes.selectExpr("id", "0D AS inflow").filter("false"),
            0.0,
        )
        for iteration in range(iterations):
            next_inflows = summarize(
                with_scores(indexed_edges),
                ["receiver AS id"],
                "sum(score / out_degree) AS inflow",
            )
            next_inflows, total_inflow = staging.measure(
                next_inflows, "coalesce(sum(inflow), 0)"
            )
            if iteration:
                staging.release(inflows)
            inflows = next_inflows
        return materialize(with_scores(nodes).select(*degrees.columns, "score"))


def shortest_distances(edges: DataFrame) -> DataFrame:
    """Return the shortest-path ``distance`` for all pairs connected by one or more edges.

    The maximum path length doubles each iteration, since any longer shortest path starts with a
    shortest path of exactly the current maximum. The output can be quadratic in the node count,
    so use this for small graphs such as catalog lineage, never for address graphs.
    """
    with StagingArea(edges.sparkSession) as staging:
        paths = staging.write(
            edges.selectExpr("source", "target", "1 AS distance").distinct()
        )
        for max_distance in (2**power for power in count()):
            extended = _join_paths(
                paths.filter(f"distance = {max_distance}"), paths
            ).selectExpr("source", "target", f"distance + {max_distance} AS distance")
            paths, frontier_size = staging.measure(
                summarize(
                    paths.union(extended),
                    ["source", "target"],
                    "min(distance) AS distance",
                ),
                f"count_if(distance = {2 * max_distance})",
            )
            if not frontier_size:
                return materialize(paths)


def longest_depths(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``depth``, the length of the longest path ending at it.

    Nodes in or downstream of a cycle have unbounded path lengths and get a null depth. Depths are
    capped at a limit that doubles each iteration. Finite depths are contiguous, so once doubling
    leaves the number of capped nodes unchanged, those are exactly the nodes reachable from a cycle.
    """
    hops = edges.select("source", "target").distinct()
    candidates = nodes.selectExpr("node", "0 AS depth").union(
        hops.selectExpr("target", "1")
    )
    prev_capped_count = None
    with StagingArea(edges.sparkSession) as staging:
        for cap in (2**power for power in count()):
            depths, capped_count = staging.measure(
                summarize(candidates, ["node"], "max(depth) AS depth"),
                f"count_if(depth = {cap})",
            )
            if capped_count in (0, prev_capped_count):
                return materialize(
                    depths.selectExpr("node", f"nullif(depth, {cap}) AS depth")
                )
            prev_capped_count = capped_count
            hops = staging.write(
                hops if cap == 1 else _join_paths(hops, hops).distinct()
            )
            propagated = hops.join(depths.withColumnRenamed("node", "source"), "source")
            candidates = depths.union(propagated.selectExpr("target", f"depth + {cap}"))


def _join_paths(prefixes: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Join paths end to start, taking ``source`` from the prefix and the rest from the suffix."""
    left = prefixes.selectExpr("source", "target AS via")
    return left.join(suffixes.withColumnRenamed("source", "via"), "via").drop("via")


def _limit_partitions(df: DataFrame, edge_count: int) -> DataFrame:
    """Coalesce based on parallelism and edge count to avoid small files as the graph shrinks."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(parallelism, edge_count // _EDGES_PER_TASK))


def _to_undirected(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "least(source, target) AS source", "greatest(source, target) AS target"
    ).distinct()


def _lowest_neighbours(edges: DataFrame, seed: int | None) -> DataFrame:
    """Map each ``node`` to a ``leader``: the minimum of it and its neighbours, by name or hash."""
    rank = "{}" if seed is None else f"xxhash64({seed}, {{}})"
    neighbours = edges.selectExpr(
        "stack(2, source, target, target, source) AS (node, other)"
    )
    lowest = summarize(
        neighbours, ["node"], f"min_by(other, {rank.format('other')}) AS other"
    )
    return lowest.selectExpr(
        "node",
        f"if({rank.format('other')} < {rank.format('node')}, other, node) AS leader",
    )


def _relabel_nodes(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, leaving unmapped nodes unchanged."""
    joined = join_dimension(
        df, leaders.selectExpr(f"node AS {column}", "leader AS next"), [column]
    )
    other_cols = [name for name in df.columns if name != column]
    return joined.selectExpr(*other_cols, f"coalesce(next, {column}) AS {column}")
