"""Near-duplicate document clustering using Order MinHash and banded alignment.

Texts that share a sketch form a *bucket* of candidates. A cluster (the ``class`` column) is a
connected component of the candidate pairs that meet the similarity threshold. Bucket sizes are not
capped, but a bucket's pairs are never fully materialized:

1. Exact duplicates are collapsed to the document with the lowest id.
2. Each text is aligned with only two candidates: the one with the lowest id and the closest one.
   This connects a group of near duplicates of any size at linear cost.
3. Only candidates in different clusters remain, so within each bucket only the texts outside the
   largest cluster are probed against all members. A lower bound on the edit distance prunes nearly
   all of them without fetching any text.
4. The remaining candidates are joined back to their texts and aligned until they are connected.

The last two steps run in tiles of bounded size and return texts or spanning edges rather than
pairs, so the clusters match those from aligning all candidates. Texts that only share a long
passage are still compared, which is cheap per pair but quadratic; remove boilerplate first to
avoid this.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm import ragged
from ledgerkit.llm.columns import CHUNK_SIZE, quoted_col, as_valid_text, apply_arrow_udf
from ledgerkit.llm.order_sketches import (
    SIGNATURE_SCHEMA,
    TileMembers,
    OrderMinHash,
    TextTileMembers,
)
from ledgerkit.operators.graph import connected_components
from ledgerkit.operators.grouping import summarize
from ledgerkit.operators.joins import filter_by_keys, join_dimension
from ledgerkit.operators.stages import StagingArea
from ledgerkit.session import materialize_and_measure, unique_name

Batches = Iterator[pa.RecordBatch]
# When sizing tiles that contain texts, each text counts as one extra member per this many bytes.
_TEXT_WEIGHT_BYTES = 16_384


def cluster_near_duplicates(
    docs: DataFrame,
    method: OrderMinHash = OrderMinHash(),
    *,
    tile_size: int = 1_024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the lowest id in the cluster) and ``kept`` for every row.

    Ids must be integers. The similarity threshold is inclusive. Null, empty and blank texts are
    duplicates of each other. Rows with the same id are one document and get the same result. A row
    with a null id matches nothing and is kept with a null ``class_id``. ``tile_size`` bounds the
    work per task without affecting recall. Long texts are not truncated, other columns are
    ignored, and empty input returns no rows.
    """
    clusters, _ = _compute_clusters(docs, method, tile_size, id_column, text_column)
    ids = docs.select(_id_as_long(id_column).alias("id"))
    return join_dimension(ids, clusters, ["id"]).selectExpr(
        "id AS doc_id",
        "coalesce(class, id) AS class_id",
        "coalesce(class = id, true) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    method: OrderMinHash = OrderMinHash(),
    *,
    tile_size: int = 1_024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that :func:`cluster_near_duplicates` keeps, deduplicated by non-null id.

    All input columns are preserved, regardless of their names.
    """
    clusters, (id_count, repeated_count) = _compute_clusters(
        docs, method, tile_size, id_column, text_column
    )
    doc_id = _id_as_long(id_column)
    key = unique_name("id")
    repeated = filter_by_keys(
        docs, doc_id, clusters.filter("class = id").select("id"), repeated_count
    )
    deduplicated = repeated.withColumn(key, doc_id).dropDuplicates([key]).drop(key)
    return filter_by_keys(docs, doc_id, clusters.select("id"), id_count, "anti").union(
        deduplicated
    )


def _id_as_long(name: str) -> Column:
    return quoted_col(name).cast("long")


def _compute_clusters(
    docs: DataFrame,
    method: OrderMinHash,
    tile_size: int,
    id_column: str,
    text_column: str,
) -> tuple[DataFrame, list[int]]:
    """Return the ``class`` of each ``id`` that is repeated or is not the lowest in its cluster.

    Also return two counts: all such ids, and those included only because they are repeated.
    """
    texts = docs.select(
        _id_as_long(id_column).alias("id"), as_valid_text(text_column).alias("text")
    )
    texts = texts.filter("id IS NOT NULL")
    signatures = texts.select(
        "id",
        F.unhex(F.sha2("text", 256)).alias("digest"),
        apply_arrow_udf(method.signatures, SIGNATURE_SCHEMA, F.col("text")).alias(
            "signature"
        ),
    )
    with StagingArea(docs.sparkSession) as staging:
        signatures = staging.write(signatures.select("id", "digest", "signature.*"))
        exact_duplicates, duplicate_count = staging.measure(
            _find_exact_duplicates(signatures)
        )
        duplicate_ids = exact_duplicates.filter("class != id").select("id")
        distinct = filter_by_keys(
            signatures, F.col("id"), duplicate_ids, duplicate_count, "anti"
        )
        search = _CandidateSearch(method, tile_size, staging, texts, distinct)

        first_pass = _find_connected_components(search.likeliest_links())
        second_pass = _find_connected_components(
            search.links_among(search.suspects(first_pass))
        )

        assignments = exact_duplicates.unionByName(first_pass, True).unionByName(
            second_pass, True
        )
        clusters = summarize(
            assignments, ["id"], "min(class) AS class", "any(repeated) AS repeated"
        )
        clusters = _relabel(_relabel(clusters, first_pass), second_pass).filter(
            "class != id OR repeated"
        )
        counts_expr = "array(count(*), count_if(class = id))"
        return materialize_and_measure(clusters.select("id", "class"), counts_expr)


def _find_exact_duplicates(signed: DataFrame) -> DataFrame:
    """Return the ``class`` of each id that is ``repeated`` or has the same text as a lower id."""
    min_ids = summarize(signed, ["digest"], "min(id) AS class")
    labelled = join_dimension(signed.select("id", "digest"), min_ids, ["digest"])
    by_id = summarize(
        labelled, ["id"], "min(class) AS class", "count(*) > 1 AS repeated"
    )
    return by_id.filter("class != id OR repeated")


def _relabel(rows: DataFrame, clusters: DataFrame) -> DataFrame:
    """Replace each row's ``class`` with the cluster it was merged into, if any."""
    merged = join_dimension(
        rows, clusters.selectExpr("id AS class", "class AS merged"), ["class"]
    )
    return merged.withColumn("class", F.coalesce("merged", "class")).drop("merged")


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each cluster (``id``) in the edge list to its connected component (``class``)."""
    return connected_components(edges).selectExpr("node AS id", "component AS class")


class _CandidateSearch:
    """Buckets distinct texts by sketch and finds near-duplicate edges within the buckets."""

    def __init__(
        self,
        method: OrderMinHash,
        tile_size: int,
        staging: StagingArea,
        texts: DataFrame,
        signed: DataFrame,
    ):
        self._method = method
        self._stages = staging
        self._texts = texts
        # Use smaller tiles when they contain texts or the search need not be exhaustive.
        self._tile_size = tile_size
        self._small_tile_size = max(tile_size // 8, 1)
        self._parities = signed.select("id", "n_words", "parity").distinct()
        entries = signed.selectExpr("id", "explode(sketches) AS bucket")
        shared_buckets = summarize(entries, ["bucket"], "count(*) AS size").filter(
            "size > 1"
        )
        # Stage the shared buckets so Spark has size statistics when it plans the join.
        self._entries = staging.write(
            entries.join(staging.write(shared_buckets), "bucket")
        )

    def likeliest_links(self) -> DataFrame:
        """Find edges by aligning each text with the lowest-id and closest of its candidates."""
        method = self._method

        def select_candidates(batches: Batches) -> Batches:
            for batch in batches:
                members = TileMembers(batch["members"])
                for probe, target, bound in method.plausible_pairs(members, members):
                    target_ids = members.ids[target]
                    group_starts = np.flatnonzero(np.diff(probe, prepend=-1))
                    best = np.minimum.reduceat(
                        bound << 32 | np.arange(len(bound)), group_starts
                    )
                    yield pa.record_batch(
                        {
                            "source": members.ids[probe[group_starts]],
                            "lowest": np.minimum.reduceat(target_ids, group_starts),
                            "closest": target_ids[best & 0xFFFFFFFF],
                            "bound": best >> 32,
                        }
                    )

        entries = self._with_parities(self._entries.selectExpr("*", "id AS class"))
        blocks = _split_into_blocks(entries, "size", self._small_tile_size).select(
            "members"
        )
        candidates = blocks.mapInArrow(
            select_candidates, "source long, lowest long, closest long, bound long"
        )
        closest_expr = "min(struct(bound, closest)).closest"
        best = summarize(
            candidates, ["source"], f"array(min(lowest), {closest_expr}) AS two"
        )
        pairs, pair_count = self._stages.measure(
            best.selectExpr("source", "explode(array_distinct(two)) AS target")
        )
        endpoint_ids = pairs.select("source").union(pairs.select("target"))
        texts = self._stages.write(self._texts_of(endpoint_ids, 2 * pair_count))
        for endpoint in ("source", "target"):
            pairs = pairs.join(texts.toDF(endpoint, f"{endpoint}_text"), endpoint)
        is_match = apply_arrow_udf(
            method.are_near, "boolean", F.col("source_text"), F.col("target_text")
        )
        return pairs.filter(is_match).select("source", "target")

    def suspects(self, clusters: DataFrame) -> DataFrame:
        """Return candidates for cross-cluster matches, with their bucket's ``largest`` cluster."""
        method = self._method

        def filter_candidates(batches: Batches) -> Batches:
            for batch in batches:
                sides = TileMembers(batch["probes"]), TileMembers(batch["targets"])
                masks = [np.zeros(len(side.ids), bool) for side in sides]
                for probe, target, _ in method.plausible_pairs(*sides):
                    masks[0][probe] = masks[1][target] = True
                for side, mask in zip(sides, masks, strict=True):
                    largest = batch["largest"].to_numpy().repeat(side.counts)
                    members = {
                        "largest": largest,
                        "id": side.ids,
                        "class": side.classes,
                    }
                    yield pa.record_batch(members).filter(mask)

        entries = _relabel(self._entries.selectExpr("*", "id AS class"), clusters)
        mixed_buckets = summarize(
            summarize(entries, ["bucket", "class"], "count(*) AS texts"),
            ["bucket"],
            "max(struct(texts, class)).class AS largest",
            "sum(texts) - max(texts) AS outside",
        ).filter("outside > 0")
        entries = self._stages.write(
            join_dimension(entries, mixed_buckets, ["bucket"], "inner")
        )
        tiles = _build_tiles(self._with_parities(entries), self._tile_size)
        return tiles.mapInArrow(
            filter_candidates, "largest long, id long, class long"
        ).distinct()

    def links_among(self, candidates: DataFrame) -> DataFrame:
        """Find edges between clusters after rebucketing candidates by their ``largest`` cluster.

        Near duplicates share dozens of sketches, so rebucketing avoids comparing them per sketch.
        """
        method = self._method

        def align_tiles(batches: Batches) -> Batches:
            for batch in batches:
                sizes = _text_bytes(batch["probes"]) + _text_bytes(batch["targets"])
                for chunk in (
                    batch[chunk] for chunk in ragged.batch_slices(sizes, CHUNK_SIZE)
                ):
                    sides = TextTileMembers(chunk["probes"]), TextTileMembers(
                        chunk["targets"]
                    )
                    if edges := list(
                        method.spanning_links(*sides, chunk["largest"].to_numpy())
                    ):
                        yield pa.record_batch(
                            list(np.array(edges).T), ["source", "target"]
                        )

        candidates, count = self._stages.measure(candidates)
        entries = self._stages.write(
            candidates.join(
                self._texts_of(candidates.select("id"), count), "id"
            ).selectExpr(
                "largest AS bucket",
                *candidates.columns,
                "struct(id, class, text) AS member",
                f"1 + octet_length(text) DIV {_TEXT_WEIGHT_BYTES} AS weight",
            )
        )
        probe_weight_expr = "sum(if(class = largest, 0, weight)) AS outside"
        sizes = summarize(entries, ["bucket"], "sum(weight) AS size", probe_weight_expr)
        tiles = _build_tiles(
            join_dimension(entries, sizes, ["bucket"], "inner"), self._small_tile_size
        )
        return tiles.mapInArrow(align_tiles, "source long, target long")

    def _texts_of(self, ids: DataFrame, count: int) -> DataFrame:
        return filter_by_keys(self._texts, F.col("id"), ids, count).distinct()

    def _with_parities(self, entries: DataFrame) -> DataFrame:
        joined = join_dimension(entries, self._parities, ["id"], "inner")
        return joined.selectExpr("*", "struct(id, class, n_words, parity) AS member")


def _split_into_blocks(
    entries: DataFrame, total_column: str, block_size: int, *extra_columns: str
) -> DataFrame:
    """Hash-partition each bucket into ``members`` lists of about ``block_size``.

    ``total_column`` holds the total weight of the bucket's entries.
    """
    block_expr = (
        f"pmod(xxhash64(id, bucket), ceil({total_column} / {block_size})) AS block"
    )
    return summarize(
        entries,
        ["bucket", block_expr, *extra_columns],
        "collect_list(member) AS members",
    )


def _build_tiles(entries: DataFrame, tile_size: int) -> DataFrame:
    """Pair each block of ``probes`` with every block of ``targets`` in the same bucket.

    Probes are the entries outside the bucket's largest cluster; targets are all its entries.
    """
    probe_entries = entries.filter("class != largest")
    probes = _split_into_blocks(
        probe_entries, "outside", tile_size, "size", "largest"
    ).selectExpr(
        "bucket",
        "block AS row",
        f"explode(sequence(0L, ceil(size / {tile_size}) - 1)) AS column",
        "largest",
        "members AS probes",
    )
    targets = _split_into_blocks(entries, "size", tile_size, "outside").selectExpr(
        "bucket",
        f"explode(sequence(0L, ceil(outside / {tile_size}) - 1)) AS row",
        "block AS column",
        "members AS targets",
    )
    return probes.join(targets, ["bucket", "row", "column"]).select(
        "largest", "probes", "targets"
    )


def _text_bytes(member_lists: pa.ListArray) -> np.ndarray:
    sizes = pc.binary_length(member_lists.flatten().field("text")).to_numpy()
    return ragged.segment_sums(sizes, member_lists.value_lengths().to_numpy())
