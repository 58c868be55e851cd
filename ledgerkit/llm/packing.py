"""Length-bucketed training batches that minimise padding.

Documents are split into sequences that fit the model's context length. Spark builds a histogram of
sequence lengths, dynamic programming finds the optimal bucket boundaries, and each bucket's
sequences are shuffled and assigned to batches that fill a token budget.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.llm.columns import quoted_col, apply_arrow_udf
from ledgerkit.llm.compact_ids import expanded
from ledgerkit.session import materialize

SHARD_BITS = 12


def pack_batches(
    docs: DataFrame,
    *,
    max_length: int = 4_096,
    token_budget: int = 65_536,
    max_buckets: int = 16,
    seed: int = 0,
    id_column: str = "doc_id",
    ids_column: str = "token_ids",
    id_bytes: int | None = None,
) -> DataFrame:
    """Pack tokenized documents into batches, returning one row per sequence.

    Each row has the document's id as ``doc_id``, its ``piece`` number, ``n_tokens``, its ``bucket``
    and that bucket's ``padded_length``, its ``batch_id`` and ``slot`` in the batch, and its
    unpadded ``token_ids``. Other input columns are dropped. No batch exceeds ``token_budget``
    after padding, and only the last batch of a bucket can be partially filled.

    Token ids are arrays or, if ``id_bytes`` is given, the binary values produced by
    ``BpeCodec.encode_compact``. The binary form is much cheaper to store and shuffle, and is
    decoded to arrays only at the end.

    Long documents are split into several pieces rather than truncated. A document with empty or
    null tokens yields one row with ``n_tokens`` 0 and no bucket or batch. Duplicate rows and rows
    with a null id are packed normally. Sequences of equal length are ordered by a hash, so the
    result depends on ``seed`` but not on the partitioning. Empty input returns no rows.
    """
    if not 0 < max_length <= token_budget or max_buckets < 1:
        raise ValueError(
            "a batch must hold a whole sequence, and there must be a bucket"
        )
    encoded = docs.select(
        quoted_col(id_column).alias("doc_id"), quoted_col(ids_column).alias("tokens")
    )
    sort_key = f"xxhash64({seed}, doc_id, piece, token_ids) AS turn"
    sequences = materialize(
        _split_into_sequences(encoded, max_length, id_bytes).selectExpr("*", sort_key)
    )

    histogram = dict(
        sequences.filter("n_tokens > 0").groupBy("n_tokens").count().collect()
    )
    boundaries = find_optimal_boundaries(histogram, max_buckets) or [max_length]
    batch_sizes = token_budget // np.array(boundaries)
    buckets = np.searchsorted(boundaries, list(histogram))
    bucket_sizes = np.bincount(
        buckets, list(histogram.values()), len(boundaries)
    ).astype(np.int64)
    batch_offsets = np.append(0, np.cumsum(-(-bucket_sizes // batch_sizes)))

    def lookup_by_bucket(values: np.ndarray | list[int]) -> str:
        return f"get(array({', '.join(map(str, values))}), bucket)"

    # Empty documents are assigned bucket -1, for which every lookup returns null.
    bucket_expr = " + ".join(
        f"int(n_tokens > {boundary})" for boundary in [0, *boundaries[:-1]]
    )
    packed = _rank_within_buckets(
        sequences.selectExpr("*", f"{bucket_expr} - 1 AS bucket")
    ).selectExpr(
        "doc_id",
        "piece",
        "n_tokens",
        "nullif(bucket, -1) AS bucket",
        f"{lookup_by_bucket(boundaries)} AS padded_length",
        f"{lookup_by_bucket(batch_offsets)} + rank DIV {lookup_by_bucket(batch_sizes)} AS batch_id",
        f"int(rank % {lookup_by_bucket(batch_sizes)}) AS slot",
        "token_ids",
    )
    if not id_bytes:
        return packed
    decoded_ids = apply_arrow_udf(
        partial(expanded, id_bytes=id_bytes), "array<int>", F.col("token_ids")
    )
    return packed.withColumn("token_ids", decoded_ids)


def find_optimal_boundaries(
    histogram: Mapping[int, int], max_buckets: int
) -> list[int]:
    """Return ascending bucket boundaries that minimise padding, preferring lower ones on ties."""
    lengths = np.array(sorted(histogram), np.int64)
    prefix_counts = np.append(
        0, np.cumsum([histogram[length] for length in lengths], dtype=np.int64)
    )
    bucket_count = min(max_buckets, len(lengths))

    # cost[k, j]: the minimum padded token count when k buckets cover the j shortest lengths.
    cost = np.full((bucket_count + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    split = np.zeros(cost.shape, np.int64)
    cost[0, 0] = 0
    for end, length in enumerate(lengths, 1):
        split_costs = cost[:-1, :end] + length * (
            prefix_counts[end] - prefix_counts[:end]
        )
        split[1:, end], cost[1:, end] = split_costs.argmin(axis=1), split_costs.min(
            axis=1
        )

    boundaries, end = [], len(lengths)
    for buckets_left in range(bucket_count, 0, -1):
        boundaries.append(int(lengths[end - 1]))
        end = split[buckets_left, end]
    return boundaries[::-1]


def _split_into_sequences(
    encoded: DataFrame, max_length: int, id_bytes: int | None
) -> DataFrame:
    """Split each document's ``tokens`` into sequences; empty documents yield one empty sequence."""
    size_fn, slice_fn, empty = (
        ("length", "substr", "X''") if id_bytes else ("size", "slice", "array()")
    )
    token_width = id_bytes or 1
    tokens = f"coalesce(tokens, {empty})"
    step = max_length * token_width
    return encoded.selectExpr(
        "doc_id",
        f"posexplode(transform(sequence(1, greatest({size_fn}({tokens}), 1), {step}),"
        f" first -> {slice_fn}({tokens}, first, {step}))) AS (piece, token_ids)",
    ).selectExpr("*", f"int({size_fn}(token_ids) DIV {token_width}) AS n_tokens")


def _rank_within_buckets(sequences: DataFrame) -> DataFrame:
    """Add each sequence's ``rank`` within its bucket, ordered by the ``turn`` hash.

    To avoid moving a whole bucket into one partition, the hash's leading bits split it into shards.
    Each shard is ranked independently and offset by the sizes of the preceding shards. The offsets
    are broadcast: there are at most ``2 ** SHARD_BITS`` per bucket, regardless of corpus size.
    """
    sharded = sequences.withColumn("shard", F.shiftright("turn", 64 - SHARD_BITS))
    running_total = F.sum("count").over(Window.partitionBy("bucket").orderBy("shard"))
    shard_sizes = sharded.groupBy("bucket", "shard").count()
    offsets = shard_sizes.select(
        "bucket", "shard", (running_total - F.col("count")).alias("start")
    )
    row_number = F.row_number().over(
        Window.partitionBy("bucket", "shard").orderBy("turn", "doc_id")
    )
    return sharded.join(F.broadcast(offsets), ["bucket", "shard"]).withColumn(
        "rank", F.col("start") + row_number - 1
    )
