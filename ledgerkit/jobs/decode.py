"""The decoded layer: contract events and their parameters, decoded from logs using ABIs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.export import CHAIN, Export, build_table
from ledgerkit.functions import nested, words
from ledgerkit.functions.text import let, literal
from ledgerkit.names import ABI_FILES, EVENT_INFIX, SWAP_EVENTS, TOKEN_TRANSFER, Chain
from ledgerkit.operators.dedupe import select_distinct_by, deduplicate
from ledgerkit.operators.events import (
    EVENT_KEY,
    LOG_KEY,
    TOPICS,
    TOPIC_COUNT,
    Event,
    Parameter,
    decode_event,
    decode_events,
    filter_event_logs,
    matches,
    split_events,
    filter_transfer_logs,
    decode_parameter,
    parameter_word,
)
from ledgerkit.operators.grouping import summarize
from ledgerkit.plans.job import Job, Step, with_load_time
from ledgerkit.session import materialize
from ledgerkit.sources.abi import known_events, load_events
from ledgerkit.warehouse.layout import build_daily_layout


def event_job(chain: Chain, event_name: str) -> Job:
    """Create the job for the event table ``<abi>_evt_<event>``."""
    logs_table = chain.logs
    layout = build_daily_layout("block_time", *EVENT_KEY)

    def build(step: Step) -> DataFrame:
        [event] = load_events(step.whole(ABI_FILES), [event_name])
        return with_load_time(
            decode_event(step.read(logs_table), event, step.has_repeats(logs_table))
        )

    output_table = chain.table(event_name.lower(), "decoded")
    return Job(
        output_table,
        (logs_table,),
        build,
        layout,
        properties=_abi_property([event_name]),
    )


def union_events_job(chain: Chain, table_name: str, event_names: Sequence[str]) -> Job:
    """Create a job that unions several events, such as swaps across DEXs, into one table."""
    logs_table = chain.logs

    def build(step: Step) -> DataFrame:
        events = load_events(step.whole(ABI_FILES), event_names)
        return with_load_time(decode_events(step.read(logs_table), events))

    output_table = chain.table(table_name, "decoded")
    return Job(
        output_table,
        (logs_table,),
        build,
        build_daily_layout(),
        properties=_abi_property(event_names),
    )


def standard_transfers_job(chain: Chain) -> Job:
    """Create the job for a narrow token transfer table with exact amounts. Needs no ABI file."""

    def build(step: Step) -> DataFrame:
        return select_distinct_by(
            filter_transfer_logs(step.read(chain.logs)),
            ["block_date", *EVENT_KEY],
            "contract_address",
            "from_address",
            "to_address",
            f"{words.uint_text('amount_word')} AS value",
        )

    return Job(
        chain.table("raw_transfer", "token"), (chain.logs,), build, build_daily_layout()
    )


def explode_batch_transfers(logs: DataFrame, event: Event) -> DataFrame:
    """Explode the ``ids`` and ``amounts`` arrays of batch transfers into one row per position.

    An array that cannot be decoded is treated as empty, and the shorter one is padded with nulls.
    """
    address_columns = {
        "operator": "operator",
        "from": "from_address",
        "to": "to_address",
    }
    batches = select_distinct_by(
        filter_event_logs(logs, [event]),
        EVENT_KEY,
        "contract_address",
        "data",
        *(
            f"{decode_parameter(event.parameter(name))} AS {column}"
            for name, column in address_columns.items()
        ),
    )
    ids_expr, amounts_expr = (
        f"coalesce({words.extract_list_words('data', parameter_word(event.parameter(name)))}, array())"
        for name in ("ids", "amounts")
    )
    items = batches.selectExpr(
        "*", f"posexplode(arrays_zip({ids_expr}, {amounts_expr})) AS (position, item)"
    )
    return items.selectExpr(
        *EVENT_KEY,
        "position",
        "contract_address",
        *address_columns.values(),
        f"{words.uint_text('item.`0`')} AS token_id",
        f"{words.uint_text('item.`1`')} AS amount",
    )


def decode_parameter_values(logs: DataFrame, abi_files: DataFrame) -> DataFrame:
    """Return one row per log, matching event and parameter, with the value as a string.

    The ABIs are joined as data, so the query plan does not grow with their number. They are
    materialized first so Spark can tell they are small enough to broadcast, and logs with no
    matching ABI are dropped before any shuffle.
    """
    events = materialize(known_events(abi_files))
    join_keys = ["topic1", "topic_count"]
    known_logs = logs.selectExpr("*", f"{TOPIC_COUNT} AS topic_count").join(
        events, join_keys, "left_semi"
    )
    matched_logs = deduplicate(known_logs, LOG_KEY).join(events, join_keys)
    topic_expr = f"get(array({', '.join(TOPICS[1:])}), slot)"
    data_head_expr = words.slice_words("data", "32 * slot", "head_size")
    params = matched_logs.selectExpr("*", "inline(inputs)").selectExpr(
        "*", f"if(indexed, substring({topic_expr}, 3), {data_head_expr}) AS head"
    )
    return params.selectExpr(
        "block_number",
        "log_index AS evt_index",
        "abi",
        "position",
        "contract_address",
        "item_name AS event_name",
        "name AS param_name",
        "type AS param_type",
        f"{decode_input_as_text(events)} AS value",
    )


def decode_input_as_text(abi_items: DataFrame) -> str:
    """Build a SQL expression that decodes any input of the given ABI items as a string.

    The expression reads ``data``, the input's ``head`` word and its metadata columns. A separate
    decoder is generated for each distinct nested type among the inputs.
    """
    input_types = abi_items.selectExpr("explode(inputs.logged_type) AS type")
    unsupported_types = input_types.filter(
        f"type NOT RLIKE r'{words.SUPPORTED_TYPE}'"
    ).collect()
    text_expr = words.decode_as_text("logged_type", "data", "head")
    for abi_type in map(
        nested.AbiType.parse, sorted({row.type for row in unsupported_types})
    ):
        if abi_type.is_nested:
            decoded_expr = nested.decode(abi_type, "data", "slot")
            value_expr = let(
                "decoded", decoded_expr, nested.format_as_text(abi_type, "decoded")
            )
            text_expr = (
                f"if(logged_type = '{abi_type.text}', {value_expr}, {text_expr})"
            )
    return text_expr


def explode_leaf_values(logs: DataFrame, events: Sequence[Event]) -> DataFrame:
    """Flatten the data of logs matching ``events`` into one row per leaf value, at any depth.

    Replaces the topic and data columns with ``event_hash``, a map of the ``indexed`` parameters,
    ``param_name``, and the leaf's ``path``, ``value_type`` and ``value`` within that parameter.
    """

    def build_param_map(to_expr: Callable[[Parameter], str], indexed: bool) -> str:
        cases = []
        for event in events:
            params = [param for param in event.parameters if param.indexed == indexed]
            entries = ", ".join(
                f"{literal(param.name)}, {to_expr(param)}" for param in params
            )
            cases.append(f"WHEN {matches(event)} THEN map({entries})")
        return f"CASE {' '.join(cases)} END"

    def decode_as_string(param: Parameter) -> str:
        return f"string({decode_parameter(param)})"

    def flatten_param(param: Parameter) -> str:
        leaves_expr = nested.flatten_leaves(nested.AbiType.parse(param.type), "decoded")
        return let("decoded", decode_parameter(param), leaves_expr)

    passthrough_columns = [
        name for name in logs.columns if name not in (*TOPICS, "data")
    ]
    decoded_params = logs.filter(" OR ".join(map(matches, events))).selectExpr(
        *passthrough_columns,
        "topic1 AS event_hash",
        f"{build_param_map(decode_as_string, indexed=True)} AS indexed",
        f"explode({build_param_map(flatten_param, indexed=False)}) AS (param_name, innermost)",
    )
    return decoded_params.selectExpr("* EXCEPT (innermost)", "inline(innermost)")


def compute_abi_coverage(logs: DataFrame, abi_files: DataFrame) -> DataFrame:
    """Aggregate logs by event hash and topic count, adding the matching event table, if any."""
    group_keys = ["event_hash", "topic_count"]
    distinct_logs = select_distinct_by(
        logs,
        LOG_KEY,
        "contract_address",
        "coalesce(topic1, 'none') AS event_hash",
        f"{TOPIC_COUNT} AS topic_count",
    )
    counts = summarize(
        distinct_logs,
        group_keys,
        "count(*) AS log_count",
        "count(DISTINCT contract_address) AS contract_count",
        "min(block_number) AS first_block",
        "max(block_number) AS last_block",
    )
    event_tables = summarize(
        known_events(abi_files).withColumnRenamed("topic1", "event_hash"),
        group_keys,
        f"min(lower(abi || '{EVENT_INFIX}' || item_name)) AS decoded_table",
    )
    return counts.join(event_tables, group_keys, "left").select(
        *group_keys, "decoded_table", *counts.columns[2:]
    )


def decode_erc20_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all token transfers, with exact 256-bit amounts, and return the stored table."""
    return _run_job(Export(spark, data_dir), event_job(CHAIN, TOKEN_TRANSFER))


def decode_name_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode name registrations (string, bytes and boolean parameters) and return the table."""
    return _run_job(
        Export(spark, data_dir), event_job(CHAIN, "name_book_evt_nameclaimed")
    )


def decode_swap_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode swaps from all DEXs into one table and register a temporary view for each DEX."""
    export = Export(spark, data_dir)
    all_swaps = _run_job(export, union_events_job(CHAIN, "swaps", SWAP_EVENTS))
    for view_name, df in split_events(
        all_swaps, load_events(export["abi_files"], SWAP_EVENTS)
    ).items():
        df.createOrReplaceTempView(view_name)
    return all_swaps


def decode_batch_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode multi-token batch transfers into one row per transferred item."""
    export = Export(spark, data_dir)
    [event] = load_events(export["abi_files"], ["multi_token_evt_batchmoved"])
    return explode_batch_transfers(export["evm_logs"], event)


def decode_all_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every log that matches an ABI file and return its parameter values in long format."""
    export = Export(spark, data_dir)
    return decode_parameter_values(export["evm_logs"], export["abi_files"])


def decode_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which event types the ABI files cover and which frequent ones still need an ABI."""
    export = Export(spark, data_dir)
    return compute_abi_coverage(export["evm_logs"], export["abi_files"])


def _abi_property(event_names: Sequence[str]) -> dict[str, str]:
    return {
        "abi": ",".join(
            dict.fromkeys(name.partition(EVENT_INFIX)[0] for name in event_names)
        )
    }


def _run_job(export: Export, job: Job) -> DataFrame:
    return build_table(export.in_full(CHAIN.logs, ABI_FILES), job).drop("updated_time")
