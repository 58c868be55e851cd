"""Time-series summary tables of chain activity.

A period is written once all upstreams fully cover it, and updated if earlier history changes.
These tables have one or a few rows per period, so they are small enough to leave unpartitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.export import CHAIN, Export, build_table
from ledgerkit.functions.quantities import wei_to_coins
from ledgerkit.functions.utc import period_number, period_start, truncated
from ledgerkit.names import Chain
from ledgerkit.operators.dedupe import select_distinct_by
from ledgerkit.operators.events import EVENT_KEY, filter_transfer_logs
from ledgerkit.operators.grouping import summarize
from ledgerkit.operators.ordered import with_trailing_sum
from ledgerkit.plans.job import Job, Step, first_seen_updates
from ledgerkit.warehouse.layout import Layout
from ledgerkit.warehouse.progress import Span

TRAILING_MINUTES = 60
TRAILING_HOURS = 24
_LAYOUT = Layout(index_columns=1, max_files=200)


def compute_daily_totals(
    date_spine: DataFrame, blocks: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Aggregate blocks, logs, transactions, senders, gas and value per date in ``date_spine``."""
    block_stats = summarize(
        select_distinct_by(blocks, ["block_number"], "block_date", "number_logs"),
        ["block_date"],
        "count(*) AS block_count",
        "sum(number_logs) AS log_count",
    )
    tx_stats = summarize(
        select_distinct_by(
            transactions,
            ["hash"],
            "block_date",
            "success",
            "from_address",
            "gas_used",
            "value",
        ),
        ["block_date"],
        "count(*) AS tx_count",
        "count_if(NOT success) AS failed_count",
        "count(DISTINCT from_address) AS sender_count",
        "sum(gas_used) AS gas_used",
        "sum(if(success, value, NULL)) AS native_value",
    )
    return _zero_fill_days(date_spine, block_stats, tx_stats)


def compute_daily_token_stats(
    date_spine: DataFrame, logs: DataFrame, known_tokens: DataFrame
) -> DataFrame:
    """Count transfers, active tokens and first-seen tokens per ``block_date`` in ``date_spine``.

    ``known_tokens`` holds the ``contract_address`` of every token transferred before these dates.
    """
    activity = summarize(
        select_distinct_by(
            filter_transfer_logs(logs), EVENT_KEY, "contract_address", "block_date"
        ),
        ["contract_address", "block_date"],
        "count(*) AS transfers",
    )
    # Known tokens get a row with a null date, which sorts first, so they are not counted as new.
    known_contracts = known_tokens.select("contract_address").distinct()
    flagged = activity.unionByName(
        known_contracts, allowMissingColumns=True
    ).selectExpr(
        "*",
        "row_number() OVER (PARTITION BY contract_address ORDER BY block_date) = 1 AS is_new",
    )
    counts = summarize(
        flagged,
        ["block_date"],
        "sum(transfers) AS transfer_count",
        "count(*) AS active_contracts",
        "count_if(is_new) AS new_contracts",
    )
    return _zero_fill_days(date_spine, counts)


def hourly_gas(transactions: DataFrame) -> DataFrame:
    """Aggregate transactions, gas, exact fees and gas prices per hour and transaction type."""
    unique_txs = select_distinct_by(
        transactions,
        ["hash"],
        f"{truncated('block_time', 'hour')} AS hour_start",
        "tx_type",
        "success",
        "to_address IS NULL AS creates",
        "gas_used",
        "gas_price",
    )
    fee_expr = "sum(gas_used * gas_price)"
    return summarize(
        unique_txs,
        ["hour_start", "tx_type"],
        "count(*) AS tx_count",
        "count_if(NOT success) AS failed_count",
        "count_if(creates) AS creation_count",
        "sum(gas_used) AS gas_used",
        f"{wei_to_coins(fee_expr)} AS fee_paid",
        "min(gas_price) AS min_gas_price",
        "max(gas_price) AS max_gas_price",
        f"try_divide(double({fee_expr}), double(sum(gas_used))) AS mean_gas_price",
    )


def minute_activity(minute_spine: DataFrame, blocks: DataFrame) -> DataFrame:
    """Aggregate activity per ``period`` in ``minute_spine``, with trailing-hour transactions."""
    unique_blocks = select_distinct_by(
        blocks,
        ["block_number"],
        f"{period_number('block_time', 'minute')} AS period",
        "number_tx",
        "number_logs",
    )
    counts = summarize(
        unique_blocks.unionByName(minute_spine, allowMissingColumns=True),
        ["period"],
        "bool_or(block_number IS NULL) AS is_wanted",
        "count(block_number) AS block_count",
        "coalesce(sum(number_tx), 0) AS tx_count",
        "coalesce(sum(number_logs), 0) AS log_count",
    )
    totals = with_trailing_sum(counts, "tx_count", TRAILING_MINUTES, "tx_last_hour")
    return totals.filter("is_wanted").selectExpr(
        f"{period_start('period', 'minute')} AS minute_start",
        "block_count",
        "tx_count",
        "log_count",
        "tx_last_hour",
    )


def hourly_senders(
    hour_spine: DataFrame, transactions: DataFrame, first_seen: DataFrame
) -> DataFrame:
    """Count hourly and trailing 24h transactions and new senders per ``hour_spine`` period."""
    period_expr = f"{period_number('block_time', 'hour')} AS period"
    unique_txs = select_distinct_by(transactions, ["hash"], period_expr)
    new_senders = first_seen.selectExpr(period_expr, "from_address")
    events = unique_txs.unionByName(new_senders, allowMissingColumns=True)
    counts = summarize(
        hour_spine.selectExpr("*", "true AS is_wanted").unionByName(
            events, allowMissingColumns=True
        ),
        ["period"],
        "bool_or(is_wanted) AS is_wanted",
        "count(hash) AS tx_count",
        "count(from_address) AS new_senders",
    )
    totals = with_trailing_sum(counts, "tx_count", TRAILING_HOURS, "tx_24h")
    return totals.filter("is_wanted").selectExpr(
        f"{period_start('period', 'hour')} AS hour_start",
        "tx_count",
        "tx_24h",
        "new_senders",
    )


def daily_summary_job(chain: Chain) -> Job:
    """Create the daily totals job. Days without blocks are zero-filled."""
    upstreams = chain.blocks, chain.transactions

    def build(step: Step) -> DataFrame:
        return compute_daily_totals(_build_date_spine(step), *map(step.read, upstreams))

    return Job(chain.table("daily_summary"), upstreams, build, _LAYOUT, "day")


def debuts_job(chain: Chain) -> Job:
    """Create the job that records the block of each token's first transfer."""

    def select_transfers(logs: DataFrame) -> DataFrame:
        return filter_transfer_logs(logs).select(
            "contract_address", "block_number", "block_date"
        )

    def build(step: Step) -> DataFrame:
        return first_seen_updates(step, chain.logs, select_transfers)

    output = chain.table("debuts", "token")
    layout = Layout(index_columns=1)
    return Job(output, (chain.logs,), build, layout, key=("contract_address",))


def active_contracts_job(chain: Chain) -> Job:
    """Create the daily active contracts job.

    Run it after :func:`debuts_job`, or it must rescan all earlier logs to identify new tokens.
    """
    logs_table = chain.logs
    first_seen_table = chain.table("debuts", "token")

    def read_token_history(step: Step, last_day: int) -> DataFrame:
        """Return at least the first transfer of every token seen on or before ``last_day``."""
        first_seen_span, logs_span = (
            step.warehouse.table(name).progress().span
            for name in (first_seen_table, logs_table)
        )
        if logs_span and first_seen_span & logs_span == logs_span:
            return step.read(first_seen_table, Span(0, last_day))
        return filter_transfer_logs(step.read(logs_table, Span(0, last_day)))

    def build(step: Step) -> DataFrame:
        return compute_daily_token_stats(
            _build_date_spine(step),
            step.read(logs_table),
            read_token_history(step, step.span.first - 1),
        )

    def revise(step: Step) -> DataFrame:
        history = read_token_history(step, step.span.last)
        first_seen = summarize(
            history, ["contract_address"], "min(block_date) AS block_date"
        )
        return _recount_stale_periods(
            step, first_seen.select("block_date"), "new_contracts"
        )

    upstreams = chain.blocks, logs_table
    output = chain.table("daily_active_contracts")
    return Job(
        output,
        upstreams,
        build,
        _LAYOUT,
        "day",
        after=(first_seen_table,),
        revise=revise,
    )


def sender_first_seen_job(chain: Chain) -> Job:
    """Create the job that records the block of each sender's first transaction."""

    def select_senders(transactions: DataFrame) -> DataFrame:
        return transactions.select("from_address", "block_number", "block_time")

    def build(step: Step) -> DataFrame:
        return first_seen_updates(step, chain.transactions, select_senders)

    output = chain.table("sender_debuts")
    layout = Layout(index_columns=1)
    return Job(output, (chain.transactions,), build, layout, key=("from_address",))


def hourly_senders_job(chain: Chain) -> Job:
    """Create the job for gap-filled hourly counts of transactions and first-time senders."""
    transactions_table, first_seen_table = upstreams = chain.transactions, chain.table(
        "sender_debuts"
    )

    def build(step: Step) -> DataFrame:
        transactions = step.read(transactions_table, step.with_lead_in())
        return hourly_senders(step.periods(), transactions, step.read(first_seen_table))

    def revise(step: Step) -> DataFrame:
        first_seen_hours = step.read(first_seen_table).selectExpr(
            f"{truncated('block_time', 'hour')} AS hour_start"
        )
        return _recount_stale_periods(step, first_seen_hours, "new_senders")

    output = chain.table("hourly_senders")
    lookback = TRAILING_HOURS - 1
    return Job(
        output, upstreams, build, _LAYOUT, "hour", lead_in=lookback, revise=revise
    )


def hourly_gas_job(chain: Chain) -> Job:
    """Create the hourly gas job. Hours without transactions are omitted."""

    def build(step: Step) -> DataFrame:
        return hourly_gas(step.read(chain.transactions))

    return Job(chain.table("hourly_gas"), (chain.transactions,), build, _LAYOUT, "hour")


def minute_activity_job(chain: Chain) -> Job:
    """Create the per-minute activity job. Each run looks back one hour for the trailing total."""

    def build(step: Step) -> DataFrame:
        blocks = step.read(chain.blocks, step.with_lead_in())
        return minute_activity(step.periods(), blocks)

    output = chain.table("minute_activity")
    return Job(
        output, (chain.blocks,), build, _LAYOUT, "minute", lead_in=TRAILING_MINUTES - 1
    )


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the daily block and transaction summary for all complete days."""
    warehouse = Export(spark, data_dir).as_committed(CHAIN.blocks, CHAIN.transactions)
    return build_table(warehouse, daily_summary_job(CHAIN))


def daily_active_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the table of active and first-seen tokens for all complete days."""
    warehouse = Export(spark, data_dir).as_committed(CHAIN.blocks, CHAIN.logs)
    return build_table(warehouse, active_contracts_job(CHAIN))


def hourly_gas_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the hourly gas table, including the partial first and last hours."""
    warehouse = Export(spark, data_dir).in_full(CHAIN.transactions)
    return build_table(warehouse, hourly_gas_job(CHAIN).as_snapshot())


def minute_chain_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the gap-filled activity table for all minutes the blocks fully cover."""
    return build_table(
        Export(spark, data_dir).in_full(CHAIN.blocks), minute_activity_job(CHAIN)
    )


def _build_date_spine(step: Step) -> DataFrame:
    return step.periods().selectExpr("date_from_unix_date(int(period)) AS block_date")


def _recount_stale_periods(step: Step, first_seen: DataFrame, column: str) -> DataFrame:
    """Return corrected rows for periods whose ``column`` differs from the ``first_seen`` count."""
    counts = summarize(first_seen, first_seen.columns, "count(*) AS debuts")
    joined = (
        step.own(step.existing())
        .join(counts, first_seen.columns, "left")
        .fillna(0, "debuts")
    )
    return (
        joined.filter(f"{column} != debuts")
        .withColumn(column, joined.debuts)
        .drop("debuts")
    )


def _zero_fill_days(date_spine: DataFrame, *aggregates: DataFrame) -> DataFrame:
    for aggregate in aggregates:
        date_spine = date_spine.join(aggregate, "block_date", "left")
    return date_spine.fillna(0)
