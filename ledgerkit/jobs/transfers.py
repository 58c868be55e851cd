"""The token layer: enriched transfers and the per-token tables derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.export import CHAIN, Export, build_table
from ledgerkit.functions import words
from ledgerkit.functions.quantities import whole_tokens
from ledgerkit.functions.utc import utc_date
from ledgerkit.jobs.tokens import get_latest_tokens
from ledgerkit.names import Chain
from ledgerkit.operators.dedupe import latest_by, select_distinct_by, deduplicate
from ledgerkit.operators.events import EVENT_COLUMNS, EVENT_KEY, filter_transfer_logs
from ledgerkit.operators.grouping import summarize
from ledgerkit.operators.joins import join_dimension
from ledgerkit.plans.job import Job, Step
from ledgerkit.warehouse.layout import DAILY_SUMMARY_LAYOUT, Layout, build_daily_layout

TX_KEY = ("block_number", "tx_hash")
# Maps each transfer column to the transaction column it is copied from.
TX_FIELDS = {
    "tx_from": "from_address",
    "tx_to": "to_address",
    "tx_method_id": "method_id",
}

# Deduplication key for stored transfers, which can hold several versions of an event.
STORED_EVENT_KEY = ("tx_hash", "evt_index")
# Spark orders NaN above infinity, so this excludes it too.
IS_VALID_VALUE = "(value >= 0 AND value < double('Infinity'))"


def select_transaction_fields(
    transactions: DataFrame, drop_duplicates: bool = True
) -> DataFrame:
    """Select the transaction fields copied to transfers, deduplicated on ``TX_KEY`` by default."""
    field_exprs = (f"{source} AS {alias}" for alias, source in TX_FIELDS.items())
    fields = transactions.selectExpr("block_number", "hash AS tx_hash", *field_exprs)
    return deduplicate(fields, TX_KEY) if drop_duplicates else fields


def get_latest_transfers(transfers: DataFrame) -> DataFrame:
    """Return the most recently loaded version of each stored transfer."""
    return latest_by(transfers, STORED_EVENT_KEY, "updated_time")


def transfer_events(logs: DataFrame) -> DataFrame:
    """Extract transfers in the decoded table's schema, with the raw ``value`` as a double."""
    events = filter_transfer_logs(logs).selectExpr(
        *EVENT_COLUMNS,
        "updated_time",
        "from_address AS `from`",
        "to_address AS `to`",
        f"{words.uint_to_double('amount_word')} AS value",
    )
    return deduplicate(events, EVENT_KEY)


def enrich_transfers(
    events: DataFrame, tx_fields: DataFrame, registry: DataFrame
) -> DataFrame:
    """Enrich decoded transfers with transaction fields, token metadata and amounts in token units.

    Transfers without a matching transaction are dropped; missing token metadata is left null.
    """
    tokens = get_latest_tokens(registry).select(
        "contract_address", "symbol", "decimals"
    )
    with_tx_fields = join_dimension(events, tx_fields, TX_KEY, "inner")
    return join_dimension(with_tx_fields, tokens, ["contract_address"]).selectExpr(
        "block_date",
        "block_number",
        "block_time",
        "updated_time",
        "contract_address",
        "symbol",
        "decimals",
        "tx_hash",
        "evt_index",
        "lower(`from`) AS from_address",
        "lower(`to`) AS to_address",
        f"{whole_tokens('value', 'decimals')} AS value",
        *TX_FIELDS,
    )


def recompute_transfers(transfers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Deduplicate stored transfers and recompute their ``block_date`` and transaction fields."""
    latest = get_latest_transfers(transfers).drop("block_date", *TX_FIELDS)
    with_tx_fields = join_dimension(
        latest, select_transaction_fields(transactions), TX_KEY, "inner"
    )
    return with_tx_fields.selectExpr(
        "*", f"{utc_date('block_time')} AS block_date"
    ).select(transfers.columns)


def compute_token_totals(logs: DataFrame) -> DataFrame:
    """Compute each token's transfer count, distinct receiver count, and first and last block."""
    return summarize(
        select_distinct_by(
            filter_transfer_logs(logs), EVENT_KEY, "contract_address", "to_address"
        ),
        ["contract_address"],
        "count(*) AS transfer_count",
        "count(DISTINCT to_address) AS receiver_count",
        "min(block_number) AS first_block",
        "max(block_number) AS last_block",
    )


def daily_volume(transfers: DataFrame) -> DataFrame:
    """Aggregate transfers, senders, receivers, volume and 7-day volume per token and day."""
    daily_stats = summarize(
        get_latest_transfers(transfers),
        [
            "lower(contract_address) AS contract_address",
            f"{utc_date('block_time')} AS block_date",
        ],
        "count(*) AS transfer_count",
        "count(DISTINCT lower(from_address)) AS sender_count",
        "count(DISTINCT lower(to_address)) AS receiver_count",
        f"sum(if({IS_VALID_VALUE}, value, NULL)) AS volume",
    )
    window_7d = (
        "PARTITION BY contract_address ORDER BY unix_date(block_date) RANGE 6 PRECEDING"
    )
    return daily_stats.selectExpr("*", f"sum(volume) OVER ({window_7d}) AS volume_7d")


def transfers_job(chain: Chain) -> Job:
    """Create the enriched transfers job. It depends on the registry so new tokens get a symbol."""

    def build(step: Step) -> DataFrame:
        transactions = step.read(chain.transactions)
        tx_fields = select_transaction_fields(
            transactions, step.has_repeats(chain.transactions)
        )
        return enrich_transfers(
            step.read(chain.transfer_events), tx_fields, step.whole(chain.tokens)
        )

    upstreams = chain.transactions, chain.transfer_events, chain.tokens
    return Job(chain.transfers, upstreams, build, build_daily_layout(*EVENT_KEY))


def token_totals_job(chain: Chain) -> Job:
    """Create the token totals snapshot job.

    The table is fully overwritten, so tokens outside the committed range are dropped.
    """

    def build(step: Step) -> DataFrame:
        return compute_token_totals(step.read(chain.logs))

    layout = Layout(index_columns=1)
    return Job(
        chain.table("totals", "token"), (chain.logs,), build, layout, overwrite=True
    )


def daily_volume_job(chain: Chain) -> Job:
    """Create the daily volume job. Each run looks back six days for the trailing 7-day total.

    Stored dates can be wrong, so transfers are filtered by timestamp.
    """
    transfers_table = chain.transfers

    def build(step: Step) -> DataFrame:
        return step.own(
            daily_volume(
                step.read(transfers_table, step.with_lead_in(), trust_dates=False)
            )
        )

    output = chain.table("daily_volume", "token")
    return Job(
        output, (transfers_table,), build, DAILY_SUMMARY_LAYOUT, "day", lead_in=6
    )


def enrich_erc20_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the enriched transfers table from logs, transactions and the registry."""
    warehouse = Export(spark, data_dir).in_full(
        CHAIN.logs, CHAIN.transactions, CHAIN.tokens
    )
    logs = warehouse.table(CHAIN.logs)
    events = transfer_events(logs.read())
    warehouse.mount(CHAIN.transfer_events, events, logs.progress().span)
    return build_table(warehouse, transfers_job(CHAIN))


def token_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of daily and trailing 7-day volume per token, including partial days."""
    warehouse = Export(spark, data_dir).in_full(CHAIN.transfers)
    return build_table(warehouse, daily_volume_job(CHAIN).as_snapshot())
