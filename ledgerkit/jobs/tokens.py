"""The token registry: name, symbol and decimals of every contract that emits transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.export import CHAIN, Export
from ledgerkit.names import ABI_FILES, VIEW_CALLS, Chain
from ledgerkit.operators.dedupe import latest_by
from ledgerkit.operators.events import filter_transfer_logs
from ledgerkit.plans.job import Job, Step
from ledgerkit.plans.runner import run_job
from ledgerkit.plans.settings import Settings
from ledgerkit.session import local_frame, materialize
from ledgerkit.sources import nodes
from ledgerkit.sources.abi import AbiRegistry
from ledgerkit.sources.calls import ask
from ledgerkit.sources.schemas import SCHEMAS
from ledgerkit.warehouse.layout import Layout
from ledgerkit.warehouse.tables import StoredTable, Warehouse

TOKEN_ABI = "erc20"
METADATA_FIELDS = ("name", "symbol", "decimals")
REGISTRY_LAYOUT = Layout(index_columns=1, max_files=200)

# A new row must have a later timestamp than the row it supersedes, even under writer clock skew.
_NEXT_LOAD_TIME = "greatest(now(), updated_time + INTERVAL 1 MICROSECOND)"


def get_latest_tokens(registry: DataFrame) -> DataFrame:
    """Return the latest row per contract. Joining the raw registry would duplicate transfers."""
    return latest_by(registry, ["contract_address"], "updated_time")


def with_fresh_metadata(
    contracts: DataFrame, calls: DataFrame, abis: AbiRegistry
) -> DataFrame:
    """Add ``fresh_name``, ``fresh_symbol`` and ``fresh_decimals`` from contract call results."""
    with_metadata = ask(
        contracts,
        calls,
        abis,
        TOKEN_ABI,
        {f"fresh_{name}": name for name in METADATA_FIELDS},
    )
    return with_metadata.selectExpr(
        "* EXCEPT (fresh_decimals)", "try_cast(fresh_decimals AS int) AS fresh_decimals"
    )


def find_unnamed_contracts(
    transfers: DataFrame, registry: DataFrame | None
) -> DataFrame:
    """Return the contracts in ``transfers`` that are unregistered or have a null name."""
    if registry is None:
        registry = local_frame(transfers.sparkSession, [], SCHEMAS["token_registry"])
    contracts = transfers.select("contract_address").distinct()
    joined = contracts.join(get_latest_tokens(registry), "contract_address", "left")
    return joined.filter("name IS NULL")


def build_new_token_rows(
    unnamed_contracts: DataFrame, calls: DataFrame, abis: AbiRegistry
) -> DataFrame:
    """Build one registry row to append per unnamed contract, even if its calls return nothing."""
    return with_fresh_metadata(unnamed_contracts, calls, abis).selectExpr(
        "contract_address",
        f"{_NEXT_LOAD_TIME} AS updated_time",
        *(f"fresh_{name} AS {name}" for name in METADATA_FIELDS),
    )


def merge_registry(
    transfers: DataFrame, registry: DataFrame, calls: DataFrame, abis: AbiRegistry
) -> DataFrame:
    """Return one row per contract with its ``action``: ``kept``, ``retried`` or ``inserted``.

    Named tokens are unchanged. Unnamed tokens are updated with any non-null call results.
    """
    contracts = transfers.select("contract_address").distinct()
    all_tokens = get_latest_tokens(registry).join(contracts, "contract_address", "full")
    return with_fresh_metadata(all_tokens, calls, abis).selectExpr(
        "contract_address",
        f"if(name IS NULL, {_NEXT_LOAD_TIME}, updated_time) AS updated_time",
        *(
            f"if(name IS NULL, coalesce(fresh_{c}, {c}), {c}) AS {c}"
            for c in METADATA_FIELDS
        ),
        """CASE WHEN name IS NOT NULL THEN 'kept'
            WHEN updated_time IS NULL THEN 'inserted' ELSE 'retried' END AS action""",
    )


def upsert_tokens(
    registry: StoredTable, transfers: DataFrame, calls: DataFrame, abis: AbiRegistry
) -> DataFrame:
    """Upsert token metadata into a stored registry and return its rows with their ``action``."""
    merged = materialize(merge_registry(transfers, registry.read(), calls, abis))
    registry.overwrite(merged.drop("action"), registry.layout())
    return merged


def tokens_job(chain: Chain) -> Job:
    """Create the token registry job.

    It queries the nodes in ``rpc_list``, or uses the recorded calls if none are configured.
    """
    transfers_table = chain.transfer_events

    def build(step: Step) -> DataFrame:
        abi_files = step.whole(ABI_FILES)
        unnamed_contracts = find_unnamed_contracts(
            step.read(transfers_table), step.existing()
        )
        if pool := nodes.node_pool(step.settings):
            call_text_expr = f"explode(array{METADATA_FIELDS}) AS call_text"
            pending_calls = unnamed_contracts.selectExpr(
                "contract_address", f"'{TOKEN_ABI}' AS abi", call_text_expr
            )
            requests = nodes.call_requests(pending_calls, abi_files)
            calls = nodes.to_calls(nodes.fetch(requests, pool, step.settings))
        else:
            calls = step.whole(VIEW_CALLS)
        return build_new_token_rows(
            unnamed_contracts, calls, AbiRegistry(abi_files, [TOKEN_ABI])
        )

    return Job(
        chain.tokens,
        (transfers_table,),
        build,
        REGISTRY_LAYOUT,
        properties={"abi": TOKEN_ABI},
        repeatable=True,
        lookups=(chain.tokens, VIEW_CALLS),
    )


def store_registry(warehouse: Warehouse, export: Export) -> StoredTable:
    """Seed the warehouse's token registry from the export."""
    registry = warehouse.stored(CHAIN.tokens)
    registry.overwrite(export["token_registry"], REGISTRY_LAYOUT)
    return registry


def append_new_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append registry rows for unregistered or unnamed tokens, and return the appended rows."""
    export = Export(spark, data_dir)
    job = tokens_job(CHAIN)
    warehouse = export.in_full(CHAIN.logs, VIEW_CALLS, ABI_FILES)
    logs = warehouse.table(CHAIN.logs)
    warehouse.mount(
        job.upstreams[0], filter_transfer_logs(logs.read()), logs.progress().span
    )
    store_registry(warehouse, export)
    updated_registry = run_job(warehouse, job, Settings(CHAIN)).read()
    existing_keys = (
        export["token_registry"].select("contract_address", "updated_time").distinct()
    )
    return updated_registry.join(
        existing_keys, existing_keys.columns, "left_anti"
    ).drop("updated_time")


def upsert_token_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert token metadata into a copy of the registry, leaving one row per contract."""
    export = Export(spark, data_dir)
    registry = store_registry(Warehouse.scratch(spark), export)
    abis = AbiRegistry(export["abi_files"], [TOKEN_ABI])
    transfers = filter_transfer_logs(export["evm_logs"])
    return upsert_tokens(registry, transfers, export["contract_calls"], abis).drop(
        "updated_time"
    )
