"""The command line, for schedulers and operators. Every command works on one warehouse folder."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame

from ledgerkit.catalog import lineage, profile
from ledgerkit.catalog.properties import list_tables, property_report
from ledgerkit.export import Export, get_block_span
from ledgerkit.jobs.origin import RAW_LAYOUT
from ledgerkit.names import ABI_FILES, BLOCK_REPLIES, RECEIPT_REPLIES, VIEW_CALLS
from ledgerkit.plans.backlog import backlog
from ledgerkit.plans.chain import core_jobs, get_job, load_chain
from ledgerkit.plans.settings import Settings, parse_properties
from ledgerkit.plans.sql_job import sql_job
from ledgerkit.quality.rules import FAIL
from ledgerkit.quality.transfers import acceptance_report
from ledgerkit.session import build_session
from ledgerkit.sources import nodes, uploads
from ledgerkit.sources.abi import read_abi_folder
from ledgerkit.warehouse import maintenance
from ledgerkit.warehouse.clones import clone_table
from ledgerkit.warehouse.sql import query
from ledgerkit.warehouse.tables import Warehouse

_CATALOG_REPORTS = {
    "properties": property_report,
    "lineage": lineage.neighbours,
    "run-order": lineage.run_order,
    "impact": lineage.impact,
    "backlog": backlog,
}
_PROFILES = {"tables": profile.table_profiles, "columns": profile.column_profiles}


def load(warehouse: Warehouse, args: Namespace) -> None:
    """Bring tables up to date: those given, or else the chain's eight core tables."""
    settings = _load_settings(args)
    inputs = _mount_contract_inputs(warehouse, args)
    jobs = [
        (
            sql_job(Path(name).read_text(encoding="utf-8"), settings)
            if name.endswith(".sql")
            else get_job(settings.chain, name)
        )
        for name in args.jobs
    ] or core_jobs(settings.chain)
    for name in {BLOCK_REPLIES, RECEIPT_REPLIES} & {
        name for job in jobs for name in job.upstreams
    }:
        replies = inputs.mount(warehouse, name).table(name).read()
        warehouse.mount(name, replies, get_block_span(replies))
    for table in load_chain(warehouse, settings, jobs):
        print(
            table.name,
            *(f"{k}={v}" for k, v in table.progress().to_properties().items()),
        )


def fetch_blocks(warehouse: Warehouse, args: Namespace) -> None:
    """Fetch blocks and receipts from the nodes in rpc_list, and add them to the inputs."""
    blocks = warehouse.spark.range(args.first, args.last + 1).toDF("block_number")
    fetched = _fetch(nodes.block_requests(blocks), args)
    for source in ("blocks", "receipts"):
        path = Export(warehouse.spark, args.inputs).path(f"node_{source}")
        writer = nodes.to_replies(fetched, source).write.options(
            **RAW_LAYOUT.parquet_options
        )
        writer.mode("append").parquet(path)


def fetch_calls(warehouse: Warehouse, args: Namespace) -> None:
    """Make and record the view calls (contract_address, abi, call_text) that a query lists."""
    inputs = _mount_contract_inputs(warehouse, args)
    wanted = query(warehouse, args.query).distinct()
    fetched = _fetch(
        nodes.call_requests(wanted, warehouse.table(ABI_FILES).read()), args
    )
    nodes.to_calls(fetched).write.mode("append").parquet(inputs.path("contract_calls"))


def upload(warehouse: Warehouse, args: Namespace) -> None:
    """Replace a table by a CSV file."""
    print(
        uploads.upload_csv(warehouse, args.file, args.schema, args.table).count(),
        "rows",
    )


def upload_wallets(warehouse: Warehouse, args: Namespace) -> None:
    """Replace the fund wallets by a CSV file, setting bad lines aside."""
    lines = uploads.read_lines(warehouse.spark, args.file)
    print(uploads.load_fund_wallets(warehouse, lines).count(), "wallets")


def clone(warehouse: Warehouse, args: Namespace) -> None:
    """Make a development table from another table."""
    print(clone_table(warehouse, args.table, args.target, args.limit).name)


def set_properties(warehouse: Warehouse, args: Namespace) -> None:
    """Change a table's properties, such as toBlock to have the newest blocks loaded again."""
    warehouse.stored(args.table).set_properties(
        parse_properties("\n".join(args.changes))
    )


def compact(warehouse: Warehouse, args: Namespace) -> None:
    """Merge the small files of a table, or of each of its partitions, if there are too many."""
    done = maintenance.compact(warehouse.stored(args.table), args.max_files)
    print("compacted" if done else "nothing to compact")


def check(warehouse: Warehouse, args: Namespace) -> None:
    """Run the acceptance checks on a transfer table; the exit status is 1 if one fails."""
    verdicts = acceptance_report(warehouse.table(args.table).read()).collect()
    for name, rows, violations, status in verdicts:
        print(f"{status:4} {name}: {violations} of {rows} rows")
    if any(verdict.status == FAIL for verdict in verdicts):
        raise SystemExit(1)


def report(warehouse: Warehouse, args: Namespace) -> None:
    """Show a report about all tables."""
    if not (names := warehouse.names()):
        raise LookupError("the warehouse has no tables")
    if args.kind == "storage":
        rows = reduce(
            DataFrame.union, map(profile.storage_details, map(warehouse.stored, names))
        )
    elif args.kind in _PROFILES:
        frames = {name: warehouse.stored(name).own_rows() for name in names}
        rows = _PROFILES[args.kind](frames, list_tables(warehouse))
    else:
        rows = _CATALOG_REPORTS[args.kind](list_tables(warehouse))
    rows.orderBy(rows.columns[0]).show(args.rows, truncate=False)


def sql(warehouse: Warehouse, args: Namespace) -> None:
    """Show the first rows of a query."""
    query(warehouse, args.query).show(args.rows, truncate=False)


def unused(warehouse: Warehouse, args: Namespace) -> None:
    """List the folders that no table reads any more; remove them while no job is running."""
    for name in warehouse.names():
        for folder in warehouse.stored(name).unused_folders():
            print(folder)


def main(arguments: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledgerkit").setLevel(logging.INFO)
    try:
        args.command(
            Warehouse(build_session(), args.warehouse, args.schema_prefix), args
        )
    except (LookupError, ValueError, FileNotFoundError) as error:
        parser.exit(2, f"ledgerkit: {error}\n")


def _load_settings(args: Namespace) -> Settings:
    return Settings.from_file(args.settings, parse_properties("\n".join(args.set)))


def _mount_contract_inputs(warehouse: Warehouse, args: Namespace) -> Export:
    inputs = Export(warehouse.spark, args.inputs)
    inputs.mount(warehouse, VIEW_CALLS, ABI_FILES)
    if args.abis:
        warehouse.mount(ABI_FILES, read_abi_folder(warehouse.spark, args.abis))
    return inputs


def _fetch(requests: DataFrame, args: Namespace) -> DataFrame:
    settings = _load_settings(args)
    if (pool := nodes.node_pool(settings)) is None:
        raise ValueError(
            "the settings lack rpc_list, the comma-separated addresses of nodes"
        )
    return nodes.fetch(requests, pool, settings)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="ledgerkit", description=__doc__)
    parser.add_argument(
        "--warehouse", required=True, help="the folder that holds the tables"
    )
    parser.add_argument(
        "--schema-prefix", default="", help="put before schemas in the catalog"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable, *parents: ArgumentParser) -> Callable:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        child = commands.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        child.set_defaults(command=command)
        return child.add_argument

    chain = ArgumentParser(add_help=False)
    chain.add_argument("--settings", required=True, help="the chain's properties file")
    chain.add_argument("--set", action="append", default=[], metavar="KEY=VALUE")
    chain.add_argument(
        "--inputs", required=True, help="the folder of node replies and calls"
    )
    chain.add_argument(
        "--abis", help="a folder of <abi>.json files, in place of abi_files.parquet"
    )
    shown = ArgumentParser(add_help=False)
    shown.add_argument("--rows", type=int, default=100, help="how many rows to show")

    add(load, chain)("jobs", nargs="*", metavar="TABLE|FILE.sql")
    argument = add(fetch_blocks, chain)
    argument("first", type=int)
    argument("last", type=int)
    add(fetch_calls, chain)("query")
    argument = add(upload)
    argument("file")
    argument("table")
    argument("--schema", required=True, help="such as 'name string, amount double'")
    add(upload_wallets)("file")
    argument = add(clone)
    argument("table")
    argument("--target")
    argument("--limit", type=int, help="copy this many rows rather than none")
    argument = add(set_properties)
    argument("table")
    argument("changes", nargs="+", metavar="KEY=VALUE")
    argument = add(compact)
    argument("table")
    argument("--max-files", type=int, default=200)
    add(check)("table")
    add(report, shown)("kind", choices=["storage", *_PROFILES, *_CATALOG_REPORTS])
    add(sql, shown)("query")
    add(unused)
    return parser
