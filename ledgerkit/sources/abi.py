"""Read contract event and view function definitions from ABI files."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ledgerkit.export import Export
from ledgerkit.functions.text import literal
from ledgerkit.names import EVENT_INFIX
from ledgerkit.operators.events import Event, Parameter
from ledgerkit.sources.abi_items import ITEMS_TYPE, parse_items
from ledgerkit.shipping import ship_library


class AbiRegistry:
    """Driver-side registry of a few named ABIs, used by jobs to generate decoding expressions."""

    def __init__(self, abi_files: DataFrame, names: Sequence[str]):
        abi_literals = ", ".join(
            literal(name.lower().partition(EVENT_INFIX)[0]) for name in names
        )
        rows = abi_files.where(f"lower(abi) IN ({abi_literals})").collect()
        self._items = [
            (row.abi, item) for row in rows for item in parse_items(row.abi_json)
        ]

    def events(self) -> list[Event]:
        """Return all events, marking those that share a name within an ABI as overloaded."""
        items = [(abi, item) for abi, item in self._items if item.kind == "event"]
        keys = [(abi, item.item_name.lower()) for abi, item in items]
        events = []
        for (abi, item), key in zip(items, keys, strict=True):
            inputs = tuple(
                Parameter(p.name or f"_{p.position}", p.logged_type, p.indexed, p.slot)
                for p in item.inputs
            )
            events.append(
                Event(abi, item.item_name, item.hash, inputs, keys.count(key) > 1)
            )
        return events

    def event(self, table_name: str) -> Event:
        """Look up an event by its case-insensitive table name, such as ``erc20_evt_transfer``."""
        events = {event.table_name: event for event in self.events()}
        if table_name.lower() not in events:
            raise LookupError(
                f"no ABI file has the event {table_name}; there are {sorted(events)}"
            )
        return events[table_name.lower()]

    def functions(self, abi: str) -> list[str]:
        """Return the names of an ABI's functions."""
        items = (
            item
            for name, item in self._items
            if name == abi and item.kind == "function"
        )
        if names := [item.item_name for item in items]:
            return names
        raise LookupError(f"no ABI file called {abi} has any function")

    def return_type(self, abi: str, function: str) -> str:
        """Return the type of a view function's first output."""
        for name, item in self._items:
            if (name, item.item_name) == (abi, function) and item.outputs:
                return item.outputs[0].type
        raise LookupError(
            f"the ABI {abi} has no function {function!r} that returns a value"
        )


def load_events(abi_files: DataFrame, table_names: Sequence[str]) -> list[Event]:
    """Load the event definitions for table names such as ``erc20_evt_transfer``."""
    registry = AbiRegistry(abi_files, table_names)
    return [registry.event(name) for name in table_names]


def read_abi_folder(spark: SparkSession, abi_dir: str) -> DataFrame:
    """Read a directory of ``<abi>.json`` files into ``abi`` and ``abi_json`` columns."""
    files = spark.read.text(abi_dir, wholetext=True, pathGlobFilter="*.json")
    name_expr = r"regexp_replace(_metadata.file_name, r'\.json$', '')"
    return files.selectExpr(f"{name_expr} AS abi", "value AS abi_json")


def abi_items(abi_files: DataFrame) -> DataFrame:
    """Parse ABIs into one row per event or function, with ``abi`` and the ``AbiItem`` fields."""
    ship_library(abi_files.sparkSession)
    arrow_type = to_arrow_type(DataType.fromDDL(ITEMS_TYPE))

    def parse_batch(batch: pa.Array) -> pa.Array:
        return pa.array(list(map(parse_items, batch.to_pylist())), arrow_type)

    items = F.arrow_udf(parse_batch, ITEMS_TYPE)("abi_json")
    return abi_files.select("abi", F.inline_outer(items)).where("kind IS NOT NULL")


def known_events(abi_files: DataFrame) -> DataFrame:
    """Return each event with the ``topic1`` and ``topic_count`` used to match its logs."""
    return (
        abi_items(abi_files)
        .where("kind = 'event'")
        .selectExpr(
            "abi",
            "item_name",
            "inputs",
            "hash AS topic1",
            "1 + array_size(filter(inputs, given -> given.indexed)) AS topic_count",
        )
    )


def return_types(abi_files: DataFrame) -> DataFrame:
    """Return the ``return_type`` for each ``abi`` and ``function_name`` that has an output."""
    functions = abi_items(abi_files).where(
        "kind = 'function' AND array_size(outputs) > 0"
    )
    grouped = functions.groupBy("abi", F.expr("item_name AS function_name"))
    return grouped.agg(F.expr("min_by(outputs[0].type, signature) AS return_type"))


def function_selectors(abi_files: DataFrame) -> DataFrame:
    """Return the 4-byte calldata ``selector`` for each ``abi`` and ``function_name``."""
    functions = abi_items(abi_files).where("kind = 'function'")
    grouped = functions.groupBy("abi", F.expr("item_name AS function_name"))
    return grouped.agg(F.expr("left(min_by(hash, signature), 10) AS selector"))


def parameter_table(abi_files: DataFrame) -> DataFrame:
    """Return one row per input or output of each event and function, with the item's selector."""
    by_direction = abi_items(abi_files).selectExpr(
        "*", "explode(map('input', inputs, 'output', outputs)) AS (direction, side)"
    )
    return by_direction.selectExpr("*", "inline(side)").selectExpr(
        "abi",
        "item_name",
        "direction",
        "position",
        "kind",
        "name AS param_name",
        "type AS param_type",
        "indexed",
        "signature",
        "if(kind = 'event', hash, left(hash, 10)) AS selector",
    )


def abi_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the event and function parameters of all ABI files, with their on-chain selectors."""
    return parameter_table(Export(spark, data_dir)["abi_files"])
