"""Warehouse tables: external Parquet tables in Spark's catalog, under ``schema.table`` names.

Plain Parquet has no ``DELETE``, and overwriting files in place loses rows if a job stops midway.
So rows are only ever appended, or written to a new folder to which the table or some of its
partitions are then pointed. Each table must have a single writer at a time.
"""

from __future__ import annotations

import logging
import re
import time
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping
from dataclasses import replace
from threading import Lock
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerkit.functions.text import quoted
from ledgerkit.session import shared_folder, unique_name
from ledgerkit.warehouse import definition as definitions
from ledgerkit.warehouse.definition import TableDefinition
from ledgerkit.warehouse.entry import CatalogEntry
from ledgerkit.warehouse.files import HadoopFileSystem
from ledgerkit.warehouse.layout import Layout, Partition
from ledgerkit.warehouse.progress import EMPTY, Progress, Span

log = logging.getLogger(__name__)

_TABLE_NAME = re.compile(r"[a-z][a-z0-9_]*\.[a-z0-9][a-z0-9_]*")


class Warehouse:
    """The tables stored under one root directory, plus mounted read-only inputs.

    ``schema_prefix`` is prepended to schema names in the catalog only, so that several warehouses
    with the same table names can share a session.
    """

    def __init__(self, spark: SparkSession, root: str, schema_prefix: str = ""):
        self.spark = spark
        self.files = HadoopFileSystem(spark, root)
        self.schema_prefix = schema_prefix
        self._mounted: dict[str, ExternalTable] = {}
        self._stored: dict[str, StoredTable] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared directory."""
        name = unique_name("scratch")
        return cls(spark, f"{shared_folder(spark)}/{name}", f"{name}_")

    def mount(
        self,
        name: str,
        rows: DataFrame | Callable[[], DataFrame],
        committed: Span = EMPTY,
        source: Table | None = None,
    ) -> None:
        """Register a DataFrame, or a function that returns one, as a read-only input table.

        If the rows are expensive to compute, pass the ``source`` table their blocks come from.
        """
        self._mounted[name] = ExternalTable(
            name, rows, Progress(committed).to_properties(), source
        )

    def table(self, name: str) -> Table:
        """Return a mounted or stored table for reading."""
        return self._mounted.get(name.lower()) or self.stored(name)

    def stored(self, name: str) -> StoredTable:
        """Return a writable table, which need not exist yet."""
        name = name.lower()
        if name in self._mounted:
            raise ValueError(f"{name} is a mounted input and cannot be written")
        if not _TABLE_NAME.fullmatch(name):
            raise ValueError(f"{name!r} is not a table name of the form schema.table")
        return self._stored.setdefault(name, StoredTable(self, name))

    def names(self) -> list[str]:
        """Return the sorted names of all tables."""
        root = self.files.root
        list_dir = self.files.entries
        discovered = (
            f"{s}.{table}" for s in list_dir(root) for table in list_dir(f"{root}/{s}")
        )
        candidates = {*self._mounted, *filter(_TABLE_NAME.fullmatch, discovered)}
        return sorted(name for name in candidates if self.table(name).exists())


class Table(ABC):
    """The read interface shared by all tables."""

    name: str

    @abstractmethod
    def exists(self) -> bool: ...

    @abstractmethod
    def read(self) -> DataFrame:
        """Return all rows, including uncommitted rows from running or failed jobs."""

    @abstractmethod
    def properties(self) -> dict[str, str]: ...

    def progress(self) -> Progress:
        return Progress.from_properties(self.properties())

    def underlying_rows(self) -> DataFrame:
        """Return rows that are cheap to count, for estimating the table's input size."""
        return self.read()


class ExternalTable(Table):
    """A read-only input from outside the warehouse."""

    def __init__(
        self,
        name: str,
        rows: DataFrame | Callable[[], DataFrame],
        properties: Mapping[str, str],
        source: Table | None = None,
    ):
        self.name = name
        self._rows = rows
        self._properties = properties
        self._source = source

    def exists(self) -> bool:
        return True

    def read(self) -> DataFrame:
        return self._rows if isinstance(self._rows, DataFrame) else self._rows()

    def underlying_rows(self) -> DataFrame:
        return self._source.underlying_rows() if self._source else self.read()

    def properties(self) -> dict[str, str]:
        return {key: value for key, value in self._properties.items() if value}


class StoredTable(Table):
    """A table whose files are stored in the warehouse, under ``home``.

    Write methods forward ``shuffle`` to :meth:`Layout.arrange`.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        schema, table = name.split(".")
        self.name = name
        self.home = f"{warehouse.files.root}/{schema}/{table}"
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._files = warehouse.files
        self._entry = CatalogEntry(
            self._spark, warehouse.schema_prefix + schema, table, self.home
        )
        self._entry_lock, self._entry_version = Lock(), ""

    @property
    def identifier(self) -> str:
        """The table's name in Spark's catalog."""
        return self._entry.identifier

    def exists(self) -> bool:
        return definitions.load(self._files, self.home) is not None

    def layout(self) -> Layout:
        return self._definition().layout

    def properties(self) -> dict[str, str]:
        definition = definitions.load(self._files, self.home)
        return definition.properties if definition else {}

    def set_properties(self, updates: Mapping[str, str]) -> None:
        """Update several properties atomically; an empty value unsets a property."""
        definitions.save(
            self._files, self.home, _with_properties(self._registered(), updates)
        )
        self._entry.publish(updates)

    def read(self) -> DataFrame:
        definition = self._definition()
        df = self.own_rows()
        if definition.base:
            df = df.unionByName(self._warehouse.table(definition.base).read())
        root = self._files.root
        depth = len(definition.layout.partition_by)
        files_by_location = defaultdict(list)
        for path, names in definition.inherited.items():
            files_by_location[path.rsplit("/", depth)[0]] += [
                f"{root}/{path}/{name}" for name in names
            ]
        for location, files in files_by_location.items():
            reader = self._spark.read.schema(df.schema).option(
                "basePath", f"{root}/{location}"
            )
            df = df.unionByName(reader.parquet(*files))
        return df

    def own_rows(self) -> DataFrame:
        """Read only the table's own files, excluding any rows inherited as a clone."""
        columns = map(quoted, self._registered().columns)
        self._spark.catalog.refreshTable(self.identifier)
        return self._spark.table(self.identifier).selectExpr(*columns)

    def times(self) -> tuple[float, float]:
        """Return the table's creation time and last rewrite time, in epoch seconds."""
        definition = self._definition()
        return definition.created, max(definition.created, definition.rewritten)

    def create(self, schema: StructType, layout: Layout) -> None:
        """Create the table, or validate its column names against ``schema`` if it exists."""
        if existing := definitions.load(self._files, self.home):
            self._require_columns(schema.names, existing)
        else:
            definition = _build_initial_definition(schema, layout, self._new_folder())
            definitions.save(self._files, self.home, definition)

    def reset_to(self, source: Table, properties: Mapping[str, str]) -> None:
        """Replace the table with a zero-copy clone of the current contents of ``source``."""
        if isinstance(source, StoredTable):
            self._files.spare(source.home)
            source_def = source._definition()
            layout = source_def.layout
            base = source_def.base
            inherited = source._files_read()
        else:
            layout = Layout()
            base = source.name
            inherited = {}
        new_def = _build_initial_definition(
            source.read().schema, layout, self._new_folder()
        )
        self._start_over(
            replace(
                new_def, base=base, inherited=inherited, properties=dict(properties)
            )
        )

    def append(self, rows: DataFrame, shuffle: bool = True) -> None:
        """Append rows to an existing table, matching columns by name."""
        definition = self._away_from_killed_writes()
        layout = definition.layout
        data_columns = [
            name for name in definition.columns if name not in layout.partition_by
        ]
        output_df = layout.arrange(self._conformed(rows, definition), shuffle)
        insert_columns = map(quoted, [*data_columns, *layout.partition_by])
        try:
            output_df.selectExpr(*insert_columns).write.insertInto(self.identifier)
        except BaseException:
            # Force a catalog sync: the write may have left unregistered partition directories.
            self._entry_version = ""
            raise

    def overwrite(
        self,
        rows: DataFrame,
        layout: Layout = Layout(),
        properties: Mapping[str, str] | None = None,
        shuffle: bool = True,
    ) -> Self:
        """Atomically create or replace the table, including its schema and layout."""
        data_dir = self._write(layout.arrange(rows, shuffle), layout)
        new_def = _build_initial_definition(rows.schema, layout, data_dir)
        self._start_over(
            _with_properties(new_def, {**self.properties(), **(properties or {})})
        )
        return self

    def replace_partitions(
        self,
        partitions: Collection[Partition],
        rows: DataFrame | None,
        properties: Mapping[str, str] | None = None,
        shuffle: bool = True,
    ) -> None:
        """Overwrite ``partitions`` with ``rows``, or drop them if ``rows`` is None.

        ``rows`` must belong to these partitions and may be derived from this table. Other
        partitions keep their files.
        """
        old_def = self._registered()
        if rows is None:
            data_dir = self._new_folder()
        else:
            output_df = old_def.layout.arrange(self._conformed(rows, old_def), shuffle)
            data_dir = self._write(output_df, old_def.layout)
            written = map(
                old_def.layout.partition_at,
                self._folders_below(data_dir, old_def.layout),
            )
            if unexpected := set(written) - set(partitions):
                raise ValueError(
                    f"new rows of {self.name} lie in other partitions: {unexpected}"
                )
        paths = self._partition_folders(old_def)
        new_def = replace(
            _with_properties(old_def, properties or {}),
            folder=data_dir,
            carried=[
                path for partition, path in paths.items() if partition not in partitions
            ],
            inherited={
                path: names
                for path, names in old_def.inherited.items()
                if old_def.layout.partition_at(path) not in partitions
            },
            base=None if partitions else old_def.base,
        )
        self._switch(
            new_def,
            {*paths.values(), *old_def.locations}
            - {*new_def.carried, *new_def.locations},
        )

    def partitions(self) -> set[Partition]:
        """Discover the table's partitions from its directory names."""
        definition = self._definition()
        inherited = map(definition.layout.partition_at, definition.inherited)
        return {*self._partition_folders(definition), *inherited}

    def file_counts(self) -> dict[Partition, int]:
        """Return the number of data files per partition, excluding inherited files."""
        paths = self._partition_folders(self._definition())
        return {
            partition: len(self._entries(path)) for partition, path in paths.items()
        }

    def unused_folders(self) -> list[str]:
        """List orphaned directories that neither the table nor any clone still references."""
        definition = self._definition()
        tables = map(self._warehouse.table, self._warehouse.names())
        referenced = {
            f"{self.home}/{path}"
            for path in self._partition_folders(definition).values()
        }
        for clone in (table for table in tables if isinstance(table, StoredTable)):
            referenced |= {
                f"{self._files.root}/{path}" for path in clone._definition().inherited
            }
        return [
            f"{self.home}/{path}"
            for location in self._files.entries(self.home)
            for path in self._folders_below(location, definition.layout)
            if f"{self.home}/{path}" not in referenced
        ]

    def _files_read(self) -> dict[str, list[str]]:
        """Return the names of all referenced data files, keyed by warehouse-relative directory."""
        definition = self._definition()
        table_dir = self.name.replace(".", "/")
        paths = self._partition_folders(definition).values()
        own_files = {
            f"{table_dir}/{path}": names
            for path in paths
            if (names := self._entries(path))
        }
        return definition.inherited | own_files

    def _definition(self) -> TableDefinition:
        if definition := definitions.load(self._files, self.home):
            return definition
        raise LookupError(f"the table {self.name} does not exist")

    def _registered(self) -> TableDefinition:
        """Return the definition after syncing the catalog, which may be stale in a new session."""
        with self._entry_lock:
            definition = self._definition()
            if self._entry_version != definition.version:
                self._entry.follow(definition, self._partition_folders(definition))
                self._entry_version = definition.version
        return definition

    def _away_from_killed_writes(self) -> TableDefinition:
        """Move to a new location if the current one has uncommitted output from a killed job.

        Otherwise the next job to commit there would publish that output along with its own.
        """
        definition = self._registered()
        if not self._files.exists(f"{self.home}/{definition.folder}/_temporary"):
            return definition
        if definition.layout.partition_by:
            self.replace_partitions([], None)
        else:
            self.replace_partitions([()], self.read(), shuffle=False)
        return self._registered()

    def _require_columns(self, names: list[str], definition: TableDefinition) -> None:
        if set(names) != set(definition.columns):
            raise ValueError(
                f"{self.name} has columns {list(definition.columns)}, not {names}"
            )

    def _conformed(self, rows: DataFrame, definition: TableDefinition) -> DataFrame:
        columns = definition.columns
        self._require_columns(rows.columns, definition)
        if dict(rows.dtypes) == columns and rows.columns == list(columns):
            return rows
        return rows.selectExpr(
            *(
                f"cast({quoted(name)} AS {dtype}) AS {quoted(name)}"
                for name, dtype in columns.items()
            )
        )

    def _new_folder(self) -> str:
        return self._files.new_folder(self.home, "data").rpartition("/")[2]

    def _write(self, rows: DataFrame, layout: Layout) -> str:
        data_dir = self._new_folder()
        writer = rows.write.mode("append").options(**layout.parquet_options)
        writer.partitionBy(*layout.partition_by).parquet(f"{self.home}/{data_dir}")
        return data_dir

    def _entries(self, path: str) -> list[str]:
        return self._files.entries(f"{self.home}/{path}")

    def _folders_below(self, location: str, layout: Layout) -> list[str]:
        paths = [location]
        for _ in layout.partition_by:
            paths = [f"{path}/{name}" for path in paths for name in self._entries(path)]
        return paths

    def _partition_folders(self, definition: TableDefinition) -> dict[Partition, str]:
        paths = [
            *definition.carried,
            *self._folders_below(definition.folder, definition.layout),
        ]
        return {definition.layout.partition_at(path): path for path in paths}

    def _start_over(self, new_def: TableDefinition) -> None:
        """Commit a definition that shares no directories with the current one, if any."""
        if old_def := definitions.load(self._files, self.home):
            new_def = replace(
                new_def,
                table_id=old_def.table_id,
                created=old_def.created,
                revision=old_def.revision,
            )
        self._switch(new_def, old_def.locations if old_def else ())

    def _switch(
        self, definition: TableDefinition, obsolete_paths: Collection[str]
    ) -> None:
        """Commit a new definition; readers see the old table until it is saved."""
        definitions.save(
            self._files, self.home, replace(definition, rewritten=time.time())
        )
        self._registered()
        for path in obsolete_paths:
            if not self._files.remove_if_own(f"{self.home}/{path}"):
                log.info("%s no longer reads %s/%s", self.name, self.home, path)


def _build_initial_definition(
    schema: StructType, layout: Layout, data_dir: str
) -> TableDefinition:
    columns = {field.name: field.dataType.simpleString() for field in schema}
    if missing := {*layout.partition_by, *layout.cluster_by} - set(columns):
        raise ValueError(
            f"cannot arrange rows by {sorted(missing)}: they have {list(columns)}"
        )
    return TableDefinition(
        unique_name("table"), columns, layout, data_dir, created=time.time()
    )


def _with_properties(
    definition: TableDefinition, updates: Mapping[str, str]
) -> TableDefinition:
    merged = {**definition.properties, **updates}
    return replace(
        definition, properties={key: value for key, value in merged.items() if value}
    )
