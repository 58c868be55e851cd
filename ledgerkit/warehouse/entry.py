"""Registration of stored tables in the Spark catalog, so Spark and other engines can read them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from ledgerkit.functions.text import literal, quoted
from ledgerkit.warehouse.definition import TableDefinition
from ledgerkit.warehouse.layout import Layout, Partition

# Table property that records the definition version the entry was last synced to.
_VERSION_PROPERTY = "registeredAs"


class CatalogEntry:
    """The catalog entry of an external Parquet table. All operations are metadata-only."""

    def __init__(self, spark: SparkSession, schema: str, table: str, table_dir: str):
        self._spark = spark
        self._schema = quoted(schema)
        self._home = table_dir
        self.identifier = f"{quoted(schema)}.{quoted(table)}"

    def follow(
        self, definition: TableDefinition, partition_dirs: Mapping[Partition, str]
    ) -> None:
        """Sync the entry to a definition's locations. Safe to retry after a partial failure."""
        catalog_version = self._version()
        layout = definition.layout
        if catalog_version is not None and not catalog_version.startswith(
            definition.table_id
        ):
            raise ValueError(
                f"the catalog already has another table called {self.identifier}"
            )
        if catalog_version == definition.version:
            registered = self._partitions(layout)
        elif catalog_version is not None and definition.carried:
            registered = self._move(definition)
        else:
            self._create(definition, replaces=catalog_version is not None)
            registered = set()
        if layout.partition_by and (missing := partition_dirs.keys() - registered):
            clauses = (
                f"{layout.clause(p)} {self._location(partition_dirs[p])}"
                for p in missing
            )
            self._alter(f"ADD IF NOT EXISTS {' '.join(clauses)}")
        if catalog_version != definition.version:
            self.publish(
                {**definition.properties, _VERSION_PROPERTY: definition.version}
            )

    def publish(self, properties: Mapping[str, str]) -> None:
        """Mirror table properties to the catalog so other tools can read them."""
        assignments = ", ".join(
            f"{literal(key)} = :value{i}" for i, key in enumerate(properties)
        )
        params = {f"value{i}": value for i, value in enumerate(properties.values())}
        self._spark.sql(
            f"ALTER TABLE {self.identifier} SET TBLPROPERTIES ({assignments})", params
        )

    def _version(self) -> str | None:
        if not self._spark.catalog.tableExists(self.identifier):
            return None
        return self._spark.sql(
            f"SHOW TBLPROPERTIES {self.identifier} ({_VERSION_PROPERTY})"
        ).collect()[0][1]

    def _partitions(self, layout: Layout) -> set[Partition]:
        if not layout.partition_by:
            return set()
        partition_rows = self._spark.sql(f"SHOW PARTITIONS {self.identifier}").collect()
        return {layout.partition_at(row.partition) for row in partition_rows}

    def _create(self, definition: TableDefinition, replaces: bool) -> None:
        if replaces:
            self._spark.sql(f"DROP TABLE {self.identifier}")
        else:
            schema_dir = literal(self._home.rpartition("/")[0])
            self._spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {self._schema} LOCATION {schema_dir}"
            )
        columns = ", ".join(
            f"{quoted(name)} {dtype}" for name, dtype in definition.columns.items()
        )
        layout = definition.layout
        partition_by = ", ".join(map(quoted, layout.partition_by))
        options = ", ".join(
            f"'{key}' '{value}'" for key, value in layout.parquet_options.items()
        )
        self._spark.sql(f"""
            CREATE TABLE {self.identifier} ({columns}) USING parquet
            {f"OPTIONS ({options})" if options else ""}
            {f"PARTITIONED BY ({partition_by})" if partition_by else ""}
            {self._location(definition.folder)}
            TBLPROPERTIES ({_VERSION_PROPERTY} = '{definition.table_id}')""")

    def _move(self, definition: TableDefinition) -> set[Partition]:
        """Update the location, drop partitions not carried over and return the remaining ones."""
        layout = definition.layout
        self._alter(f"SET {self._location(definition.folder)}")
        registered = self._partitions(layout)
        if stale := registered - set(map(layout.partition_at, definition.carried)):
            self._alter(f"DROP {', '.join(map(layout.clause, stale))}")
        return registered - stale

    def _alter(self, clause: str) -> None:
        self._spark.sql(f"ALTER TABLE {self.identifier} {clause}")

    def _location(self, relative_dir: str) -> str:
        return f"LOCATION {literal(f'{self._home}/{relative_dir}')}"
