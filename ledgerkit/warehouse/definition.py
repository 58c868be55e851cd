"""Table definitions, persisted alongside the data so they outlive a session-scoped catalog."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field, replace

from py4j.protocol import Py4JJavaError

from ledgerkit.warehouse.files import HadoopFileSystem
from ledgerkit.warehouse.layout import Layout

_PARTIAL_WRITE_ERRORS = (
    "org.apache.hadoop.fs.ChecksumException",
    "java.io.EOFException",
)


@dataclass(frozen=True)
class TableDefinition:
    """The metadata needed to register a table in the catalog.

    Attributes:
        columns: Column names and SQL types, in declaration order.
        folder: The table's location, relative to its root directory.
        carried: Partition directories in previous locations that still belong to the table.
        inherited: For a clone, the source data files that it reads in addition to its own,
            keyed by directory relative to the warehouse root.
        base: For a clone of a mounted input, which has no files to list, the name of that input.
        created, rewritten: When the table was created and last had rows replaced, in epoch seconds.
    """

    table_id: str
    columns: dict[str, str]
    layout: Layout
    folder: str
    carried: list[str] = field(default_factory=list)
    properties: dict[str, str] = field(default_factory=dict)
    inherited: dict[str, list[str]] = field(default_factory=dict)
    base: str | None = None
    created: float = 0.0
    rewritten: float = 0.0
    revision: int = 0

    @property
    def version(self) -> str:
        """An identifier that changes whenever the table's location changes."""
        return f"{self.table_id}/{self.folder}"

    @property
    def locations(self) -> set[str]:
        """The current location and any previous locations that still contain a live partition."""
        return {self.folder, *(path.partition("/")[0] for path in self.carried)}


def save(
    fs: HadoopFileSystem, table_dir: str, definition: TableDefinition
) -> TableDefinition:
    """Write the next revision, alternating two files so the previous one survives a torn write."""
    saved = replace(definition, revision=definition.revision + 1)
    fs.write_text(
        _get_slot_path(table_dir, saved.revision), json.dumps(asdict(saved), indent=1)
    )
    return saved


def load(fs: HadoopFileSystem, table_dir: str) -> TableDefinition | None:
    """Return the latest complete revision, or ``None`` if the table does not exist."""
    revisions = [
        fields
        for slot in (0, 1)
        if (fields := _try_read_json(fs, _get_slot_path(table_dir, slot)))
    ]
    if not revisions:
        return None
    latest = max(revisions, key=lambda fields: fields["revision"])
    layout = {
        k: tuple(v) if isinstance(v, list) else v for k, v in latest["layout"].items()
    }
    known_fields = {
        k: latest[k] for k in latest.keys() & TableDefinition.__dataclass_fields__
    }
    return TableDefinition(**{**known_fields, "layout": Layout(**layout)})


def _get_slot_path(table_dir: str, revision: int) -> str:
    return f"{table_dir}/_definition.{revision % 2}.json"


def _try_read_json(fs: HadoopFileSystem, path: str) -> dict | None:
    try:
        return json.loads(fs.read_text(path)) if fs.exists(path) else None
    except json.JSONDecodeError:
        return None
    except Py4JJavaError as error:
        if error.java_exception.getClass().getName() in _PARTIAL_WRITE_ERRORS:
            return None
        raise
