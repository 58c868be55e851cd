import os
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerkit.export import Export
from ledgerkit.session import build_session
from ledgerkit.sources.schemas import SCHEMAS
from ledgerkit.warehouse.tables import Warehouse

CONFIG_TABLES = ("abi_files", "warehouse_tables")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a non-UTC time zone to expose time zone dependencies."""
    session = build_session(
        "ledgerkit-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kolkata",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def empty_dir(data_dir, tmp_path_factory):
    """Create a chain export with populated config tables and empty data tables."""
    export_dir = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        source = f"{data_dir}/{table}.parquet"
        target = export_dir / f"{table}.parquet"
        if table in CONFIG_TABLES:
            shutil.copyfile(source, target)
        else:
            pq.write_table(pq.read_schema(source).empty_table(), target)
    return str(export_dir)


@pytest.fixture(scope="session")
def export(spark, data_dir):
    return Export(spark, data_dir)


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture
def configure(spark):
    """Override Spark settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)
