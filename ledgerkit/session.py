"""SparkSession setup and helpers for materializing intermediate results to shared storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The default INT96 encoding has no min/max statistics, so timestamp filters cannot skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A raw response can reach 1 MB, so the default 4,096-row batch would overflow a column vector.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # Most of the data is hex text, which needs a codec with entropy coding to halve its size.
    "spark.sql.parquet.compression.codec": "zstd",
}


def build_session(
    name: str = "ledgerkit",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Start a session with the web UI disabled. ``conf`` and ``spark-submit`` override defaults."""
    builder = SparkSession.builder.appName(name).config("spark.ui.enabled", "false")
    spark = (
        (builder.master(master) if master else builder)
        .config(map=conf or {})
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for key, value in SESSION_DEFAULTS.items():
        if not spark_conf.contains(key) and key not in (conf or {}):
            spark.conf.set(key, value)
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerkit-"))
    return sc.getCheckpointDir()


def unique_name(prefix: str) -> str:
    """Generate a directory, view or schema name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def fresh_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared directory."""
    return f"{shared_folder(spark)}/{unique_name(prefix)}"


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions and unpersist it on exit.

    Lost cache blocks are recomputed from lineage.
    """
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def materialize(frame: DataFrame, path: str | None = None) -> DataFrame:
    """Truncate a DataFrame's lineage by writing it to shared storage and reading it back.

    The result survives executor loss and gives the optimizer accurate size statistics.
    """
    path = path or fresh_path(frame.sparkSession, "stage")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize_and_measure(
    frame: DataFrame, agg_expr: str, path: str | None = None
) -> tuple[DataFrame, Any]:
    """Run :func:`materialize` and compute one SQL aggregate over the rows in the same pass."""
    observation = Observation()
    materialized = materialize(
        frame.observe(observation, F.expr(agg_expr).alias("measure")), path
    )
    return materialized, observation.get["measure"]


def local_frame(spark: SparkSession, rows: Sequence[tuple], ddl: str) -> DataFrame:
    """Create a small metadata DataFrame that Spark can evaluate without starting Python workers."""
    schema = StructType.fromDDL(ddl)
    if not rows:
        return spark.range(0).select(
            *(F.lit(None).cast(f.dataType).alias(f.name) for f in schema)
        )
    return spark.createDataFrame(pa.table(list(zip(*rows)), names=schema.names), schema)
