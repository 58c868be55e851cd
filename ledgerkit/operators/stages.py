"""Stage a job's intermediate results in the shared folder and clean them up afterwards."""

from __future__ import annotations

from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.session import materialize, materialize_and_measure, shared_folder
from ledgerkit.warehouse.files import HadoopFileSystem


class StagingArea:
    """Context manager that provides temporary storage for a job's intermediate DataFrames.

    Staged data survives executor loss and is deleted on exit. The job's result must not depend on
    it, so write the result with ``materialize`` instead.
    """

    def __init__(self, spark: SparkSession):
        self._files = HadoopFileSystem(spark, shared_folder(spark))
        self._home = self._files.new_folder(self._files.root, "stages")
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._files.remove_if_own(self._home)

    def write(self, df: DataFrame) -> DataFrame:
        """Write a DataFrame and read it back to truncate its lineage."""
        folder = self._files.new_folder(self._home, "stage")
        staged_df = materialize(df, f"{folder}/rows")
        self._folders[staged_df] = folder
        return staged_df

    def measure(
        self, df: DataFrame, aggregate: str = "count(*)"
    ) -> tuple[DataFrame, Any]:
        """Stage a DataFrame like :meth:`write` and compute a SQL aggregate in the same pass."""
        folder = self._files.new_folder(self._home, "stage")
        staged_df, metric = materialize_and_measure(df, aggregate, f"{folder}/rows")
        self._folders[staged_df] = folder
        return staged_df, metric

    def release(self, staged_df: DataFrame) -> None:
        """Delete a staged DataFrame's files early. It must not be read afterwards."""
        self._files.remove_if_own(self._folders.pop(staged_df))
