"""Column helpers for consistent handling of nulls, long texts and column names across operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.functions.text import quoted
from ledgerkit.llm import ragged
from ledgerkit.session import unique_name
from ledgerkit.shipping import ship_library

CHUNK_SIZE = 1 << 20


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or spaces."""
    return F.col(quoted(name))


def as_valid_text(name: str) -> Column:
    """Cast a column to valid UTF-8 text, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(quoted_col(name).cast("string")), F.lit(""))


def apply_arrow_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    *columns: Column,
    chunk_size: int = CHUNK_SIZE,
) -> Column:
    """Apply a function to string or array columns as a chunked Arrow UDF.

    Spark sizes batches mainly by row count, which is a poor proxy for memory use. Batches are
    therefore processed and returned in chunks of whole rows totalling about ``chunk_size`` bytes or
    elements. The UDF is marked non-deterministic only to stop Spark from re-evaluating it in
    downstream filters.
    """

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch.flatten()
            for chunk in ragged.batch_slices(
                sum(map(_value_sizes, arrays)), chunk_size
            ):
                yield func(*(array[chunk] for array in arrays))
        pa.default_memory_pool().release_unused()

    ship_library(SparkSession.active())
    input_struct = F.struct(
        *(column.alias(f"_{index}") for index, column in enumerate(columns))
    )
    return F.arrow_udf(apply_in_chunks, return_type).asNondeterministic()(input_struct)


def make_struct_array(**fields: Sequence) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array(field) for field in fields.values()], list(fields)
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into top-level columns, overwriting existing columns of the same name."""
    temp_column = unique_name("fields")
    df = df.withColumn(temp_column, struct)
    fields = df.schema[temp_column].dataType.names
    return df.withColumns({field: F.col(temp_column)[field] for field in fields}).drop(
        temp_column
    )


def _value_sizes(values: pa.Array) -> np.ndarray:
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_func(values).fill_null(0).to_numpy().astype(np.int64)
