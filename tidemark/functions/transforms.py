"""User functions over whole tables, applied in batch or to each micro-batch.

* ``table_transform``: a function from one or more DataFrames to a
  DataFrame, conformed to a declared schema with ``DataFrame.to`` (columns
  matched by name, reordered and cast; a value that does not cast is an
  error), so
  an empty result still carries the declared columns and types.
* ``series_transform``: a function returning one column, cast to a
  declared type; an empty input gives an empty, typed one-column table.
  Row-local Python logic goes through ``pandas_series``, a vectorized
  pandas UDF that moves Arrow batches, never single rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_transform(fn: Callable[..., DataFrame], schema: T.StructType, *inputs: DataFrame) -> DataFrame:
    """``fn(*inputs)`` with exactly the columns and types of ``schema``."""
    return fn(*inputs).to(schema)


def series_transform(df: DataFrame, fn: Callable[[DataFrame], Column], dtype: T.DataType, name: str) -> DataFrame:
    """One typed column ``name`` computed by ``fn`` from ``df``."""
    return df.select(fn(df).cast(dtype).alias(name))


def pandas_series(fn: Callable, dtype: T.DataType) -> Callable[..., Column]:
    """Wrap a pandas Series function as a vectorized column function."""
    return F.pandas_udf(fn, returnType=dtype)


def each_batch(fn: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Adapter so a batch function runs on every micro-batch of a stream (``foreachBatch``)."""

    def run(batch: DataFrame, batch_id: int) -> None:
        fn(batch, int(batch_id))

    return run
