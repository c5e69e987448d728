"""Helpers for running Arrow UDFs in bounded memory and materializing stages without retaining shuffle files."""

from collections.abc import Callable
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ledgerloom.session import settings_applied
from ledgerloom.sources.scratch import MaterializedResult, materialize

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 8 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, as text processing needs several times the input's memory."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, DEFAULT_BATCH_BYTES)


def make_batch_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Create a UDF from a function that takes Arrow arrays and returns an Arrow array or a list."""
    limit_arrow_batch_size(SparkSession.active())
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(func(*columns), arrow_type)

    return arrow_udf(apply, data_type)


def make_scalar_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Create a UDF from a row-wise function on Python values. Rows are still transferred in Arrow batches."""
    return make_batch_udf(
        lambda *columns: list(map(func, *(column.to_pylist() for column in columns))),
        return_type,
    )


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which Spark deletes each write's shuffle files as soon as the write finishes."""
    return settings_applied(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def materialize_stage(df: DataFrame, **aggregates: str) -> MaterializedResult:
    """Write a stage to shared storage. Later stages recover from that copy, so its shuffle files are deleted."""
    with shuffle_cleanup(df.sparkSession):
        return materialize(df, **aggregates)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
