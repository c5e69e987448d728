"""Scratch storage for intermediate results, in the shared directory set by ``spark.checkpoint.dir``.

Results stored there survive executor loss, so they never need to be recomputed.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from ledgerloom.sources.files import Files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SCRATCH_DIRS: dict[tuple[str, str], str] = {}


@dataclass(frozen=True)
class MaterializedResult:
    """A materialized DataFrame, with its row count and any other metrics observed during the write."""

    frame: DataFrame
    rows: int
    totals: dict[str, Any]


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    current_dir = context.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or current_dir
    if shared_dir is None:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="ledgerloom-")
    if current_dir is None:
        context.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this application's scratch directory, which is deleted when the application exits."""
    app_id = spark.sparkContext.applicationId
    parent = get_shared_dir(spark)
    if (app_id, parent) not in _SCRATCH_DIRS:
        scratch_dir = Files(spark, parent).make_application_folder(
            parent, f"ledgerloom-{app_id}"
        )
        _SCRATCH_DIRS[app_id, parent] = scratch_dir
    return f"{_SCRATCH_DIRS[app_id, parent]}/{label}-{uuid4().hex}"


def observe_metrics(frame: DataFrame, **totals: str) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects the row count (``rows``) and the given SQL aggregates on the next action."""
    observation = Observation()
    metric_exprs = (
        expr(f"{agg_expr} AS {name}")
        for name, agg_expr in {"rows": "count(1)", **totals}.items()
    )
    return frame.observe(observation, *metric_exprs), observation


def materialize(frame: DataFrame, **totals: str) -> MaterializedResult:
    """Write a DataFrame to Parquet once, so that multiple consumers can each read only the columns they need."""
    return _materialize(frame, new_scratch_path(frame.sparkSession, "table"), totals)


@contextmanager
def materialized(frame: DataFrame, **totals: str) -> Iterator[MaterializedResult]:
    """Materialize a DataFrame for the duration of a ``with`` block, for repeated work in long-running applications."""
    spark = frame.sparkSession
    parent = get_shared_dir(spark)
    with Files(spark, parent).temporary_folder(parent, "ledgerloom-batch") as temp_dir:
        yield _materialize(frame, f"{temp_dir}/rows", totals)


def checkpoint(frame: DataFrame, **totals: str) -> MaterializedResult:
    """Truncate lineage with a reliable checkpoint. Intended for iterative state with few columns."""
    get_shared_dir(frame.sparkSession)
    observed, observation = observe_metrics(frame, **totals)
    checkpointed = observed.checkpoint()
    metrics = observation.get
    return MaterializedResult(checkpointed, metrics.pop("rows"), metrics)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame for the duration of a ``with`` block, so joins are planned using its actual size.

    Lineage is preserved, so lost partitions are recomputed.
    """
    frame.persist()
    try:
        frame.count()
        yield frame
    finally:
        frame.unpersist()


def _materialize(
    frame: DataFrame, path: str, totals: dict[str, str]
) -> MaterializedResult:
    observed, observation = observe_metrics(frame, **totals)
    observed.write.parquet(path)
    metrics = observation.get
    return MaterializedResult(
        frame.sparkSession.read.schema(frame.schema).parquet(path),
        metrics.pop("rows"),
        metrics,
    )
