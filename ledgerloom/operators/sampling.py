"""Compute a table's aggregates and a reusable sample in one pass. Samples affect only planning, never results."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from ledgerloom.session import get_slice_rows
from ledgerloom.sources.scratch import observe_metrics, materialize

_SAMPLES_PER_SLICE = 200


@dataclass(frozen=True)
class Sample:
    """A sampled ``fraction`` of a table's rows; 1.0 means the full table."""

    frame: DataFrame
    fraction: float = 1.0

    def thinned(self, fraction: float) -> DataFrame:
        """Downsample to approximately ``fraction`` of the original table, capped at the size of this sample."""
        return self.frame.sample(min(1.0, fraction / self.fraction), seed=0)


def sample_and_aggregate(
    df: DataFrame, **aggregates: str
) -> tuple[Sample, dict[str, Any]]:
    """Materialize a sample, computing the table's row count (``rows``) and the given SQL aggregates in the same scan."""
    fraction = min(1.0, _SAMPLES_PER_SLICE / get_slice_rows(df.sparkSession))
    observed, observation = observe_metrics(df, **aggregates)
    return (
        Sample(materialize(observed.sample(fraction, seed=1)).frame, fraction),
        observation.get,
    )
