"""Configuration options for a refresh. They are stored with the star schema so that later jobs reuse them."""

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame

from ledgerloom.operators.features import quantile_threshold, tile_threshold
from ledgerloom.operators.modeling import convert_steps_to_days
from ledgerloom.operators.segments import quantile_scores, tile_scores
from ledgerloom.schemas import FACTS
from ledgerloom.sources.warehouse import Warehouse

THRESHOLDS = {"tile": tile_threshold, "quantile": quantile_threshold}
SCORINGS = {"tile": tile_scores, "quantile": quantile_scores}


@dataclass(frozen=True)
class Options:
    """The high-value threshold method, RFM scoring method, step granularity and source system name.

    Set ``steps_per_day`` to 24 for a source whose ``step`` counts hours. Stored payments keep their original step.
    """

    threshold: str = "tile"
    scoring: str = "tile"
    steps_per_day: int = 1
    source_system: str = "PAYMENT_FEED"

    def __post_init__(self) -> None:
        for name, choices in (("threshold", THRESHOLDS), ("scoring", SCORINGS)):
            if getattr(self, name) not in choices:
                raise ValueError(
                    f"{name} must be {' or '.join(choices)}, not {getattr(self, name)!r}"
                )
        if self.steps_per_day < 1:
            raise ValueError(
                f"steps_per_day must be at least 1, not {self.steps_per_day}"
            )

    @classmethod
    def of(cls, warehouse: Warehouse) -> "Options":
        """Return the options from the warehouse's last refresh, or the defaults if it has never been refreshed."""
        metadata = warehouse.notes(FACTS)
        return cls(
            **{
                option.name: metadata[option.name]
                for option in fields(cls)
                if option.name in metadata
            }
        )


def read_daily_facts(warehouse: Warehouse) -> DataFrame:
    """Read the fact table with ``step`` converted to days, as all downstream analysis expects."""
    return convert_steps_to_days(
        warehouse.read(FACTS), Options.of(warehouse).steps_per_day
    )
