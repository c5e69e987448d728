"""Date helpers for payments, where ``step`` is the number of days since a fixed epoch."""

from calendar import monthrange
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr, trunc

# The date of step 0.
EPOCH_DATE = date(2020, 1, 1)
EPOCH_SQL = f"DATE '{EPOCH_DATE}'"
# Payments are partitioned into periods of this many steps (about a month with daily steps).
STEPS_PER_PERIOD = 32
STEP_PERIOD = f"int(floor(step / {STEPS_PER_PERIOD}))"


def step_to_date(step: str = "step") -> Column:
    """Convert a step to a date."""
    return expr(f"date_add({EPOCH_SQL}, {step})")


def step_to_month(step: str = "step") -> Column:
    """Return the first day of a step's month as a date (``YYYY-MM-01`` when cast to string)."""
    return trunc(step_to_date(step), "MM")


def month_end_step(step: str = "step") -> Column:
    """Return the step for the last day of the month containing ``step``."""
    return expr(f"datediff(last_day(date_add({EPOCH_SQL}, {step})), {EPOCH_SQL})")


def last_step_of_month(day: date) -> int:
    """Return the step for the last day of the month containing ``day``."""
    return (day.replace(day=monthrange(day.year, day.month)[1]) - EPOCH_DATE).days
