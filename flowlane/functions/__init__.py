"""Column functions shared by the operators: built-in Spark expressions only, so
they stay inside whole-stage code generation."""
from flowlane.functions.time import (
    completed_years,
    epoch_millis_to_timestamp,
    floor_time,
    iso_date,
    month_name_date,
    window_bounds,
)

__all__ = [
    "completed_years",
    "epoch_millis_to_timestamp",
    "floor_time",
    "iso_date",
    "month_name_date",
    "window_bounds",
]
