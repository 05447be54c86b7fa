"""Column expressions shared by the operators; all are built-in Spark functions, so they stay in codegen."""

from cyclefloor.functions.arith import exact_mean, exact_number, gap_ratio
from cyclefloor.functions.parsing import (
    is_valid_date,
    is_valid_value,
    level_of,
    observation_date,
    trimmed,
)
from cyclefloor.functions.periods import (
    canonical_quarter,
    month_start,
    quarter_label,
    quarter_start,
    quarter_start_from_label,
)

__all__ = [
    "canonical_quarter",
    "exact_mean",
    "gap_ratio",
    "is_valid_date",
    "is_valid_value",
    "level_of",
    "exact_number",
    "month_start",
    "observation_date",
    "quarter_label",
    "quarter_start",
    "quarter_start_from_label",
    "trimmed",
]
