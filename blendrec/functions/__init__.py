"""Column expressions: rating checks, blends, calendar days and split keys.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and push down where the optimizer can push them.
"""

from blendrec.functions.ratings import (
    all_given,
    is_given,
    keyed_training_flag,
    off_scale,
    utc_day,
    utc_month,
    weighted_sum,
)

__all__ = [
    "all_given",
    "is_given",
    "keyed_training_flag",
    "off_scale",
    "utc_day",
    "utc_month",
    "weighted_sum",
]
