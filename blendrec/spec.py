"""Column roles, criteria and blend weights shared by every job."""

from __future__ import annotations

import math
from collections.abc import Mapping

# The five rating criteria, in the order blends are summed.
CRITERIA: tuple[str, ...] = (
    "review_taste",
    "review_appearance",
    "review_palate",
    "review_aroma",
    "review_overall",
)

# Default blend weights per criterion: taste 0.25, appearance 0.10,
# palate 0.20, aroma 0.15, overall 0.30.
DEFAULT_WEIGHTS: dict[str, float] = {
    "review_taste": 0.25,
    "review_appearance": 0.10,
    "review_palate": 0.20,
    "review_aroma": 0.15,
    "review_overall": 0.30,
}

# Raw review columns that carry the item and user keys.
RAW_ITEM = "beer_beerid"
RAW_USER = "review_profilename"

# Names of the keys once prepared for training.
ITEM = "beer_id"
USER = "user_id"

OBSERVED_BLEND = "init_combined_rating"
PREDICTED_BLEND = "predict_combined_rating"

# Ratings on the site's scale: 1.0 to 5.0 in half steps.
RATING_SCALE: tuple[float, ...] = tuple(1.0 + 0.5 * i for i in range(9))

# Training settings of the per-criterion models.
ALS_RANK = 10
ALS_MAX_ITER = 5
ALS_REG_PARAM = 0.01
SEED = 42
TRAIN_FRACTION = 0.8


def prediction_col(criterion: str) -> str:
    """Name of a criterion's prediction column."""
    return f"prediction_{criterion}"


def validate_weights(weights: Mapping[str, float], known: tuple[str, ...] | None = None) -> dict[str, float]:
    """Return the weights as an ordered dict, or raise ValueError.

    Weights must be non-empty and finite and, when ``known`` is given, name
    only those criteria. Weights are not normalised and may be zero.
    """
    if not weights:
        raise ValueError("blend weights are empty")
    out: dict[str, float] = {}
    for name, weight in weights.items():
        if weight is None:
            raise ValueError(f"weight of {name!r} is null")
        if not math.isfinite(float(weight)):
            raise ValueError(f"weight of {name!r} is not finite")
        if known is not None and name not in known:
            raise ValueError(f"unknown criterion {name!r}")
        out[name] = float(weight)
    return out
