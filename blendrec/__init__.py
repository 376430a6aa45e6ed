"""Multi-criteria beer-rating recommender on Spark.

Cleans review drops, gives reviewers dense integer ids, trains one
alternating-least-squares model per rating criterion, blends the
per-criterion predictions with configurable weights, ranks beers for one
user or for all of them, and reports on the quality of the raw data.
Everything runs as Spark DataFrame, SQL, MLlib or Structured Streaming jobs.
"""

from blendrec.spec import CRITERIA, DEFAULT_WEIGHTS

__all__ = ["CRITERIA", "DEFAULT_WEIGHTS"]
