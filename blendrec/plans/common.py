"""Building blocks shared by several queries: current reviews, prepared ratings, splits."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blendrec import session, tables
from blendrec.functions import all_given
from blendrec.operators import blend, prepare, versions
from blendrec.spec import CRITERIA, RAW_ITEM, RAW_USER, USER

_LOCK = threading.Lock()
_PREPARED: dict = {}


def latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest delivered version of every review; only the columns a caller uses are read and shuffled."""
    return versions.latest_versions(tables.reviews(spark, data_dir))


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest versions with all five ratings present."""
    return latest(spark, data_dir).where(all_given(CRITERIA))


def complete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered record with a beer, a reviewer name and five ratings, repeats included."""
    return tables.reviews(spark, data_dir).where(all_given(CRITERIA, other=(RAW_ITEM, RAW_USER)))


def prepared(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(prepared ratings, user dictionary) computed from every raw review row.

    Many queries start from the prepared ratings, so they are derived once
    per application and state of the reviews' files, and checkpointed to the
    shared folder. A new or replaced file is noticed at the next call.
    """
    key, state = (spark.sparkContext.applicationId, data_dir), reviews_state(spark, data_dir)
    with _LOCK:
        if _PREPARED.get(key, (None,))[0] != state:
            session.shared_dir(spark)
            ratings, dictionary = prepare.prepare(tables.reviews(spark, data_dir))
            _PREPARED[key] = (state, ratings.checkpoint(eager=True), dictionary)
        return _PREPARED[key][1:]


def reviews_state(spark: SparkSession, data_dir: str) -> str:
    """Changes whenever the folder's review files do."""
    return session.folder_state(spark, f"{data_dir.rstrip('/')}/beer_reviews.parquet")


def keyed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(training rows, test rows, dictionary) of the keyed 80/20 split."""
    ratings, dictionary = prepared(spark, data_dir)
    training, test = prepare.train_test(prepare.keyed_split(ratings))
    return training, test, dictionary


def item_mean_scored(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(scored test rows by beer means, dictionary)."""
    training, test, dictionary = keyed(spark, data_dir)
    return blend.item_mean_scores(training, test), dictionary


def user_named(dictionary: DataFrame, name: str) -> DataFrame:
    """The one-column frame of the user id of an exact name (empty when unknown)."""
    return dictionary.where(F.col(RAW_USER) == F.lit(name)).select(USER)
