"""Turn raw review rows into prepared multi-criteria ratings.

select -> drop incomplete -> dense integer user ids -> train/test split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blendrec import session
from blendrec.functions import all_given, keyed_training_flag
from blendrec.operators.ordering import global_position
from blendrec.spec import CRITERIA, ITEM, RAW_ITEM, RAW_USER, SEED, TRAIN_FRACTION, USER


def rename_keys(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Rename the raw item and user keys (by default to beer_id and user_id)."""
    return df.withColumnsRenamed(mapping or {RAW_ITEM: ITEM, RAW_USER: USER})


def select_ratings(
    reviews: DataFrame,
    item: str = RAW_ITEM,
    criteria: tuple[str, ...] = CRITERIA,
    user: str = RAW_USER,
) -> DataFrame:
    """Keep the item key, the criteria and the user key, in that order, as beer_id ... user_id."""
    return rename_keys(reviews.select(item, *criteria, user), {item: ITEM, user: USER})


def count_users(ratings: DataFrame) -> DataFrame:
    """One row: the number of distinct user ids."""
    return ratings.select(USER).distinct().agg(F.count("*").alias("n_users"))


def drop_incomplete(ratings: DataFrame, criteria: tuple[str, ...] = CRITERIA) -> DataFrame:
    """Drop rows with a null key or a null or NaN rating. Off-scale values stay."""
    return ratings.where(all_given(criteria, other=(ITEM, USER)))


def dense_index(df: DataFrame, key: str, index_col: str, num_partitions: int | None = None) -> DataFrame:
    """Number the distinct non-null values of ``key`` 0..n-1 in ascending order.

    Strings order by Unicode code point (UTF-8 byte order). The numbering is
    a distributed global position (see ``global_position``), never a sort
    through one partition or a dictionary held on the driver.
    """
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    return global_position(keys, [F.col(key).asc()], index_col, start=0, num_partitions=num_partitions)


def encode_users(complete: DataFrame, name_col: str = USER) -> tuple[DataFrame, DataFrame]:
    """Replace each user name by its 0-based position among the sorted distinct names.

    Returns ``(ratings, dictionary)``; the dictionary has columns
    ``review_profilename`` and ``user_id`` and one row per code.
    """
    dictionary = dense_index(complete, name_col, "_code").select(
        F.col(name_col).alias(RAW_USER), F.col("_code").cast("int").alias(USER)
    )
    cols = complete.columns
    encoded = complete.withColumnRenamed(name_col, RAW_USER).join(dictionary, RAW_USER)
    return encoded.select(*[F.col(USER) if c == name_col else F.col(c) for c in cols]), dictionary


def prepare(reviews: DataFrame, criteria: tuple[str, ...] = CRITERIA) -> tuple[DataFrame, DataFrame]:
    """Raw rows -> (prepared ratings, user dictionary)."""
    return encode_users(drop_incomplete(select_ratings(reviews, criteria=criteria), criteria))


def keyed_split(ratings: DataFrame, seed: int = SEED, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Add ``is_training`` from a keyed hash of (seed, user_id, beer_id).

    Every row of one pair lands on the same side, independent of partitioning.
    """
    return ratings.withColumn("is_training", keyed_training_flag(seed, fraction, USER, ITEM))


def random_split(ratings: DataFrame, seed: int = SEED, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Add ``is_training`` drawn independently per row with a seeded generator.

    The draws are written to the shared folder once. Drawn anew for each part,
    they could put a row on both sides or neither when rows change their order.
    """
    session.shared_dir(ratings.sparkSession)
    return ratings.withColumn("is_training", F.rand(seed) < F.lit(fraction)).checkpoint()


def train_test(split: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows flagged by ``is_training`` into (training, test) without the flag."""
    cols = [c for c in split.columns if c != "is_training"]
    return split.where("is_training").select(*cols), split.where("NOT is_training").select(*cols)


def seen_in_training(pairs: DataFrame, training: DataFrame) -> DataFrame:
    """Keep rows whose user and item both occur in the training rows (cold start dropped)."""
    users = training.select(USER).distinct()
    items = training.select(ITEM).distinct()
    return pairs.join(users, USER, "left_semi").join(items, ITEM, "left_semi").select(*pairs.columns)
