"""Declared schemas of the raw drop and of the datasets the jobs write."""

from pyspark.sql import types as T

REVIEWS = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("brewery_id", T.LongType()),
        T.StructField("brewery_name", T.StringType()),
        T.StructField("review_time", T.TimestampType()),
        T.StructField("review_overall", T.DoubleType()),
        T.StructField("review_aroma", T.DoubleType()),
        T.StructField("review_appearance", T.DoubleType()),
        T.StructField("review_profilename", T.StringType()),
        T.StructField("beer_style", T.StringType()),
        T.StructField("review_palate", T.DoubleType()),
        T.StructField("review_taste", T.DoubleType()),
        T.StructField("beer_name", T.StringType()),
        T.StructField("beer_abv", T.DoubleType()),
        T.StructField("beer_beerid", T.LongType()),
        T.StructField("review_text", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("load_date", T.DateType()),
    ]
)

#: The export's text columns, whatever their values look like.
REVIEW_TEXTS = tuple(f.name for f in REVIEWS.fields if isinstance(f.dataType, T.StringType))

PREPARED = T.StructType(
    [
        T.StructField("beer_id", T.LongType()),
        T.StructField("review_taste", T.DoubleType()),
        T.StructField("review_appearance", T.DoubleType()),
        T.StructField("review_palate", T.DoubleType()),
        T.StructField("review_aroma", T.DoubleType()),
        T.StructField("review_overall", T.DoubleType()),
        T.StructField("user_id", T.IntegerType()),
    ]
)

DICTIONARY = T.StructType(
    [
        T.StructField("review_profilename", T.StringType()),
        T.StructField("user_id", T.IntegerType()),
    ]
)

REPORT = T.StructType(
    [
        T.StructField("user_id", T.IntegerType()),
        T.StructField("beer_id", T.LongType()),
        T.StructField("predict_combined_rating", T.DoubleType()),
        T.StructField("init_combined_rating", T.DoubleType()),
    ]
)
