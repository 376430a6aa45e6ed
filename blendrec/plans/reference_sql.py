"""Reference SQL (DuckDB dialect) for queries whose result is fully determined.

Each constant states what the query of the same name returns, over views
named after the tables. Tests run them in DuckDB and compare.
"""

# Latest delivered version of each review, then those with all five ratings present.
_LATEST = """latest AS (
  SELECT * FROM beer_reviews
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) = 1
)"""

_GIVEN = " AND ".join(
    f"{c} IS NOT NULL AND NOT isnan({c})"
    for c in ("review_taste", "review_appearance", "review_palate", "review_aroma", "review_overall")
)

_CURRENT = _LATEST + f""", current_reviews AS (
  SELECT * FROM latest WHERE {_GIVEN}
)"""

# Ranking key of a mean blend: each review's blend in millionths, rounded, summed
# exactly and divided once, so equal means tie exactly.
def _key(blend: str) -> str:
    return f"CAST(sum(CAST(round({blend} * 1000000.0) AS BIGINT)) AS DOUBLE) / CAST(count(*) AS DOUBLE)"


# Observed blend with the default weights, added left to right.
_BLEND = (
    "(CAST(review_taste AS DOUBLE) * CAST(0.25 AS DOUBLE) + CAST(review_appearance AS DOUBLE) * CAST(0.10 AS DOUBLE)"
    " + CAST(review_palate AS DOUBLE) * CAST(0.20 AS DOUBLE) + CAST(review_aroma AS DOUBLE) * CAST(0.15 AS DOUBLE)"
    " + CAST(review_overall AS DOUBLE) * CAST(0.30 AS DOUBLE))"
)

_PREPARED = f"""kept AS (
  SELECT beer_beerid AS beer_id, review_taste, review_appearance, review_palate, review_aroma,
         review_overall, review_profilename AS name
  FROM beer_reviews
  WHERE beer_beerid IS NOT NULL AND review_profilename IS NOT NULL AND {_GIVEN}
), dict AS (
  SELECT name, CAST(row_number() OVER (ORDER BY name) - 1 AS INTEGER) AS user_id
  FROM (SELECT DISTINCT name FROM kept)
), prepared AS (
  SELECT k.beer_id, k.review_taste, k.review_appearance, k.review_palate, k.review_aroma,
         k.review_overall, d.user_id
  FROM kept k JOIN dict d USING (name)
)"""

_SPLIT = _PREPARED + """, split AS (
  SELECT *, substr(md5(concat_ws('|', '42', user_id, beer_id)), 1, 8) < 'cccccccd' AS is_training
  FROM prepared
), training AS (SELECT * FROM split WHERE is_training), test AS (SELECT * FROM split WHERE NOT is_training)"""

_ITEM_MEAN = _SPLIT + f""", means AS (
  SELECT beer_id, avg(review_taste) AS p_taste, avg(review_appearance) AS p_appearance,
         avg(review_palate) AS p_palate, avg(review_aroma) AS p_aroma, avg(review_overall) AS p_overall
  FROM training GROUP BY beer_id
), scored AS (
  SELECT t.user_id, t.beer_id, m.p_taste AS prediction_review_taste,
         {_BLEND} AS init_combined_rating,
         m.p_appearance AS prediction_review_appearance, m.p_palate AS prediction_review_palate,
         m.p_aroma AS prediction_review_aroma, m.p_overall AS prediction_review_overall,
         (m.p_taste * CAST(0.25 AS DOUBLE) + m.p_appearance * CAST(0.10 AS DOUBLE) + m.p_palate * CAST(0.20 AS DOUBLE)
          + m.p_aroma * CAST(0.15 AS DOUBLE) + m.p_overall * CAST(0.30 AS DOUBLE)) AS predict_combined_rating
  FROM test t JOIN means m USING (beer_id)
  WHERE t.user_id IN (SELECT user_id FROM training)
)"""

LATEST_REVIEW_VERSIONS = f"WITH {_LATEST} SELECT * FROM latest"

DEDUPE_EXACT_REVIEWS = """
SELECT * FROM beer_reviews
QUALIFY row_number() OVER (PARTITION BY review_id, ingested_at) = 1
"""

REVIEW_EDIT_HISTORY = """
WITH v AS (
  SELECT DISTINCT ON (review_id, ingested_at) review_id, ingested_at, review_taste, review_appearance,
         review_palate, review_aroma, review_overall
  FROM beer_reviews
), g AS (
  SELECT review_id, count(*) AS n_versions, min(ingested_at) AS first_ingested_at,
         max(ingested_at) AS last_ingested_at
  FROM v GROUP BY review_id HAVING count(*) >= 2
)
SELECT g.review_id, g.n_versions, g.first_ingested_at, g.last_ingested_at,
       f.review_overall AS overall_first, l.review_overall AS overall_last,
       CAST((f.review_taste IS DISTINCT FROM l.review_taste)::INT
          + (f.review_appearance IS DISTINCT FROM l.review_appearance)::INT
          + (f.review_palate IS DISTINCT FROM l.review_palate)::INT
          + (f.review_aroma IS DISTINCT FROM l.review_aroma)::INT
          + (f.review_overall IS DISTINCT FROM l.review_overall)::INT AS INTEGER) AS n_changed_criteria
FROM g
JOIN v f ON f.review_id = g.review_id AND f.ingested_at = g.first_ingested_at
JOIN v l ON l.review_id = g.review_id AND l.ingested_at = g.last_ingested_at
"""

BEER_RATING_SUMMARY = f"""
WITH {_CURRENT}
SELECT beer_beerid, count(*) AS n_reviews, count(DISTINCT review_profilename) AS n_reviewers,
       avg(review_taste) AS mean_taste, avg(review_appearance) AS mean_appearance,
       avg(review_palate) AS mean_palate, avg(review_aroma) AS mean_aroma,
       avg(review_overall) AS mean_overall, avg({_BLEND}) AS mean_blend
FROM current_reviews GROUP BY beer_beerid
"""

STYLE_RATING_SUMMARY = f"""
WITH {_CURRENT}
SELECT beer_style, count(*) AS n_reviews, count(DISTINCT beer_beerid) AS n_beers,
       avg(review_overall) AS mean_overall, avg({_BLEND}) AS mean_blend, avg(beer_abv) AS mean_abv
FROM current_reviews GROUP BY beer_style
"""

BREWERY_LEADERBOARD = f"""
WITH {_CURRENT}, s AS (
  SELECT brewery_id, count(*) AS n_reviews, avg({_BLEND}) AS mean_blend, {_key(_BLEND)} AS k
  FROM current_reviews GROUP BY brewery_id HAVING count(*) >= 50
)
SELECT s.brewery_id, b.brewery_name, s.n_reviews, s.mean_blend,
       CAST(row_number() OVER (ORDER BY s.k DESC, s.n_reviews DESC, s.brewery_id) AS INTEGER) AS rank
FROM s LEFT JOIN breweries b ON b.brewery_id = s.brewery_id
"""

REVIEWER_ACTIVITY = f"""
WITH {_LATEST}
SELECT review_profilename, count(*) AS n_reviews, count(DISTINCT beer_beerid) AS n_beers,
       min(review_time) AS first_review_time, max(review_time) AS last_review_time,
       avg(CASE WHEN review_overall IS NOT NULL AND NOT isnan(review_overall) THEN review_overall END) AS mean_overall
FROM latest WHERE review_profilename IS NOT NULL GROUP BY review_profilename
"""

# Month of writing from the instant's seconds since the epoch, so no time zone enters.
_MONTH = "CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(epoch(review_time) / 86400) AS INTEGER)) AS DATE)"

MONTHLY_REVIEW_TREND = f"""
WITH {_CURRENT}
SELECT {_MONTH} AS month, count(*) AS n_reviews, count(DISTINCT review_profilename) AS n_reviewers,
       avg(review_overall) AS mean_overall
FROM current_reviews GROUP BY 1
"""

RATING_DISTRIBUTION = f"""
WITH {_LATEST}, long AS (
  UNPIVOT (SELECT review_taste, review_appearance, review_palate, review_aroma, review_overall FROM latest)
  ON review_taste, review_appearance, review_palate, review_aroma, review_overall
  INTO NAME criterion VALUE rating
), c AS (
  SELECT criterion, rating, count(*) AS n FROM long
  WHERE rating IS NOT NULL AND NOT isnan(rating) GROUP BY criterion, rating
)
SELECT criterion, rating, n, n / sum(n) OVER (PARTITION BY criterion) AS share FROM c
"""

CRITERIA_CORRELATION = f"""
WITH {_CURRENT}, pairs(criterion_a, criterion_b, a, b) AS (
  SELECT 'review_taste', 'review_appearance', review_taste, review_appearance FROM current_reviews
  UNION ALL SELECT 'review_taste', 'review_palate', review_taste, review_palate FROM current_reviews
  UNION ALL SELECT 'review_taste', 'review_aroma', review_taste, review_aroma FROM current_reviews
  UNION ALL SELECT 'review_taste', 'review_overall', review_taste, review_overall FROM current_reviews
  UNION ALL SELECT 'review_appearance', 'review_palate', review_appearance, review_palate FROM current_reviews
  UNION ALL SELECT 'review_appearance', 'review_aroma', review_appearance, review_aroma FROM current_reviews
  UNION ALL SELECT 'review_appearance', 'review_overall', review_appearance, review_overall FROM current_reviews
  UNION ALL SELECT 'review_palate', 'review_aroma', review_palate, review_aroma FROM current_reviews
  UNION ALL SELECT 'review_palate', 'review_overall', review_palate, review_overall FROM current_reviews
  UNION ALL SELECT 'review_aroma', 'review_overall', review_aroma, review_overall FROM current_reviews
)
SELECT criterion_a, criterion_b, count(*) AS n,
       CASE WHEN var_samp(a) > 0 AND var_samp(b) > 0 THEN corr(a, b) END AS pearson
FROM pairs GROUP BY criterion_a, criterion_b
"""

TOP_BEERS_PER_STYLE = f"""
WITH {_CURRENT}, s AS (
  SELECT beer_style, beer_beerid, count(*) AS n_reviews, avg({_BLEND}) AS mean_blend, {_key(_BLEND)} AS k
  FROM current_reviews GROUP BY beer_style, beer_beerid HAVING count(*) >= 10
), r AS (
  SELECT *, row_number() OVER (PARTITION BY beer_style ORDER BY k DESC, n_reviews DESC, beer_beerid) AS position
  FROM s
)
SELECT beer_style, CAST(position AS INTEGER) AS position, beer_beerid, n_reviews, mean_blend FROM r WHERE position <= 10
"""

VALIDATE_WEIGHT_PROFILES = """
WITH g AS (
  SELECT profile_name, count(*) AS n_criteria, count(weight) AS n_weights, sum(weight) AS s,
         bool_or(weight IS NOT NULL AND (isnan(weight) OR isinf(weight))) AS non_finite,
         bool_or(criterion NOT IN ('review_taste', 'review_appearance', 'review_palate', 'review_aroma', 'review_overall')) AS unknown
  FROM weight_profiles GROUP BY profile_name
), r AS (
  SELECT *, CASE WHEN n_weights < n_criteria THEN 'null_weight'
                 WHEN non_finite THEN 'non_finite_weight'
                 WHEN unknown THEN 'unknown_criterion' END AS reason
  FROM g
)
SELECT profile_name, n_criteria, CASE WHEN n_weights = n_criteria THEN s END AS weight_sum,
       reason IS NULL AS is_valid, reason
FROM r
"""

_PROFILE_BLEND = (
    "(c.review_taste * w.w_taste + c.review_appearance * w.w_appearance + c.review_palate * w.w_palate"
    " + c.review_aroma * w.w_aroma + c.review_overall * w.w_overall)"
)

PROFILE_BEER_RANKINGS = f"""
WITH {_CURRENT}, valid AS (
  SELECT profile_name FROM weight_profiles GROUP BY profile_name
  HAVING count(weight) = count(*)
     AND NOT bool_or(isnan(weight) OR isinf(weight))
     AND NOT bool_or(criterion NOT IN ('review_taste', 'review_appearance', 'review_palate', 'review_aroma', 'review_overall'))
), w AS (
  SELECT p.profile_name,
         coalesce(max(CASE WHEN criterion = 'review_taste' THEN weight END), 0) AS w_taste,
         coalesce(max(CASE WHEN criterion = 'review_appearance' THEN weight END), 0) AS w_appearance,
         coalesce(max(CASE WHEN criterion = 'review_palate' THEN weight END), 0) AS w_palate,
         coalesce(max(CASE WHEN criterion = 'review_aroma' THEN weight END), 0) AS w_aroma,
         coalesce(max(CASE WHEN criterion = 'review_overall' THEN weight END), 0) AS w_overall
  FROM weight_profiles p JOIN valid USING (profile_name) GROUP BY p.profile_name
), s AS (
  SELECT w.profile_name, c.beer_beerid, count(*) AS n_reviews, avg({_PROFILE_BLEND}) AS mean_blend,
         {_key(_PROFILE_BLEND)} AS k
  FROM current_reviews c, w
  GROUP BY w.profile_name, c.beer_beerid HAVING count(*) >= 10
), r AS (
  SELECT *, row_number() OVER (PARTITION BY profile_name ORDER BY k DESC, n_reviews DESC, beer_beerid) AS position
  FROM s
)
SELECT profile_name, CAST(position AS INTEGER) AS position, beer_beerid, mean_blend FROM r WHERE position <= 10
"""

INTERACTION_MATRIX_STATS = f"""
WITH {_PREPARED}, pu AS (SELECT user_id, count(*) AS c FROM prepared GROUP BY user_id),
pb AS (SELECT beer_id, count(*) AS c FROM prepared GROUP BY beer_id),
pp AS (SELECT count(*) AS n_pairs FROM (SELECT DISTINCT user_id, beer_id FROM prepared))
SELECT (SELECT count(*) FROM prepared) AS n_rows, (SELECT count(*) FROM pu) AS n_users,
       (SELECT count(*) FROM pb) AS n_beers, (SELECT n_pairs FROM pp) AS n_pairs,
       CAST((SELECT n_pairs FROM pp) AS DOUBLE) / (CAST((SELECT count(*) FROM pu) AS DOUBLE) * CAST((SELECT count(*) FROM pb) AS DOUBLE)) AS density,
       (SELECT max(c) FROM pu) AS max_user_rows, (SELECT max(c) FROM pb) AS max_beer_rows
"""

SELECT_RATINGS = """
SELECT beer_beerid AS beer_id, review_taste, review_appearance, review_palate, review_aroma, review_overall,
       review_profilename AS user_id
FROM beer_reviews
"""

DROP_INCOMPLETE = f"""
SELECT beer_beerid AS beer_id, review_taste, review_appearance, review_palate, review_aroma, review_overall,
       review_profilename AS user_id
FROM beer_reviews
WHERE beer_beerid IS NOT NULL AND review_profilename IS NOT NULL AND {_GIVEN}
"""

USER_DICTIONARY = f"""
WITH {_PREPARED}
SELECT d.name AS review_profilename, d.user_id, count(*) AS n_ratings
FROM dict d JOIN kept k USING (name) GROUP BY d.name, d.user_id
"""

PREPARED_RATINGS = f"WITH {_PREPARED} SELECT * FROM prepared"

KEYED_SPLIT = f"WITH {_SPLIT} SELECT * FROM split"

COUNT_USERS = f"WITH {_PREPARED} SELECT count(DISTINCT user_id) AS n_users FROM prepared"

OBSERVED_BLEND = f"WITH {_PREPARED} SELECT *, {_BLEND} AS init_combined_rating FROM prepared"

ITEM_MEAN_SCORES = f"WITH {_ITEM_MEAN} SELECT * FROM scored"

PREDICTED_BLEND = f"""
WITH {_ITEM_MEAN}
SELECT user_id, beer_id,
       prediction_review_taste * CAST(0.5 AS DOUBLE) + prediction_review_appearance * CAST(0.05 AS DOUBLE)
       + prediction_review_palate * CAST(0.15 AS DOUBLE) + prediction_review_aroma * CAST(0.1 AS DOUBLE)
       + prediction_review_overall * CAST(0.2 AS DOUBLE) AS predict_combined_rating
FROM scored
"""

PREDICTION_REPORT = f"""
WITH {_ITEM_MEAN}
SELECT user_id, beer_id, predict_combined_rating, init_combined_rating FROM scored
"""

FILTER_USER = f"""
WITH {_ITEM_MEAN}
SELECT s.* FROM scored s JOIN dict d ON d.user_id = s.user_id WHERE d.name = 'northern_hops'
"""

RECOMMEND_FOR_USER = f"""
WITH {_ITEM_MEAN}, p AS (
  SELECT DISTINCT s.beer_id, s.predict_combined_rating
  FROM scored s JOIN dict d ON d.user_id = s.user_id WHERE d.name = 'StoutWalker'
)
SELECT beer_id, predict_combined_rating FROM p ORDER BY predict_combined_rating DESC, beer_id LIMIT 5
"""

_RANKED = _ITEM_MEAN + """, pairs AS (
  SELECT user_id, beer_id, max(predict_combined_rating) AS score FROM scored GROUP BY user_id, beer_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, beer_id) AS position FROM pairs
)"""

RECOMMEND_FOR_ALL_USERS = f"""
WITH {_RANKED}
SELECT user_id, list(beer_id ORDER BY position) AS items, list(score ORDER BY position) AS ratings
FROM ranked WHERE position <= 5 GROUP BY user_id
"""

COLLECT_USER_ITEMS = f"""
WITH {_RANKED}
SELECT user_id, list(beer_id ORDER BY position) AS items, list(score ORDER BY position) AS ratings
FROM ranked GROUP BY user_id
"""

PREVIEW = f"""
WITH {_ITEM_MEAN}
SELECT CAST(row_number() OVER (ORDER BY predict_combined_rating DESC, user_id, beer_id, init_combined_rating) AS INTEGER) AS position,
       user_id, beer_id, predict_combined_rating, init_combined_rating
FROM scored
ORDER BY predict_combined_rating DESC, user_id, beer_id, init_combined_rating
LIMIT 20
"""

REPEATED_PAIRS = f"""
WITH {_PREPARED}
SELECT user_id, beer_id, count(*) AS n_rows,
       count(DISTINCT (review_taste, review_appearance, review_palate, review_aroma, review_overall)) AS n_variants
FROM prepared GROUP BY user_id, beer_id HAVING count(*) >= 2
"""

COLD_START_COVERAGE = f"""
WITH {_SPLIT}, flags AS (
  SELECT user_id NOT IN (SELECT user_id FROM training) AS u, beer_id NOT IN (SELECT beer_id FROM training) AS b
  FROM test
)
SELECT count(*) AS n_test, count(*) FILTER (WHERE u) AS n_user_unseen, count(*) FILTER (WHERE b) AS n_beer_unseen,
       count(*) FILTER (WHERE u AND b) AS n_both_unseen, count(*) FILTER (WHERE NOT u AND NOT b) AS n_scored
FROM flags
"""

_FLAGGED = f"""flagged AS (
  SELECT r.*,
    r.review_profilename IS NULL AS f_name,
    ({" OR ".join(f"{c} IS NULL OR isnan({c})" for c in ("review_taste", "review_appearance", "review_palate", "review_aroma", "review_overall"))}) AS f_rating,
    ({" OR ".join(f"({c} IS NOT NULL AND NOT isnan({c}) AND {c} NOT IN (1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0))" for c in ("review_taste", "review_appearance", "review_palate", "review_aroma", "review_overall"))}) AS f_scale,
    r.beer_beerid NOT IN (SELECT beer_id FROM beers) AS f_beer
  FROM beer_reviews r
)"""

QUARANTINE_INVALID_REVIEWS = f"""
WITH {_FLAGGED}, r AS (
  SELECT review_id, ingested_at,
         list_filter([CASE WHEN f_name THEN 'missing_name' END, CASE WHEN f_rating THEN 'missing_rating' END,
                      CASE WHEN f_scale THEN 'off_scale' END, CASE WHEN f_beer THEN 'unknown_beer' END], lambda x: x IS NOT NULL) AS reasons
  FROM flagged
)
SELECT * FROM r WHERE len(reasons) > 0
"""

VALIDATION_SUMMARY = f"""
WITH {_FLAGGED}
SELECT load_date, count(*) AS n_rows,
       count(*) FILTER (WHERE NOT (f_name OR f_rating OR f_scale OR f_beer)) AS n_clean,
       count(*) FILTER (WHERE f_name) AS n_missing_name, count(*) FILTER (WHERE f_rating) AS n_missing_rating,
       count(*) FILTER (WHERE f_scale) AS n_off_scale, count(*) FILTER (WHERE f_beer) AS n_unknown_beer
FROM flagged GROUP BY load_date
"""

LATE_ARRIVALS = """
SELECT load_date, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(review_time) > CAST(259200000000 AS BIGINT)) AS n_late,
       max(epoch_us(ingested_at) - epoch_us(review_time)) / 3600000000.0 AS max_lag_hours
FROM beer_reviews GROUP BY load_date
"""

ORPHAN_REVIEWS = """
SELECT beer_beerid, count(*) AS n_rows, count(DISTINCT review_id) AS n_reviews,
       min(review_time) AS first_review_time, max(review_time) AS last_review_time
FROM beer_reviews WHERE beer_beerid NOT IN (SELECT beer_id FROM beers)
GROUP BY beer_beerid
"""

REVIEWER_NAME_VARIANTS = """
WITH n AS (
  SELECT review_profilename AS name, count(*) AS c FROM beer_reviews
  WHERE review_profilename IS NOT NULL GROUP BY 1
)
SELECT lower(trim(name, ' ')) AS normalized_name, count(*) AS n_variants, list_sort(list(name)) AS variants, sum(c) AS n_rows
FROM n GROUP BY 1 HAVING count(*) >= 2
"""

DUPLICATE_CATALOG_BEERS = """
SELECT brewery_id, beer_name, beer_style, count(*) AS n, list_sort(list(beer_id)) AS beer_ids
FROM beers GROUP BY brewery_id, beer_name, beer_style HAVING count(*) >= 2
"""

BEER_NAME_DRIFT = """
WITH n AS (
  SELECT r.beer_beerid AS beer_id, b.beer_name AS catalog_name, r.beer_name, count(*) AS c
  FROM beer_reviews r JOIN beers b ON b.beer_id = r.beer_beerid
  WHERE r.beer_name <> b.beer_name GROUP BY 1, 2, 3
)
SELECT beer_id, catalog_name, list_sort(list(beer_name)) AS other_names, sum(c) AS n_rows_other
FROM n GROUP BY beer_id, catalog_name
"""

BREWERY_NAME_CONFLICTS = """
WITH n AS (
  SELECT r.brewery_id, r.brewery_name, b.brewery_name AS catalog_name, count(*) AS c
  FROM beer_reviews r JOIN breweries b ON b.brewery_id = r.brewery_id
  WHERE r.brewery_name IS NOT NULL AND r.brewery_name <> b.brewery_name GROUP BY 1, 2, 3
)
SELECT brewery_id, sum(c) AS n_rows_differing,
       coalesce(sum(c) FILTER (WHERE lower(trim(brewery_name, ' ')) <> lower(trim(catalog_name, ' '))), 0) AS n_rows_real_conflict,
       list_sort(list(brewery_name)) AS variants
FROM n GROUP BY brewery_id
"""

COLD_CATALOG_BEERS = f"""
WITH {_PREPARED}
SELECT beer_id, brewery_id, beer_style, added_at FROM beers
WHERE beer_id NOT IN (SELECT beer_id FROM prepared)
"""

ENRICH_REVIEWS_WITH_CATALOG = f"""
WITH {_LATEST}
SELECT l.review_id, l.beer_beerid, l.beer_name AS review_beer_name, b.beer_name AS catalog_beer_name,
       b.beer_style AS catalog_style, b.beer_abv AS catalog_abv, b.brewery_id, w.brewery_name, w.country
FROM latest l LEFT JOIN beers b ON b.beer_id = l.beer_beerid LEFT JOIN breweries w ON w.brewery_id = b.brewery_id
"""

REQUEST_VALIDATION = f"""
WITH {_SPLIT}, scored AS (
  SELECT DISTINCT user_id, beer_id FROM test
  WHERE user_id IN (SELECT user_id FROM training) AND beer_id IN (SELECT beer_id FROM training)
), cand AS (SELECT user_id, count(*) AS n FROM scored GROUP BY user_id)
SELECT q.request_id,
       CASE WHEN q.review_profilename IS NULL THEN 'null_name'
            WHEN q.num_items IS NULL OR q.num_items < 1 THEN 'bad_num_items'
            WHEN d.user_id IS NULL THEN 'unknown_name'
            WHEN coalesce(c.n, 0) = 0 THEN 'no_scored_pairs'
            ELSE 'ok' END AS status,
       d.user_id, coalesce(c.n, 0) AS n_candidates
FROM recommendation_requests q
LEFT JOIN dict d ON d.name = q.review_profilename
LEFT JOIN cand c ON c.user_id = d.user_id
"""

PUBLISH_PREPARED_RATINGS = PREPARED_RATINGS
RATINGS_CSV_ROUND_TRIP = PREPARED_RATINGS
PREDICTIONS_CSV_ROUND_TRIP = PREDICTION_REPORT
PARTITIONED_REVIEWS_TABLE = f"""
SELECT review_id, review_profilename, beer_beerid, review_taste, review_appearance, review_palate, review_aroma,
       review_overall, review_time, ingested_at, load_date
FROM beer_reviews WHERE beer_beerid IS NOT NULL AND review_profilename IS NOT NULL AND {_GIVEN}
"""
DAILY_PARTITION_OVERWRITE = PARTITIONED_REVIEWS_TABLE

SIMILAR_BEERS = f"""
WITH {_PREPARED}, scores AS (
  SELECT user_id, beer_id, avg({_BLEND}) AS score FROM prepared GROUP BY user_id, beer_id
), centred AS (
  SELECT user_id, beer_id, score - avg(score) OVER (PARTITION BY user_id) AS d FROM scores
), deviations AS (
  SELECT user_id, beer_id, CASE WHEN abs(d) <= 1e-9 THEN 0.0 ELSE d END AS d FROM centred
), lengths AS (
  SELECT beer_id, sqrt(sum(d * d)) AS length FROM deviations GROUP BY beer_id HAVING sum(d * d) > 0
), pairs AS (
  SELECT x.beer_id AS beer_id, y.beer_id AS similar_beer_id, sum(x.d * y.d) AS product, count(*) AS n_shared
  FROM deviations x JOIN deviations y ON x.user_id = y.user_id AND x.beer_id <> y.beer_id
  GROUP BY ALL HAVING count(*) >= 3
), rated AS (
  SELECT p.beer_id, p.similar_beer_id, round(p.product / a.length / b.length, 9) AS similarity, p.n_shared
  FROM pairs p JOIN lengths a ON a.beer_id = p.beer_id JOIN lengths b ON b.beer_id = p.similar_beer_id
), ranked AS (
  SELECT beer_id, row_number() OVER (PARTITION BY beer_id ORDER BY similarity DESC, similar_beer_id) AS position,
         similar_beer_id, similarity, n_shared
  FROM rated WHERE similarity > 0
)
SELECT * FROM ranked WHERE position <= 10
"""

CONSOLIDATED_RATINGS = f"""
WITH {_CURRENT}, merged AS (
  SELECT beer_id, min(beer_id) OVER (PARTITION BY brewery_id, beer_name, beer_style) AS merged_id FROM beers
), rated AS (
  SELECT r.*, coalesce(m.merged_id, r.beer_beerid) AS beer_id
  FROM current_reviews r LEFT JOIN merged m ON m.beer_id = r.beer_beerid
  WHERE review_profilename IS NOT NULL
)
SELECT review_profilename, beer_id, review_taste, review_appearance, review_palate, review_aroma, review_overall,
       review_time AS last_review_time, count(*) OVER (PARTITION BY review_profilename, beer_id) AS n_reviews
FROM rated
QUALIFY row_number() OVER (PARTITION BY review_profilename, beer_id ORDER BY review_time DESC, review_id DESC) = 1
"""

CURATED_REVIEWS = f"""
WITH {_FLAGGED}, clean AS (
  SELECT * FROM flagged WHERE NOT f_name AND NOT f_rating AND NOT f_scale AND NOT f_beer
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) = 1
)
SELECT c.review_id, c.review_profilename, c.beer_beerid AS beer_id, b.beer_name, b.beer_style, w.brewery_name, w.country,
       c.review_time, c.ingested_at, c.review_taste, c.review_appearance, c.review_palate, c.review_aroma, c.review_overall,
       {_BLEND} AS init_combined_rating
FROM clean c JOIN beers b ON b.beer_id = c.beer_beerid LEFT JOIN breweries w ON w.brewery_id = b.brewery_id
"""


def _known(feature: str, *columns: str) -> str:
    same = " AND ".join(f"k.{c} = a.{c}" for c in columns)
    return f"""{feature} AS (
  SELECT a.review_id, count(*) AS n, avg(k.blend) AS mean
  FROM asked a JOIN versions k ON {same} AND k.review_id <> a.review_id AND k.complete
    AND k.ingested_at < a.review_time AND (k.replaced_at IS NULL OR k.replaced_at >= a.review_time)
  GROUP BY a.review_id
)"""


POINT_IN_TIME_FEATURES = f"""
WITH delivered AS (
  SELECT * FROM beer_reviews QUALIFY row_number() OVER (PARTITION BY review_id, ingested_at) = 1
), versions AS (
  SELECT *, review_profilename IS NOT NULL AND {_GIVEN} AS complete, {_BLEND} AS blend,
         lead(ingested_at) OVER (PARTITION BY review_id ORDER BY ingested_at) AS replaced_at
  FROM delivered
), asked AS (
  SELECT * FROM versions WHERE complete AND replaced_at IS NULL
), {_known("beer", "beer_beerid")}, {_known("reviewer", "review_profilename")}, {_known("reviewer_style", "review_profilename", "beer_style")}
SELECT a.review_id, a.review_profilename, a.beer_beerid, a.review_time, coalesce(b.n, 0) AS n_beer, b.mean AS mean_beer,
       coalesce(r.n, 0) AS n_reviewer, r.mean AS mean_reviewer, coalesce(s.n, 0) AS n_reviewer_style,
       s.mean AS mean_reviewer_style, a.blend AS init_combined_rating
FROM asked a LEFT JOIN beer b USING (review_id) LEFT JOIN reviewer r USING (review_id) LEFT JOIN reviewer_style s USING (review_id)
"""
