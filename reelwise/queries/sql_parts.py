"""DuckDB SQL fragments shared across query definitions."""

VALID_RATING_PREDICATE = (
    "user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5"
)
DOT_PRODUCT = "list_dot_product(u.features::DOUBLE[], m.features::DOUBLE[])"
RMSE = "sqrt(avg((rating - prediction) ** 2))"
MAE = "avg(abs(rating - prediction))"
SPLIT_RATIO_VALUES = "(VALUES ('70/30', 7), ('80/20', 8)) ratios(split_ratio, cut)"
ACTIVITY_BAND_VALUES = """(VALUES ('light', 1, 20), ('moderate', 21, 50), ('active', 51, 100),
    ('super', 101, 10000)) bands(band, fewest, most)"""

VALID_RATINGS_CTE = f"""valid AS (
    SELECT user_id, movie_id, rating,
        ((h % 10 + 10) % 10)::INT AS digit, ((h % 3 + 3) % 3)::INT AS fold
    FROM (SELECT *, 31 * user_id::HUGEINT + 17 * movie_id::HUGEINT AS h FROM ratings)
    WHERE {VALID_RATING_PREDICATE})"""

EVENTS_CTE = f"given AS (SELECT DISTINCT * FROM rating_feed WHERE NOT withdrawn AND {VALID_RATING_PREDICATE})"

TARGETS_CTE = (
    "targets AS (SELECT DISTINCT user_id FROM target_users WHERE user_id IS NOT NULL)"
)

LATEST_EVENTS_CTE = """deciding AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, movie_id) AS n_events
    FROM (SELECT DISTINCT * FROM rating_feed)
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND (withdrawn OR rating BETWEEN 0.5 AND 5)
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_at DESC, event_id DESC) = 1)"""

PREDICTIONS_CTE = f"""{VALID_RATINGS_CTE}, predicted AS (
    SELECT user_id, movie_id, rating, {DOT_PRODUCT} AS prediction
    FROM valid JOIN user_factors u USING (user_id) JOIN movie_factors m USING (movie_id))"""

POPULARITY_CTE = """popularity AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, movie_id)::INT AS place, movie_id,
        count(*) AS n_ratings, avg(rating) AS avg_rating
    FROM valid GROUP BY movie_id)"""

CSV_LINES_CTE = r"""lines AS (
    SELECT file_name, line_no, line,
        list_transform(string_split(line, ','), lambda field: trim(field, ' ')) AS fields
    FROM (
        SELECT file_name, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM (
            SELECT file_name,
                string_split_regex(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n') AS parts
            FROM rating_files))),
headers AS (SELECT file_name, fields AS names FROM lines WHERE line_no = 1 AND line <> '')"""

PARSED_LINES_CTE = rf"""{CSV_LINES_CTE}, picked AS (
    SELECT file_name, line_no, len(fields) = len(names) AS has_all_fields,
        list_transform(names, lambda name: lower(name)) AS lowered,
        fields[list_position(lowered, 'userid')] AS u,
        fields[list_position(lowered, 'movieid')] AS m,
        fields[list_position(lowered, 'rating')] AS r
    FROM lines LEFT JOIN headers USING (file_name) WHERE line_no > 1 AND line <> ''),
parsed AS (
    SELECT file_name, line_no::BIGINT AS line_no,
        CASE
            WHEN list_sort(list_filter(lowered, lambda n: n IN ('movieid', 'rating', 'userid')))
                IS DISTINCT FROM ['movieid', 'rating', 'userid'] THEN 'bad_header'
            WHEN NOT has_all_fields THEN 'field_count'
            WHEN NOT regexp_full_match(u || ',' || m, '[0-9]{{1,18}},[0-9]{{1,18}}') THEN 'bad_id'
            WHEN regexp_full_match(r, '[0-9]+(\.[0-9]+)?')
                AND try_cast(r AS DOUBLE) BETWEEN 0.5 AND 5 THEN 'ok'
            ELSE 'bad_rating'
        END AS status,
        if(status = 'ok', try_cast(u AS BIGINT), NULL) AS user_id,
        if(status = 'ok', try_cast(m AS BIGINT), NULL) AS movie_id,
        if(status = 'ok', try_cast(r AS DOUBLE), NULL) AS rating
    FROM picked)"""


def ranked_movies_sql(
    users_table: str = "user_factors", seen: str | None = None, length: int = 10
) -> str:
    """Build a subquery of top-scoring movies per user in ``users_table``, minus ``seen`` pairs."""
    anti_join = f"ANTI JOIN {seen} USING (user_id, movie_id)" if seen else ""
    return f"""(
        SELECT user_id,
            row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id)::INT AS place,
            movie_id, score
        FROM (
            SELECT user_id, movie_id, {DOT_PRODUCT} AS score FROM user_factors u, movie_factors m
            WHERE user_id IN (SELECT user_id FROM {users_table})) {anti_join}
        QUALIFY place <= {length})"""


def popular_unseen(users_table: str) -> str:
    """Build a subquery of the ten most rated movies each user in ``users_table`` has not rated."""
    return f"""(
        SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY position)::INT AS place,
            movie_id, n_ratings
        FROM (
            SELECT user_id, place AS position, movie_id, n_ratings
            FROM (SELECT DISTINCT user_id FROM {users_table}), popularity)
        ANTI JOIN valid USING (user_id, movie_id)
        QUALIFY place <= 10)"""


def confusion_metrics_sql(threshold: str = "3") -> str:
    """Build aggregate expressions for the confusion matrix, precision, recall and F1."""
    return f"""
        count(*) FILTER (rating >= 3 AND prediction >= {threshold}) AS tp,
        count(*) FILTER (rating < 3 AND prediction >= {threshold}) AS fp,
        count(*) FILTER (rating < 3 AND prediction < {threshold}) AS tn,
        count(*) FILTER (rating >= 3 AND prediction < {threshold}) AS fn,
        if(tp = 0, 0, tp / (tp + fp)) AS precision_score,
        if(tp = 0, 0, tp / (tp + fn)) AS recall_score,
        if(tp = 0, 0, 2 / (1 / precision_score + 1 / recall_score)) AS f1_score"""
