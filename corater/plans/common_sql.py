"""Common table expressions (CTEs) shared by the DuckDB reference queries."""

HAS_IDS = "user_id IS NOT NULL AND business_id IS NOT NULL"
IS_VALID_RATING = f"{HAS_IDS} AND isfinite(stars)"

TRAINING_CTE = f"training AS (SELECT * FROM ratings WHERE {IS_VALID_RATING})"
HELD_OUT_CTE = f"held_out AS (SELECT * FROM validation_ratings WHERE {IS_VALID_RATING})"
EVENTS_CTE = f"feed_events AS (SELECT DISTINCT * FROM rating_feed WHERE {IS_VALID_RATING} AND rated_at IS NOT NULL)"
RATED_PAIRS_CTE = (
    f"rated AS (SELECT DISTINCT user_id, business_id FROM ratings WHERE {HAS_IDS})"
)
LATEST_RATINGS_CTE = f"""{TRAINING_CTE},
latest AS (SELECT user_id, business_id, arg_max(stars, line_no) AS stars FROM training GROUP BY ALL)"""

RATING_HISTORY_CTE = f"""{TRAINING_CTE}, {EVENTS_CTE},
history AS (
    SELECT row_number() OVER (ORDER BY source, moment, serial) AS line_no, user_id, business_id, stars
    FROM (SELECT 0 AS source, 0 AS moment, line_no AS serial, user_id, business_id, stars FROM training
          UNION ALL
          SELECT 1, epoch_us(rated_at), event_id, user_id, business_id, stars FROM feed_events))"""


def split_lines_cte(name: str, table: str) -> str:
    """Build the CTE ``name``, which splits each raw CSV line into ``fields`` and adds an ``is_header`` flag."""
    return f"""{name} AS (
    SELECT line_no, line = (SELECT arg_min(line, line_no) FROM {table}) AS is_header,
           string_split(trim(line, ' ' || chr(9) || chr(13) || chr(10)), ',') AS fields
    FROM {table})"""


DELIVERED_LINES_CTE = rf"""{split_lines_cte("rating_fields", "rating_lines")},
delivered_lines AS (
    SELECT line_no,
           CASE WHEN is_header THEN 'header'
                WHEN len(fields) < 3 THEN 'too_few_fields'
                WHEN fields[1] = '' OR fields[2] = '' THEN 'empty_id'
                WHEN regexp_full_match(fields[3], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                     AND isfinite(try_cast(fields[3] AS DOUBLE)) THEN 'ok'
                ELSE 'bad_stars' END AS status,
           CASE WHEN status = 'ok' THEN fields[1] END AS user_id,
           CASE WHEN status = 'ok' THEN fields[2] END AS business_id,
           CASE WHEN status = 'ok' THEN try_cast(fields[3] AS DOUBLE) END AS stars
    FROM rating_fields)"""


def _profiles_cte(kind: str, stars_col: str) -> str:
    return f"""{kind}_profiles AS (
    SELECT doc ->> '{kind}_id' AS {kind}_id,
           CASE WHEN json_type(doc, '{stars_col}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try_cast(doc ->> '{stars_col}' AS DOUBLE) END AS {stars_col},
           CASE WHEN json_type(doc, 'review_count') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(doc ->> 'review_count' AS BIGINT) END AS review_count,
           line_no,
           count(*) OVER (PARTITION BY {kind}_id) AS n_versions
    FROM (SELECT line_no, CASE WHEN json_valid(line) THEN line END::JSON AS doc FROM {kind}_lines)
    WHERE json_type(doc, '{kind}_id') = 'VARCHAR'
    QUALIFY line_no = max(line_no) OVER (PARTITION BY {kind}_id))"""


USER_PROFILES_CTE = _profiles_cte("user", "average_stars")
BUSINESS_PROFILES_CTE = _profiles_cte("business", "stars")


def set_overlaps_cte(
    name: str,
    memberships: str,
    set_col: str = "business_id",
    member_col: str = "user_id",
) -> str:
    """Build the CTE ``name`` of overlapping sets ``id_1 < id_2``, with sizes, ``n_common`` and Jaccard similarity."""
    return f"""{name}_sized AS (
    SELECT {set_col} AS id, {member_col} AS member, count(*) OVER (PARTITION BY {set_col}) AS size FROM {memberships}),
{name} AS (
    SELECT a.id AS id_1, b.id AS id_2, a.size AS size_1, b.size AS size_2, count(*) AS n_common,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM {name}_sized a JOIN {name}_sized b ON a.member = b.member AND a.id < b.id
    GROUP BY a.id, b.id, a.size, b.size)"""


def co_ratings(source: str) -> str:
    """Build the CTEs ``<source>_means``, ``<source>_cells`` and ``<source>_co`` from a table of valid ratings.

    ``<source>_co`` holds the co-rater count and Pearson correlation for each ordered pair of co-rated businesses.
    """
    return f"""{source}_means AS (
    SELECT business_id, avg(stars) AS mean, count(DISTINCT user_id) AS size FROM {source} GROUP BY ALL),
{source}_cells AS (
    SELECT user_id, business_id, mean, size, arg_max(stars, line_no) AS stars
    FROM {source} JOIN {source}_means USING (business_id) GROUP BY ALL),
{source}_co AS (
    SELECT a.business_id, b.business_id AS neighbour_id, count(*) AS n_common,
           sum((a.stars - a.mean) * (b.stars - b.mean))
               / nullif(sqrt(sum((a.stars - a.mean) ** 2) * sum((b.stars - b.mean) ** 2)), 0) AS raw,
           CASE WHEN abs(raw) <= 1e-9 THEN 0 ELSE raw END AS correlation
    FROM {source}_cells a JOIN {source}_cells b USING (user_id) GROUP BY a.business_id, b.business_id)"""


def neighbour_candidates_cte(source: str, requests: str) -> str:
    """Build the CTE ``<source>_candidates``, joining each distinct request to every business its user rated.

    Requests whose user or business is missing from ``source`` are excluded.
    """
    return f"""{co_ratings(source)},
{source}_candidates AS MATERIALIZED (
    SELECT r.user_id, r.business_id, h.business_id AS neighbour_id, h.stars, co.correlation,
           coalesce(co.n_common, 0) AS n_common, t.size + h.size AS both_sizes,
           (5 - abs(t.mean - h.mean)) / 5 AS raw_gap,
           CASE WHEN abs(raw_gap) <= 1e-9 THEN 0 ELSE raw_gap END AS gap_weight
    FROM (SELECT DISTINCT user_id, business_id FROM {requests}) r
    JOIN {source}_means t ON t.business_id = r.business_id
    JOIN {source}_cells h ON h.user_id = r.user_id
    LEFT JOIN {source}_co co ON co.business_id = r.business_id AND co.neighbour_id = h.business_id)"""


def top_neighbours_cte(name: str, source: str, k: int = 15, min_common: int = 3) -> str:
    """Build the CTE ``name`` with the top ``k`` rows of ``<source>_candidates`` by weight for each request."""
    return f"""{name} AS (
    SELECT *, CASE WHEN n_common >= {min_common} THEN correlation ELSE gap_weight END AS weight,
           row_number() OVER (PARTITION BY user_id, business_id
                              ORDER BY round(weight, 9) DESC, neighbour_id)::INTEGER AS rank_no
    FROM {source}_candidates WHERE weight IS NOT NULL QUALIFY rank_no <= {k})"""


def request_predictions_cte(
    name: str, source: str, requests: str, top_neighbours: str
) -> str:
    """Build the CTE ``name``, which adds ``segment``, ``n_neighbours`` and ``prediction`` to every request row."""
    return f"""{name} AS (
    SELECT r.*, coalesce(e.n_kept, 0)::INTEGER AS n_neighbours,
           CASE WHEN u.mean IS NULL AND b.mean IS NULL THEN 'both_new'
                WHEN u.mean IS NULL THEN 'new_user'
                WHEN b.mean IS NULL THEN 'new_business'
                WHEN e.estimate IS NULL THEN 'default'
                ELSE 'neighbours' END AS segment,
           CASE segment WHEN 'both_new' THEN 3.75 WHEN 'new_user' THEN b.mean
                        WHEN 'new_business' THEN u.mean WHEN 'default' THEN 3.5
                        ELSE if(abs(e.estimate) <= 1e-9, 0, e.estimate) END AS prediction
    FROM {requests} r
    LEFT JOIN (SELECT user_id, avg(stars) AS mean FROM {source} GROUP BY ALL) u ON u.user_id = r.user_id
    LEFT JOIN {source}_means b ON b.business_id = r.business_id
    LEFT JOIN (SELECT user_id, business_id, count(*) AS n_kept,
                      sum(weight * stars) / nullif(sum(abs(weight)), 0) AS estimate
               FROM {top_neighbours} GROUP BY ALL) e ON e.user_id = r.user_id AND e.business_id = r.business_id)"""


def neighbour_predictions_cte(name: str, source: str, requests: str) -> str:
    """Build the CTE ``name`` with item-based predictions for ``requests`` from the valid ratings in ``source``."""
    return f"""{neighbour_candidates_cte(source, requests)},
{top_neighbours_cte(f"{name}_kept", source)},
{request_predictions_cte(name, source, requests, f"{name}_kept")}"""
