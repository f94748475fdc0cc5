"""DuckDB reference queries for the :mod:`corater.llm.queries` columns that can be reproduced exactly in SQL."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD_PATTERN_SQL = r"'[^\x20\x09-\x0D]+'"

EXACT_DUPLICATE_GROUPS = r"""
WITH compared AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents)
SELECT doc_id, first_value(doc_id) OVER (PARTITION BY content ORDER BY n_code_points DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM compared
"""

RULE_STATISTICS = f"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN_SQL}) AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, {_WORD_PATTERN_SQL})] AS lines
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM placed),
repeated AS (FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
covered AS (SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(5) steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

LICENSE_PHRASES = rf"""
WITH split AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM split),
phrases AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER along AS two,
           CASE WHEN two = 'mit license' THEN 'mit'
                WHEN two = 'apache license' THEN 'apache'
                WHEN two = 'general public' AND lead(word, 2) OVER along = 'license' THEN 'gpl' END AS label
    FROM placed WINDOW along AS (PARTITION BY doc_id ORDER BY place) QUALIFY label IS NOT NULL)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN phrases USING (doc_id) GROUP BY ALL
"""

_ASSIGN_CLUSTERS_SQL = """
assigned_{now} AS (
    SELECT *, list_sum([(point[i] - centroid[i]) * (point[i] - centroid[i]) FOR i IN range(1, 65)])::BIGINT AS distance
    FROM points, centroids_{now} QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1)"""

_UPDATE_CENTROIDS_SQL = """
sums_{now} AS (
    SELECT cluster, i, sum(point[i]) AS total, count(*) AS n FROM assigned_{now}, range(1, 65) places(i) GROUP BY ALL),
means_{now} AS (
    SELECT cluster, list(((total - (total % n + n) % n) // n)::BIGINT ORDER BY i) AS mean FROM sums_{now} GROUP BY ALL),
centroids_{next} AS (
    SELECT cluster, coalesce(mean, centroid) AS centroid FROM centroids_{now} LEFT JOIN means_{now} USING (cluster))"""

_KMEANS_ITERATIONS_SQL = ",".join(
    step.format(now=n, next=n + 1)
    for n in range(3)
    for step in (_ASSIGN_CLUSTERS_SQL, _UPDATE_CENTROIDS_SQL)
)

EMBEDDING_CLUSTERS = f"""
WITH points AS (
    SELECT vec_id, [floor(64 * x::DOUBLE)::BIGINT FOR x IN embedding IF isfinite(x)] AS point
    FROM embeddings WHERE len(embedding) = 64 AND len(point) = 64),
centroids_0 AS (
    SELECT (row_number() OVER (ORDER BY sha256('1:' || vec_id)) - 1)::INT AS cluster, point AS centroid
    FROM points QUALIFY cluster < 16),{_KMEANS_ITERATIONS_SQL},{_ASSIGN_CLUSTERS_SQL.format(now=3)}
SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM assigned_3
"""
