"""Exact DuckDB SQL equivalents of the named queries that can be expressed in SQL."""

import string

URL_VERDICTS = f"""
WITH rules(domain, prefix, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
),
rests AS (
    SELECT page_id, row_number() OVER () AS line,
           CASE WHEN contains(url, '://')
                THEN split_part(split_part(url[strpos(url, '://') + 3:], '?', 1), '#', 1)
                ELSE '' END AS rest
    FROM pages
),
parts AS (
    SELECT page_id, line,
           translate(split_part(rest, '/', 1),
                     '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS host,
           rest[length(host) + 1:] AS path
    FROM rests
)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY line ORDER BY length(rule) DESC) = 1
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 10
"""
