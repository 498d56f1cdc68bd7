"""DuckDB SQL equivalents of the queries in ``plaudit.queries.scoring``."""

from plaudit.queries.common_sql import (
    ANSWERS_CTE,
    DECODED_CTE,
    ENTRIES_CTE,
    build_query,
    words,
)

PARSE_REPLIES = build_query(ENTRIES_CTE, "SELECT * FROM entries")

ENRICH_SCORES = build_query(
    DECODED_CTE,
    ENTRIES_CTE,
    ANSWERS_CTE,
    "SELECT * EXCLUDE (window_start) FROM answers",
)

UNSCORED_REVIEWS = build_query(
    DECODED_CTE,
    ENTRIES_CTE,
    ANSWERS_CTE,
    """
    SELECT msg_offset, window_start, review_id, body, CASE
        WHEN window_start NOT IN (SELECT window_start FROM readable) THEN 'no_reply'
        WHEN EXISTS (
            FROM entries e WHERE e.window_start = v.window_start AND e.review_id = v.review_id
        ) THEN 'rejected'
        ELSE 'omitted'
    END AS reason
    FROM first_valid v
    ANTI JOIN (FROM answers WHERE status = 'accepted') USING (window_start, review_id)""",
)

MODEL_INFERENCE = """
SELECT review_id, CASE WHEN n % 97 = 0 THEN 3 WHEN n % 7 = 0 THEN 2 ELSE 1 END AS attempts,
    if(n % 97 = 0, NULL, n) AS reply_length,
    if(n % 97 = 0, 'ConnectionError: simulated outage', NULL) AS error
FROM (SELECT review_id, length(body)::INTEGER AS n FROM reviews)"""

SCORE_SENTIMENT = build_query(
    """
    terms AS (
        SELECT lower(term) AS word, min(polarity) AS polarity FROM sentiment_lexicon
        WHERE term IS NOT NULL AND polarity IS NOT NULL GROUP BY ALL
    )""",
    f"""
    found AS (
        SELECT review_id, count(*) AS n, sum(polarity) AS total
        FROM (SELECT review_id, unnest({words("body")}) AS word FROM reviews)
        JOIN terms USING (word)
        GROUP BY ALL
    )""",
    """
    SELECT review_id, coalesce(n, 0) AS hits,
        least(100, greatest(1, coalesce((101 * n + 20 * total) // (2 * n), 50)))::INTEGER
            AS sentiment_score
    FROM reviews LEFT JOIN found USING (review_id)""",
)

ATTRIBUTE_PRODUCT = build_query(
    f"""
    spelled AS (
        SELECT DISTINCT product, {words("spelling")} AS parts
        FROM (
            SELECT product, title AS spelling FROM products
            UNION ALL SELECT product, unnest(spellings) FROM products
        )
    )""",
    f"texts AS (SELECT review_id, {words('body')} AS tokens FROM reviews)",
    """
    openings AS (
        SELECT review_id, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS start FROM texts
    )""",
    """
    best AS (
        SELECT review_id, product, array_to_string(parts, ' ') AS matched_name
        FROM openings JOIN spelled ON parts[1] = word JOIN texts USING (review_id)
        WHERE tokens[start : start + len(parts) - 1] = parts
        QUALIFY row_number() OVER (
            PARTITION BY review_id ORDER BY start, len(parts) DESC, product
        ) = 1
    )""",
    "SELECT review_id, best.product, matched_name FROM reviews LEFT JOIN best USING (review_id)",
)
