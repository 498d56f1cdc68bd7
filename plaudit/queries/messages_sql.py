"""DuckDB SQL equivalents of the queries in ``plaudit.queries.messages``."""

from plaudit.queries.common_sql import (
    ANALYSIS_CTE,
    ANALYSIS_COLUMNS,
    DECODED_CTE,
    LOG_CTE,
    MERGED_CTE,
    REVIEW_COLUMNS,
    build_query,
)

DECODE_REVIEWS = build_query(
    DECODED_CTE, f"SELECT msg_offset, {REVIEW_COLUMNS} FROM valid"
)

REJECTED_MESSAGES = build_query(
    DECODED_CTE,
    "SELECT msg_offset, received_at, payload, reason FROM decoded WHERE reason IS NOT NULL",
)

REVIEW_WEIGHT = build_query(
    DECODED_CTE,
    "SELECT msg_offset, review_id, reviewer_reputation, verified_purchase, weight FROM valid",
)

PUBLISH_REVIEWS = """
SELECT review_id, json_object(
    'id', review_id, 'product', product, 'sentiment', sentiment, 'body', body,
    'reviewerReputation', reviewer_reputation, 'verifiedPurchase', verified_purchase,
    'timestamp', floor(epoch_us(reviewed_at) / 1000)::BIGINT
)::VARCHAR AS message
FROM reviews"""

UPSERT_REVIEWS = build_query(
    DECODED_CTE,
    f"""
    SELECT {REVIEW_COLUMNS},
        if(review_id IN (SELECT review_id FROM reviews), 'updated', 'inserted') AS action
    FROM last_valid""",
)

UPSERT_ANALYSIS = build_query(
    LOG_CTE, ANALYSIS_CTE, f"SELECT {ANALYSIS_COLUMNS} FROM analysis"
)

INIT_TABLES = """
SELECT *, if(table_name = 'reviews', (SELECT count(*) FROM reviews), 0) AS rows_kept,
    0::BIGINT AS rows_after_reset
FROM (VALUES
    ('reviews', 'review_id'), ('review_analysis', 'review_id'),
    ('product_ranking', NULL), ('product_alerts', 'product')
) AS result_tables(table_name, key_column)"""

DATABASE_SYNC = build_query(
    DECODED_CTE,
    MERGED_CTE,
    """
    SELECT product, sentiment, count(*) AS reviews, count(*) FILTER (verified_purchase) AS verified,
        sum(length(body))::BIGINT AS body_chars, max(reviewed_at) AS newest
    FROM merged GROUP BY ALL""",
)
