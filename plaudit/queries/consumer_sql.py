"""DuckDB SQL equivalents of the queries in ``plaudit.queries.consumer``."""

from plaudit.queries.common_sql import (
    ANALYSIS_CTE,
    ANALYSIS_COLUMNS,
    ANSWERS_CTE,
    DECODED_CTE,
    ENTRIES_CTE,
    LOG_FROM_ANSWERS_CTE,
    NUMBERED_CTE,
    SUMMARISED_CTE,
    checks,
    build_entries_cte,
    figures,
    place,
    build_query,
)

_CONSUMER_CTES = (
    DECODED_CTE,
    ENTRIES_CTE,
    ANSWERS_CTE,
    LOG_FROM_ANSWERS_CTE,
    ANALYSIS_CTE,
)
_TOTALS_CTE = f"totals AS (SELECT product, {figures()} FROM log GROUP BY product)"

END_TO_END_STREAM = build_query(
    *_CONSUMER_CTES,
    _TOTALS_CTE,
    NUMBERED_CTE,
    checks(),
    SUMMARISED_CTE,
    """
    SELECT product, coalesce(kept, 0) AS stored_reviews, coalesce(analysed, 0) AS analysed_reviews,
        coalesce(total_reviews, 0) AS snapshots, smart_weighted_score,
        drop_percentage, severity, summary, first_detected
    FROM (SELECT product, count(*) AS kept FROM last_valid GROUP BY product)
    FULL JOIN (SELECT product, count(*) AS analysed FROM analysis GROUP BY product) USING (product)
    FULL JOIN totals USING (product)
    FULL JOIN last_alerts USING (product)""",
)

_STANDINGS_SELECT = f"""
    SELECT totals.*, coalesce(raised, 0) AS alerts, {place("smart_weighted_score")} AS place
    FROM totals
    LEFT JOIN (SELECT product, count(*) AS raised FROM alerts GROUP BY product) USING (product)"""

END_TO_END_BACKFILL = build_query(
    *_CONSUMER_CTES, _TOTALS_CTE, NUMBERED_CTE, checks(), _STANDINGS_SELECT
)

RECOVERED_STANDINGS = build_query(
    DECODED_CTE,
    ENTRIES_CTE,
    ANSWERS_CTE,
    f"""
    accepted AS (FROM answers WHERE status = 'accepted'),
    due AS (
        FROM first_valid
        ANTI JOIN accepted USING (window_start, review_id)
        SEMI JOIN last_valid USING (review_id, body, reviewed_at)
    ),
    retried AS (
        SELECT e.*, weight, reviewed_at
        FROM ({build_query(build_entries_cte("retry_replies"), "FROM entries")}) e
        JOIN due USING (window_start, review_id)
        WHERE e.product IN (SELECT product FROM products) AND sentiment_score BETWEEN 1 AND 100
        QUALIFY row_number() OVER (PARTITION BY msg_offset ORDER BY call_id, entry_no) = 1
    ),
    log AS (
        SELECT *, row_number() OVER (ORDER BY attempt, call_id, entry_no) AS seq,
            round(weight * 100)::BIGINT AS cents, sentiment_score * cents AS points
        FROM (
            SELECT 1 AS attempt, * FROM accepted
            UNION ALL BY NAME SELECT 2 AS attempt, * FROM retried
        )
    )""",
    _TOTALS_CTE,
    NUMBERED_CTE,
    checks(),
    f"""
    FROM ({_STANDINGS_SELECT})
    JOIN (SELECT product, count(*) FILTER (attempt = 2) AS recovered FROM log GROUP BY product)
        USING (product)""",
)

STREAM_ANALYSIS = build_query(
    *_CONSUMER_CTES, f"SELECT {ANALYSIS_COLUMNS} FROM analysis"
)

_UNANALYSED_QUERY = build_query(
    *_CONSUMER_CTES,
    """
    SELECT product, count(*) AS unanalysed
    FROM last_valid ANTI JOIN analysis USING (review_id) GROUP BY product""",
)

INDEPENDENT_SINKS = f"""
    WITH finished AS MATERIALIZED ({END_TO_END_STREAM})
    SELECT 'caught_up' AS phase, product, stored_reviews, analysed_reviews, snapshots,
        coalesce(unanalysed, 0) AS unanalysed, smart_weighted_score, drop_percentage
    FROM finished LEFT JOIN ({_UNANALYSED_QUERY}) USING (product)
    UNION ALL
    SELECT 'stalled', product, stored_reviews, 0, 0, stored_reviews, NULL, NULL
    FROM finished WHERE stored_reviews > 0"""
