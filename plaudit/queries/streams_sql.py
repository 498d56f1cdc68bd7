"""DuckDB SQL equivalents of ``plaudit.queries.streams``, treating each stream as a static table."""

from plaudit.queries import drops_sql, rankings_sql
from plaudit.queries.common_sql import (
    ALERT_TABLE_CTE,
    DECODED_CTE,
    LABEL_COUNTS,
    LOG_CTE,
    MERGED_CTE,
    NUMBERED_CTE,
    SUMMARISED_CTE,
    checks,
    figures,
    millis_between,
    place,
    build_query,
    utc_date,
)

STREAM_INGEST = build_query(DECODED_CTE, MERGED_CTE, "SELECT * FROM merged")

TUMBLING_BATCHES = build_query(
    DECODED_CTE,
    """
    SELECT window_start, count(*) AS reviews, count(DISTINCT review_id) AS distinct_ids,
        min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
        sum(length(body))::BIGINT AS body_chars
    FROM valid GROUP BY window_start""",
)

STREAM_SENTIMENT_BREAKDOWN = build_query(
    DECODED_CTE, f"SELECT product, {LABEL_COUNTS} FROM last_valid GROUP BY product"
)

STREAM_RANKING = rankings_sql.RUNNING_RANKING

STREAM_LEADERBOARD = build_query(
    LOG_CTE,
    f"""
    SELECT *, {place("smart_weighted_score")} AS place
    FROM (SELECT product, {figures()}, max(reviewed_at) AS newest FROM log GROUP BY product)""",
)

STREAM_ROLLING_AVERAGE = build_query(
    LOG_CTE,
    """
    SELECT seq, product, reviewed_at,
        avg(sentiment_score) OVER (PARTITION BY product ORDER BY seq ROWS 14 PRECEDING)
            AS rolling_avg
    FROM log""",
)

LATE_REVIEWS = build_query(
    LOG_CTE,
    """
    arrivals AS (
        SELECT *, max(reviewed_at) OVER (
            PARTITION BY product ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS newest_before, reviewed_at < newest_before AS is_late
        FROM log
    )""",
    f"""
    SELECT product, {utc_date("reviewed_at")} AS review_date, count(*) AS reviews,
        avg(sentiment_score) AS mean_score, count(*) FILTER (is_late) AS late_reviews,
        max(if(is_late, {millis_between("reviewed_at", "newest_before")}, 0)) AS max_lateness_ms
    FROM arrivals GROUP BY product, review_date""",
)

STREAM_DROP_ALERTS = drops_sql.DROP_ALERTS

STREAM_IDLE_RECHECK = drops_sql.IDLE_RECHECK

DROP_DETECTION_JOB = build_query(
    LOG_CTE, NUMBERED_CTE, checks(), SUMMARISED_CTE, "SELECT * FROM last_alerts"
)

UPSERT_ALERTS = build_query(ALERT_TABLE_CTE, "SELECT * FROM alert_table")
