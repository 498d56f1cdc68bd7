"""DuckDB SQL equivalents of the queries in ``plaudit.queries.rankings``."""

from plaudit.queries.common_sql import (
    ANALYSIS_CTE,
    HISTORY_CTE,
    LOG_CTE,
    WEIGHTED_SCORE,
    figures,
    place,
    build_query,
    utc_date,
)

RUNNING_RANKING = build_query(LOG_CTE, HISTORY_CTE, "SELECT * FROM history")

LATEST_RANKING = build_query(LOG_CTE, HISTORY_CTE, "SELECT * FROM newest")

RESTATED_RANKING = build_query(
    LOG_CTE,
    ANALYSIS_CTE,
    f"""
    SELECT review_id, product,
        {figures("OVER (PARTITION BY product ORDER BY reviewed_at, review_id)")}, reviewed_at
    FROM analysis""",
)

DAILY_LEADERBOARD = build_query(
    LOG_CTE,
    f"dated AS (SELECT *, {utc_date('scored_at')} AS scored_date FROM log)",
    f"""
    board AS (
        SELECT board_date, product, count(*) AS reviews, {WEIGHTED_SCORE} AS score
        FROM (SELECT DISTINCT scored_date AS board_date FROM dated)
        JOIN dated ON scored_date <= board_date GROUP BY ALL
    )""",
    f"""
    SELECT *, lag(place) OVER (PARTITION BY product ORDER BY board_date) AS previous_place
    FROM (SELECT *, {place("score", within="board_date")} AS place FROM board)""",
)

APPEND_RANKING = build_query(
    LOG_CTE,
    HISTORY_CTE,
    f"""
    SELECT product, review_date, count(*) OVER same_day AS snapshots,
        total_reviews, smart_weighted_score
    FROM (SELECT *, {utc_date("reviewed_at")} AS review_date FROM history)
    WINDOW same_day AS (PARTITION BY product, review_date)
    QUALIFY seq = max(seq) OVER same_day""",
)

COMPACT_STORE = build_query(
    LOG_CTE,
    ANALYSIS_CTE,
    HISTORY_CTE,
    f"""
    SELECT product, review_date, coalesce(analysed, 0) AS analysed_reviews,
        coalesce(summed, 0)::BIGINT AS sum_score, snapshots, total_reviews
    FROM (
        SELECT product, {utc_date("reviewed_at")} AS review_date, count(*) AS analysed,
            sum(sentiment_score) AS summed
        FROM analysis GROUP BY ALL
    ) FULL JOIN (
        SELECT product, {utc_date("reviewed_at")} AS review_date, count(*) AS snapshots,
            max(total_reviews) AS total_reviews
        FROM history GROUP BY ALL
    ) USING (product, review_date)""",
)
