"""DuckDB SQL equivalents of the queries in ``plaudit.queries.reports``."""

from plaudit.queries.common_sql import (
    ALERT_TABLE_CTE,
    ANALYSIS_CTE,
    HISTORY_CTE,
    LABEL_COUNTS,
    LOG_CTE,
    round1,
    build_query,
)


def _build_reviews_query(order: str, text_expr: str, limit: str = "LIMIT 15") -> str:
    return build_query(
        LOG_CTE,
        ANALYSIS_CTE,
        f"""
        SELECT review_id, product, sentiment_score, weight, {text_expr} AS review, reviewed_at
        FROM analysis ORDER BY {order} {limit}""",
    )


def _exact_ratio_round1(numerator: str, denominator: str) -> str:
    abs_tenths = f"(20 * abs({numerator}) + abs({denominator})) // nullif(2 * abs({denominator}), 0)"
    return f"(sign({numerator}) * sign({denominator}) * ({abs_tenths}))::DOUBLE / 10"


_ROLLING_CTE = """
rolling AS (
    SELECT *, avg(sentiment_score) OVER (
        PARTITION BY product ORDER BY reviewed_at, review_id ROWS 14 PRECEDING
    ) AS rolling_avg
    FROM analysis
)"""

SCAN_TABLES = build_query(
    LOG_CTE,
    ANALYSIS_CTE,
    HISTORY_CTE,
    ALERT_TABLE_CTE,
    """
    SELECT product, coalesce(kept, 0) AS stored_reviews, coalesce(analysed, 0) AS analysed_reviews,
        coalesce(ranked, 0) AS snapshots, smart_weighted_score,
        drop_percentage, severity, summary, first_detected
    FROM (SELECT product, count(*) AS kept FROM reviews GROUP BY product)
    FULL JOIN (SELECT product, count(*) AS analysed FROM analysis GROUP BY product) USING (product)
    FULL JOIN (
        SELECT product, total_reviews AS ranked, smart_weighted_score FROM history
        QUALIFY seq = max(seq) OVER (PARTITION BY product)
    ) USING (product)
    FULL JOIN alert_table USING (product)""",
)

PRODUCT_HEALTH = build_query(
    LOG_CTE,
    HISTORY_CTE,
    """
    SELECT seq, product, smart_weighted_score AS score,
        CASE WHEN score >= 80 THEN 4 WHEN score >= 70 THEN 3 WHEN score >= 45 THEN 2
            WHEN score >= 35 THEN 1 WHEN score < 35 THEN 0 END AS band
    FROM newest ORDER BY score DESC NULLS LAST, seq""",
)

PRODUCT_LEADERBOARD = build_query(
    LOG_CTE,
    HISTORY_CTE,
    f"""
    SELECT product, total_reviews AS reviews, {round1("average_score")} AS avg_score,
        {round1("smart_weighted_score")} AS smart_weighted_score,
        sum_score AS total_score, {round1("sum_weight")} AS total_weight
    FROM newest ORDER BY newest.smart_weighted_score DESC NULLS LAST, product, total_reviews""",
)

TOTAL_REVIEWS = "SELECT count(*) AS total_reviews FROM reviews"

SENTIMENT_RATIO = """
SELECT sum((sentiment = 'POSITIVE')::INTEGER)::BIGINT AS positive,
    sum((sentiment = 'NEUTRAL')::INTEGER)::BIGINT AS neutral,
    sum((sentiment = 'NEGATIVE')::INTEGER)::BIGINT AS negative
FROM reviews"""

SENTIMENT_SHARE = """
SELECT sentiment, count(review_id) AS reviews,
    100 * count(review_id) / nullif(sum(count(review_id)) OVER (), 0) AS pct
FROM (SELECT unnest(['POSITIVE', 'NEUTRAL', 'NEGATIVE']) AS sentiment)
LEFT JOIN reviews USING (sentiment) GROUP BY sentiment"""

SENTIMENT_BREAKDOWN = (
    f"SELECT product, {LABEL_COUNTS} FROM reviews GROUP BY ALL ORDER BY product"
)

ACTIVE_ALERTS = """
SELECT count(DISTINCT product) AS active_alerts, least(active_alerts, 2)::INTEGER AS band
FROM alert_events"""

DROP_ANNOTATIONS = build_query(
    ALERT_TABLE_CTE,
    f"""
    SELECT product, first_detected,
        product || printf(' -%.1f%% | ', {round1("drop_percentage")}) || summary AS annotation,
        severity AS tags
    FROM alert_table""",
)

ALERT_LOG = build_query(
    ALERT_TABLE_CTE,
    f"""
    SELECT product, severity, {round1("previous_average")} AS previous_avg,
        {round1("current_average")} AS current_avg, {round1("drop_percentage")} AS drop_pct,
        summary, alerted_at
    FROM alert_table ORDER BY alerted_at DESC, product""",
)

ALERT_BEFORE_AFTER = build_query(
    ALERT_TABLE_CTE,
    f"""
    SELECT product, {round1("previous_average")} AS previous_avg, {round1("current_average")} AS current_avg
    FROM alert_table ORDER BY drop_percentage DESC, product""",
)

DROP_RANKING = build_query(
    ALERT_TABLE_CTE,
    f"""
    SELECT product, {round1("drop_percentage")} AS drop_pct
    FROM alert_table ORDER BY drop_percentage DESC, product""",
)

RAW_SCORES = build_query(
    LOG_CTE,
    ANALYSIS_CTE,
    "SELECT review_id, reviewed_at, sentiment_score, product FROM analysis ORDER BY review_id",
)

WEIGHTED_SCORE_TREND = build_query(
    LOG_CTE,
    HISTORY_CTE,
    "SELECT seq, reviewed_at, product, smart_weighted_score FROM history ORDER BY reviewed_at, seq",
)

ROLLING_AVERAGE = build_query(
    LOG_CTE,
    ANALYSIS_CTE,
    _ROLLING_CTE,
    """
    SELECT review_id, reviewed_at, product, rolling_avg
    FROM rolling ORDER BY reviewed_at, review_id""",
)

RECENT_SCORES = build_query(
    LOG_CTE,
    ANALYSIS_CTE,
    _ROLLING_CTE,
    """
    SELECT review_id, product, reviewed_at, sentiment_score, rolling_avg FROM rolling
    WHERE (SELECT max(epoch_us(scored_at)) FROM scored_reviews) - epoch_us(reviewed_at)
        BETWEEN 0 AND 3600000000""",
)

WEIGHTED_VS_UNWEIGHTED = build_query(
    LOG_CTE,
    ANALYSIS_CTE,
    f"""
    SELECT product, {_exact_ratio_round1("sum(sentiment_score)", "count(*)")} AS unweighted,
        {_exact_ratio_round1("sum(points)", "sum(cents)")} AS weighted
    FROM analysis GROUP BY product ORDER BY product""",
)

SCORE_BANDS = build_query(
    LOG_CTE,
    ANALYSIS_CTE,
    """
    SELECT product, least(4, greatest(0, sentiment_score // 20)) AS band, count(*) AS reviews,
        count(*) / sum(count(*)) OVER (PARTITION BY product) AS share
    FROM analysis GROUP BY product, band""",
)

REPUTATION_VS_SCORE = build_query(
    LOG_CTE,
    ANALYSIS_CTE,
    """
    SELECT review_id, reviewer_reputation, sentiment_score AS score, analysis.product
    FROM analysis JOIN reviews USING (review_id)""",
)

HIGHEST_WEIGHT_REVIEWS = _build_reviews_query(
    "weight DESC, review_id", "left(body, 120)"
)
LOWEST_WEIGHT_REVIEWS = _build_reviews_query("weight, review_id", "left(body, 120)")
BEST_REVIEWS = _build_reviews_query("sentiment_score DESC, review_id", "body")
WORST_REVIEWS = _build_reviews_query("sentiment_score, review_id", "body")
REVIEW_FEED = _build_reviews_query("review_id DESC", "left(body, 150)", limit="")

TOP_REVIEWS_PER_PRODUCT = build_query(
    LOG_CTE,
    ANALYSIS_CTE,
    """
    SELECT product, list_name,
        (row_number() OVER (
            PARTITION BY product, list_name ORDER BY sort_key, review_id
        ))::INTEGER AS place,
        review_id, sentiment_score, weight,
        if(list_name IN ('best', 'worst'), body, left(body, 120)) AS review
    FROM (
        SELECT *, unnest(['best', 'worst', 'heaviest', 'lightest']) AS list_name,
            unnest([-sentiment_score, sentiment_score, -cents, cents]) AS sort_key
        FROM analysis
    ) QUALIFY place <= 15""",
)

_DASHBOARDS = {
    "product_health": PRODUCT_HEALTH,
    "product_leaderboard": PRODUCT_LEADERBOARD,
    "active_alerts": ACTIVE_ALERTS,
    "total_reviews": TOTAL_REVIEWS,
    "sentiment_ratio": SENTIMENT_RATIO,
    "drop_annotations": DROP_ANNOTATIONS,
    "raw_scores": RAW_SCORES,
    "weighted_score_trend": WEIGHTED_SCORE_TREND,
    "rolling_average": ROLLING_AVERAGE,
    "weighted_vs_unweighted": WEIGHTED_VS_UNWEIGHTED,
    "alert_log": ALERT_LOG,
    "alert_before_after": ALERT_BEFORE_AFTER,
    "drop_ranking": DROP_RANKING,
    "reputation_vs_score": REPUTATION_VS_SCORE,
    "highest_weight_reviews": HIGHEST_WEIGHT_REVIEWS,
    "lowest_weight_reviews": LOWEST_WEIGHT_REVIEWS,
    "review_feed": REVIEW_FEED,
    "best_reviews": BEST_REVIEWS,
    "worst_reviews": WORST_REVIEWS,
    "sentiment_breakdown": SENTIMENT_BREAKDOWN,
}

DASHBOARD_REFRESH = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS row_count FROM ({sql})"
    for name, sql in _DASHBOARDS.items()
)


def _report_projection(
    metric_cols: str, text_cols: str = "", row: str = "product, NULL, NULL"
) -> str:
    """Build the SELECT list that maps a report to the stored report schema.

    ``row`` holds the product, id and timestamp expressions, separated by ``", "``.
    """
    product, row_id, row_time = row.split(", ")
    return f"""{product}::VARCHAR AS product, {row_id}::BIGINT AS row_id,
        {row_time}::TIMESTAMP AS row_time, [{metric_cols}]::DOUBLE[] AS figures,
        [{text_cols}]::VARCHAR[] AS texts"""


_A_REVIEW = "product, review_id, reviewed_at"
_A_TOTAL = "NULL, NULL, NULL"
_REVIEW_LIST_PROJECTION = _report_projection(
    "sentiment_score, weight", "review", _A_REVIEW
)
_REPORT_PROJECTIONS = {
    "product_health": _report_projection("score, band", row="product, seq, NULL"),
    "product_leaderboard": _report_projection(
        "reviews, avg_score, smart_weighted_score, total_score, total_weight"
    ),
    "active_alerts": _report_projection("active_alerts, band", row=_A_TOTAL),
    "total_reviews": _report_projection("total_reviews", row=_A_TOTAL),
    "sentiment_ratio": _report_projection("positive, neutral, negative", row=_A_TOTAL),
    "drop_annotations": _report_projection(
        "", "annotation, tags", "product, NULL, first_detected"
    ),
    "raw_scores": _report_projection("sentiment_score", row=_A_REVIEW),
    "weighted_score_trend": _report_projection(
        "smart_weighted_score", row="product, seq, reviewed_at"
    ),
    "rolling_average": _report_projection("rolling_avg", row=_A_REVIEW),
    "weighted_vs_unweighted": _report_projection("unweighted, weighted"),
    "alert_log": _report_projection(
        "previous_avg, current_avg, drop_pct",
        "severity, summary",
        "product, NULL, alerted_at",
    ),
    "alert_before_after": _report_projection("previous_avg, current_avg"),
    "drop_ranking": _report_projection("drop_pct"),
    "reputation_vs_score": _report_projection(
        "reviewer_reputation, score", row="product, review_id, NULL"
    ),
    "sentiment_breakdown": _report_projection("positive, neutral, negative"),
}

STORED_REPORT = " UNION ALL ".join(
    f"SELECT '{name}' AS report, {_REPORT_PROJECTIONS.get(name, _REVIEW_LIST_PROJECTION)} FROM ({sql})"
    for name, sql in _DASHBOARDS.items()
)
