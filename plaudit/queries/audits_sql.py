"""DuckDB SQL reference implementations of the exact queries in ``plaudit.queries.audits``."""

from plaudit.queries.common_sql import (
    ANALYSIS_CTE,
    LOG_CTE,
    WEIGHTED_SCORE,
    place,
    round2,
    ratio,
    build_query,
    words,
)

LABEL_SCORE_AGREEMENT = build_query(
    LOG_CTE,
    ANALYSIS_CTE,
    """
    SELECT sentiment,
        CASE WHEN sentiment_score < 40 THEN 'NEGATIVE' WHEN sentiment_score < 60 THEN 'NEUTRAL'
            ELSE 'POSITIVE' END AS score_class,
        count(*) AS reviews, count(*) / sum(count(*)) OVER (PARTITION BY sentiment) AS share,
        avg(sentiment_score) AS mean_score
    FROM analysis JOIN reviews USING (review_id) GROUP BY sentiment, score_class""",
)

ATTRIBUTION_AUDIT = build_query(
    LOG_CTE,
    ANALYSIS_CTE,
    """
    pairs AS (
        SELECT r.product, a.product AS named FROM reviews r LEFT JOIN analysis a USING (review_id)
    )""",
    """
    confusions AS (
        SELECT product, named AS confused_with FROM pairs WHERE named <> product
        GROUP BY product, named
        QUALIFY row_number() OVER (PARTITION BY product ORDER BY count(*) DESC, named) = 1
    )""",
    """
    SELECT product, count(*) AS reviews, count(*) FILTER (named IS NULL) AS unscored,
        count(*) FILTER (named = product) AS agreed,
        count(*) FILTER (named <> product) AS misattributed, confused_with
    FROM pairs LEFT JOIN confusions USING (product) GROUP BY product, confused_with""",
)

RANKING_RECONCILIATION = build_query(
    LOG_CTE,
    ANALYSIS_CTE,
    """
    kinds AS (
        SELECT l.*, l.seq = a.seq AS is_current, l.product <> a.product AS has_moved
        FROM log l JOIN analysis a USING (review_id)
    )""",
    f"""
    SELECT product, count(*) AS logged_reviews, count(*) FILTER (is_current) AS current_reviews,
        count(*) FILTER (has_moved) AS moved,
        count(*) FILTER (NOT is_current AND NOT has_moved) AS superseded,
        {WEIGHTED_SCORE} AS logged_score,
        {round2(ratio("sum(points) FILTER (is_current)", "sum(cents) FILTER (is_current)"))}
            AS current_score
    FROM kinds GROUP BY product""",
)

RESCORING_DRIFT = build_query(
    LOG_CTE,
    """
    SELECT review_id, min(seq) AS first_seq, count(*) AS scorings,
        arg_min(sentiment_score, seq) AS first_score, arg_max(sentiment_score, seq) AS last_score,
        max(sentiment_score)::BIGINT - min(sentiment_score) AS spread,
        count(DISTINCT product) AS products
    FROM log GROUP BY review_id, body HAVING spread > 0 OR count(DISTINCT product) > 1""",
)

WEIGHTING_SCENARIOS = build_query(
    LOG_CTE,
    ANALYSIS_CTE,
    """
    weighed AS (
        SELECT scenario, a.product,
            (100 * if(verified_purchase, verified, unverified)
                * (1 + step * reviewer_reputation))::BIGINT AS new_cents,
            sentiment_score * new_cents AS points, new_cents AS cents
        FROM analysis a JOIN reviews USING (review_id), (VALUES
            ('configured', 1.5, 0.5, 0.1), ('plain', 1, 1, 0),
            ('verified_only', 1.5, 0.5, 0), ('reputation_only', 1, 1, 0.1)
        ) AS scenarios(scenario, verified, unverified, step)
    )""",
    f"""
    placed AS (
        SELECT *, {place("score", within="scenario")} AS place
        FROM (
            SELECT scenario, product, count(*) AS reviews, {WEIGHTED_SCORE} AS score
            FROM weighed GROUP BY ALL
        )
    )""",
    """
    SELECT p.*, c.place - p.place AS places_gained
    FROM placed p JOIN placed c ON c.product = p.product AND c.scenario = 'configured'""",
)

CREDIBILITY_PROFILE = build_query(
    LOG_CTE,
    ANALYSIS_CTE,
    """
    SELECT verified_purchase, reviewer_reputation, count(*) AS reviews,
        avg(sentiment_score) AS mean_score, avg(abs(sentiment_score - consensus)) AS mean_gap
    FROM (SELECT *, avg(sentiment_score) OVER (PARTITION BY product) AS consensus FROM analysis)
    JOIN reviews USING (review_id) GROUP BY ALL""",
)

CONSENSUS_CREDIBILITY = build_query(
    LOG_CTE,
    ANALYSIS_CTE,
    """
    weights_0 AS (
        SELECT a.product, sentiment_score, verified_purchase, reviewer_reputation, 1::DOUBLE AS w
        FROM analysis a JOIN reviews USING (review_id)
    )""",
    *(f"""
        weights_{iteration + 1} AS (
            SELECT * EXCLUDE (consensus) REPLACE (w / avg(w) OVER () AS w) FROM (
                SELECT * REPLACE (1 / (1 + avg((sentiment_score - consensus) ** 2)
                    OVER (PARTITION BY verified_purchase, reviewer_reputation)) AS w)
                FROM (
                    SELECT *, sum(w * sentiment_score) OVER same / sum(w) OVER same AS consensus
                    FROM weights_{iteration} WINDOW same AS (PARTITION BY product)
                )
            )
        )""" for iteration in range(10)),
    """
    SELECT verified_purchase, reviewer_reputation, count(*) AS reviews, max(w) AS learned_weight
    FROM weights_10 GROUP BY ALL""",
)

FREQUENT_COMPLAINT_PHRASES = build_query(
    LOG_CTE,
    ANALYSIS_CTE,
    f"texts AS (SELECT {words('body')} AS tokens FROM analysis WHERE sentiment_score < 40)",
    """
    SELECT phrase, count(*) AS occurrences
    FROM (
        SELECT unnest([array_to_string(tokens[i : i + 2], ' ') FOR i IN range(1, len(tokens) - 1)])
            AS phrase
        FROM texts
    ) GROUP BY phrase QUALIFY count(*) * 500 >= sum(count(*)) OVER ()""",
)
