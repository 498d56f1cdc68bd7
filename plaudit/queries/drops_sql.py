"""DuckDB SQL equivalents of the queries in ``plaudit.queries.drops``."""

from plaudit.queries.common_sql import (
    ALERT_COLUMNS,
    LOG_CTE,
    NUMBERED_CTE,
    checks,
    round2,
    ratio,
    severity,
    build_query,
    words,
)

_DETECTOR_CTES = (LOG_CTE, NUMBERED_CTE, checks())

DROP_ALERTS = build_query(*_DETECTOR_CTES, f"SELECT {ALERT_COLUMNS} FROM alerts")

IDLE_RECHECK = build_query(
    LOG_CTE,
    NUMBERED_CTE,
    """
    happenings AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY product ORDER BY n, idle) AS step
        FROM (
            SELECT *, false AS idle FROM numbered
            UNION ALL
            SELECT *, true FROM numbered
            QUALIFY coalesce(
                epoch_us(lead(scored_at) OVER (PARTITION BY product ORDER BY n))
                    - epoch_us(scored_at) >= 10000000, true)
        ) WHERE n >= 75
    )""",
    f"""
    steps AS (
        SELECT product, 0::BIGINT AS step, points_so_far AS base_points, cents_so_far AS base_cents,
            0 AS cooldown, NULL::DOUBLE AS baseline, NULL::DOUBLE AS fall, false AS alerted
        FROM numbered WHERE n = 60
        UNION ALL
        SELECT product, step,
            base_points + if(checked AND NOT raises, points, 0),
            base_cents + if(checked AND NOT raises, cents, 0),
            CASE WHEN raises THEN 15 WHEN checked OR idle THEN 0 ELSE cooldown - 1 END,
            b, found, raises
        FROM (
            SELECT h.product, h.step, h.idle, h.points, h.cents,
                s.base_points, s.base_cents, s.cooldown, h.idle = (s.cooldown > 0) AS checked,
                {ratio("s.base_points", "s.base_cents")} AS b,
                {round2("(b - h.window_mean) / nullif(b, 0) * 100")} AS found,
                checked AND coalesce(found >= 20, false) AS raises
            FROM steps s JOIN happenings h ON h.product = s.product AND h.step = s.step + 1
        )
    )""",
    f"""
    SELECT product, row_number() OVER (PARTITION BY product ORDER BY step) AS alert_seq, seq,
        {round2("baseline")} AS previous_average, {round2("window_mean")} AS current_average,
        fall AS drop_percentage, {severity("fall")} AS severity,
        make_timestamptz(epoch_us(reviewed_at) + if(idle, 10000000, 0)) AS alerted_at,
        if(idle, 'idle', 'review') AS raised_by
    FROM steps JOIN happenings USING (product, step) WHERE alerted""",
)

ADAPTIVE_BASELINE = build_query(
    *_DETECTOR_CTES,
    """
    decided AS (
        SELECT *, CASE WHEN n <= 60 THEN 'warmup' WHEN n < 75 THEN 'filling'
                WHEN alerted THEN 'alert' WHEN NOT alerted THEN 'absorbed' ELSE 'cooldown'
            END AS decision,
            (decision IN ('warmup', 'absorbed'))::INTEGER AS joins
        FROM numbered LEFT JOIN checks USING (product, n)
    )""",
    f"""
    SELECT seq, product, decision, (sum(joins) OVER so_far)::BIGINT AS baseline_reviews,
        {ratio("sum(joins * points) OVER so_far", "sum(joins * cents) OVER so_far")} AS baseline,
        fall AS drop_percentage
    FROM decided WINDOW so_far AS (PARTITION BY product ORDER BY n)""",
)

WARMUP_BASELINE = build_query(
    LOG_CTE,
    NUMBERED_CTE,
    f"""
    SELECT product, count(*) AS reviews, least(count(*), 60)::INTEGER AS baseline_reviews,
        (sum(cents) FILTER (n <= 60))::DOUBLE / 100 AS baseline_weight,
        {ratio("sum(points) FILTER (n <= 60)", "sum(cents) FILTER (n <= 60)")} AS baseline,
        CASE WHEN count(*) < 60 THEN 'warming' WHEN count(*) < 75 THEN 'filling' ELSE 'watched'
        END AS phase
    FROM numbered GROUP BY product""",
)

TRAILING_WEIGHTED_MEAN = build_query(
    LOG_CTE,
    NUMBERED_CTE,
    """
    SELECT seq, product, n AS review_no, reviewed_at, window_mean AS trailing_mean
    FROM numbered WHERE n >= 75""",
)

ALERT_COOLDOWN = build_query(
    *_DETECTOR_CTES,
    f"""
    hidden AS (
        SELECT a.product, a.alert_seq, r.n,
            {round2("(a.baseline - r.window_mean) / a.baseline * 100")} AS fall
        FROM alerts a LEFT JOIN numbered r
            ON r.product = a.product AND r.n BETWEEN a.n + 1 AND a.n + 15
    )""",
    """
    SELECT product, alert_seq, count(n)::INTEGER AS skipped,
        (count(*) FILTER (fall >= 20))::INTEGER AS suppressed, max(fall) AS worst_drop
    FROM hidden GROUP BY ALL""",
)

DROP_EPISODES = build_query(
    *_DETECTOR_CTES,
    """
    grouped AS (
        SELECT *, (sum(opens) OVER (PARTITION BY product ORDER BY n))::BIGINT AS episode_no
        FROM (
            SELECT *, if(n - lag(n) OVER (PARTITION BY product ORDER BY n) = 16, 0, 1) AS opens
            FROM alerts
        )
    )""",
    """
    episodes AS (
        SELECT product, episode_no, count(*) AS alerts, min(seq) AS first_seq, max(seq) AS last_seq,
            arg_min(alerted_at, seq) AS started_at, max(drop_percentage) AS worst_drop,
            max(n) + 16 AS n
        FROM grouped GROUP BY product, episode_no
    )""",
    """
    SELECT e.* EXCLUDE (n), r.reviewed_at AS recovered_at
    FROM episodes e LEFT JOIN numbered r USING (product, n)""",
)

ALERT_SEVERITY = f"""
SELECT DISTINCT event_seq, product, drop_percentage, severity AS recorded_severity,
    {severity("drop_percentage")} AS severity
FROM alert_events"""

THRESHOLD_SWEEP = build_query(
    LOG_CTE,
    NUMBERED_CTE,
    checks("[10, 20, 30, 40, 50]"),
    """
    SELECT threshold, product, count(seq) AS alerts,
        count(*) FILTER (severity = 'CRITICAL') AS critical,
        count(*) FILTER (severity = 'HIGH') AS high,
        count(*) FILTER (severity = 'MEDIUM') AS medium,
        count(*) FILTER (severity = 'LOW') AS low,
        min(seq) AS first_seq
    FROM (SELECT DISTINCT product, unnest([10, 20, 30, 40, 50]) AS threshold FROM log)
    LEFT JOIN alerts USING (threshold, product) GROUP BY ALL""",
)

THRESHOLD_CALIBRATION = build_query(
    LOG_CTE,
    NUMBERED_CTE,
    checks("[step * 100 / 256 FOR step IN range(1, 257)]"),
    """
    counts AS MATERIALIZED (
        SELECT threshold, product, count(*) AS raised FROM alerts GROUP BY ALL
    )""",
    """
    bisection AS (
        SELECT product, count(*) AS reviews, (count(*) + 199) // 200 AS budget,
            0::DOUBLE AS low, 100::DOUBLE AS high, 0 AS step
        FROM log GROUP BY product HAVING count(*) >= 75
        UNION ALL
        SELECT b.product, reviews, budget,
            if(coalesce(raised, 0) <= budget, low, (low + high) / 2),
            if(coalesce(raised, 0) <= budget, (low + high) / 2, high), step + 1
        FROM bisection b
        LEFT JOIN counts c ON c.product = b.product AND c.threshold = (low + high) / 2
        WHERE step < 8
    )""",
    """
    SELECT b.product, reviews, budget, high AS threshold, coalesce(raised, 0) AS alerts
    FROM bisection b LEFT JOIN counts c ON c.product = b.product AND c.threshold = high
    WHERE step = 8""",
)

ALERT_COMPLAINT_TERMS = build_query(
    *_DETECTOR_CTES,
    f"""
    used AS (
        SELECT a.product, a.alert_seq, unnest(list_distinct({words("r.body")})) AS term
        FROM alerts a JOIN numbered r ON r.product = a.product AND r.n BETWEEN a.n - 14 AND a.n
    )""",
    """
    top_terms AS (
        SELECT product, alert_seq,
            (row_number() OVER (
                PARTITION BY product, alert_seq ORDER BY count(*) DESC, term
            ))::INTEGER AS place,
            term, count(*)::INTEGER AS mentions
        FROM used WHERE term IN (SELECT lower(term) FROM sentiment_lexicon WHERE polarity < 0)
        GROUP BY product, alert_seq, term QUALIFY place <= 5
    )""",
    """
    SELECT *, alert_seq = min(alert_seq) OVER (PARTITION BY product, term) AS is_new
    FROM top_terms""",
)
