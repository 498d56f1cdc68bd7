"""Shared common table expressions (CTEs) and helpers for the DuckDB reference queries.

They favour simplicity, using one window partition per product and a row-by-row recursive detector,
so that they validate the Spark jobs with an independent implementation.
"""

from __future__ import annotations


def build_query(*parts: str) -> str:
    """Build a query from CTEs and a final ``SELECT``."""
    *ctes, final_select = parts
    return f"WITH RECURSIVE {','.join(ctes)} {final_select}"


def round2(value: str) -> str:
    return f"(floor(({value})::DOUBLE * 100 + 0.5) / 100)"


def round1(value: str) -> str:
    return f"round(({value})::DECIMAL(30, 4), 1)::DOUBLE"


def ratio(numerator: str, denominator: str) -> str:
    return f"(({numerator})::DOUBLE / nullif({denominator}, 0)::DOUBLE)"


def place(score: str, within: str = "") -> str:
    partition_clause = f"PARTITION BY {within}" if within else ""
    return f"if({score} IS NULL, NULL, rank() OVER ({partition_clause} ORDER BY {score} DESC NULLS LAST))"


def utc_date(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def millis_between(start: str, end: str) -> str:
    return f"floor((epoch_us({end}) - epoch_us({start})) / 1000)::BIGINT"


def words(text: str) -> str:
    return rf"list_transform(regexp_extract_all({text}, '[\p{{L}}\p{{Nd}}]+'), lambda w: lower(w))"


def as_json(text: str) -> str:
    return f"TRY_CAST({text} AS JSON)"


def json_string(document: str, path: str) -> str:
    return f"if(json_type({document}, '$.{path}') = 'VARCHAR', {document} ->> '$.{path}', NULL)"


def json_integer(document: str, path: str, sql_type: str = "BIGINT") -> str:
    is_integer = f"json_type({document}, '$.{path}') IN ('BIGINT', 'UBIGINT')"
    return f"if({is_integer}, TRY_CAST({document} ->> '$.{path}' AS {sql_type}), NULL)"


def has_json_field(document: str, path: str) -> str:
    return f"coalesce(json_type({document}, '$.{path}'), 'NULL') <> 'NULL'"


def severity(drop_pct: str) -> str:
    return f"""CASE WHEN {drop_pct} >= 50 THEN 'CRITICAL' WHEN {drop_pct} >= 40 THEN 'HIGH'
                    WHEN {drop_pct} >= 20 THEN 'MEDIUM' ELSE 'LOW' END"""


def figures(over_clause: str = "") -> str:
    """Build the five ranking metrics as aggregates, or window functions given ``over_clause``."""
    return f"""
        count(*) {over_clause} AS total_reviews,
        (sum(sentiment_score) {over_clause})::BIGINT AS sum_score,
        (sum(cents) {over_clause})::DOUBLE / 100 AS sum_weight,
        {round2(ratio(f"sum(sentiment_score) {over_clause}", f"count(*) {over_clause}"))} AS average_score,
        {round2(ratio(f"sum(points) {over_clause}", f"sum(cents) {over_clause}"))} AS smart_weighted_score"""


REPLY_JSON = as_json(json_string(as_json("envelope"), "content[0].text"))
WEIGHTED_SCORE = round2(ratio("sum(points)", "sum(cents)"))
LABEL_COUNTS = """
    count(*) FILTER (sentiment = 'POSITIVE') AS positive,
    count(*) FILTER (sentiment = 'NEUTRAL') AS neutral,
    count(*) FILTER (sentiment = 'NEGATIVE') AS negative"""
REVIEW_COLUMNS = "review_id, product, sentiment, body, reviewer_reputation, verified_purchase, reviewed_at"
ANALYSIS_COLUMNS = "review_id, product, sentiment_score, body, weight, reviewed_at"
ALERT_COLUMNS = """
    product, alert_seq, seq, previous_average, current_average, drop_percentage, severity,
    alerted_at"""

DECODED_CTE = f"""
message_fields AS (
    SELECT *,
        {json_integer("doc", "id")} AS review_id,
        {json_string("doc", "product")} AS product,
        {json_string("doc", "sentiment")} AS sentiment,
        {json_string("doc", "body")} AS body,
        {json_integer("doc", "reviewerReputation", "INTEGER")} AS reputation,
        if(json_type(doc, '$.verifiedPurchase') = 'BOOLEAN',
           (doc ->> '$.verifiedPurchase') = 'true', NULL) AS verified,
        {json_integer("doc", "timestamp")} AS millis
    FROM (SELECT *, {as_json("payload")} AS doc FROM review_messages)
),
decoded AS (
    SELECT *, CASE
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT'
            OR (review_id IS NULL AND {has_json_field("doc", "id")})
            OR (product IS NULL AND {has_json_field("doc", "product")})
            OR (sentiment IS NULL AND {has_json_field("doc", "sentiment")})
            OR (body IS NULL AND {has_json_field("doc", "body")})
            OR (reputation IS NULL AND {has_json_field("doc", "reviewerReputation")})
            OR (verified IS NULL AND {has_json_field("doc", "verifiedPurchase")})
            OR (millis IS NULL AND {has_json_field("doc", "timestamp")})
            OR millis NOT BETWEEN 0 AND 253402300799999 THEN 'malformed'
        WHEN review_id IS NULL OR product IS NULL OR sentiment IS NULL OR body IS NULL
            OR millis IS NULL THEN 'missing_field'
        WHEN product NOT IN (SELECT product FROM products) THEN 'unknown_product'
        WHEN sentiment NOT IN ('POSITIVE', 'NEUTRAL', 'NEGATIVE') THEN 'unknown_sentiment'
    END AS reason
    FROM message_fields
),
valid AS (
    SELECT msg_offset, review_id, product, sentiment, body,
        coalesce(reputation, 0) AS reviewer_reputation,
        coalesce(verified, false) AS verified_purchase,
        make_timestamptz(millis * 1000) AS reviewed_at,
        to_timestamp(floor(epoch_us(received_at) / 30000000) * 30) AS window_start,
        {round2("if(verified_purchase, 1.5, 0.5) * (1 + 0.1 * reviewer_reputation)")} AS weight
    FROM decoded WHERE reason IS NULL
),
last_valid AS (
    SELECT * FROM valid QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY review_id)
)"""

MERGED_CTE = f"""
merged AS (
    SELECT {REVIEW_COLUMNS} FROM last_valid
    UNION ALL SELECT {REVIEW_COLUMNS} FROM reviews ANTI JOIN last_valid USING (review_id)
)"""


def build_entries_cte(replies_table: str) -> str:
    return f"""
readable AS (
    SELECT *, json_extract(doc, '$[*]') AS items
    FROM (SELECT *, {REPLY_JSON} AS doc FROM {replies_table}) WHERE json_type(doc) = 'ARRAY'
),
entries AS (
    SELECT call_id, entry_no::INTEGER AS entry_no, window_start,
        {json_integer("item", "id")} AS review_id,
        {json_string("item", "product")} AS product,
        {json_integer("item", "sentimentScore", "INTEGER")} AS sentiment_score
    FROM (
        SELECT call_id, window_start, unnest(items) AS item,
            generate_subscripts(items, 1) AS entry_no
        FROM readable
    )
)"""


ENTRIES_CTE = build_entries_cte("scoring_replies")

ANSWERS_CTE = """
first_valid AS (
    SELECT * FROM valid
    QUALIFY msg_offset = min(msg_offset) OVER (PARTITION BY window_start, review_id)
),
answers AS (
    SELECT e.*, v.body, coalesce(v.weight, 1.0) AS weight, v.reviewed_at, CASE
        WHEN v.msg_offset IS NULL THEN 'unknown_id'
        WHEN e.product IS NULL OR e.product NOT IN (SELECT product FROM products)
            THEN 'unknown_product'
        WHEN e.sentiment_score IS NULL OR e.sentiment_score NOT BETWEEN 1 AND 100 THEN 'bad_score'
        ELSE 'accepted'
    END AS status
    FROM entries e LEFT JOIN first_valid v
        ON v.window_start = e.window_start AND v.review_id = e.review_id
)"""

LOG_CTE = """
log AS (
    SELECT *, round(weight * 100)::BIGINT AS cents, sentiment_score * cents AS points
    FROM scored_reviews
    WHERE product IS NOT NULL AND body IS NOT NULL AND reviewed_at IS NOT NULL
)"""

LOG_FROM_ANSWERS_CTE = """
log AS (
    SELECT *, row_number() OVER (ORDER BY call_id, entry_no) AS seq,
        round(weight * 100)::BIGINT AS cents, sentiment_score * cents AS points
    FROM answers WHERE status = 'accepted'
)"""

ANALYSIS_CTE = """
analysis AS (SELECT * FROM log QUALIFY seq = max(seq) OVER (PARTITION BY review_id))"""

HISTORY_CTE = f"""
history AS (
    SELECT seq, product, {figures("OVER (PARTITION BY product ORDER BY seq)")}, reviewed_at FROM log
),
newest AS (
    SELECT * FROM history QUALIFY reviewed_at = max(reviewed_at) OVER (PARTITION BY product)
)"""

ALERT_TABLE_CTE = """
alert_table AS (
    SELECT product, previous_average, current_average, drop_percentage, severity, summary,
        first_value(alerted_at) OVER (PARTITION BY product ORDER BY event_seq) AS first_detected,
        alerted_at
    FROM alert_events
    QUALIFY row_number() OVER (PARTITION BY product ORDER BY event_seq DESC) = 1
)"""

NUMBERED_CTE = f"""
numbered AS MATERIALIZED (
    SELECT *, row_number() OVER arrival AS n,
        sum(points) OVER arrival AS points_so_far, sum(cents) OVER arrival AS cents_so_far,
        {ratio("sum(points) OVER latest", "sum(cents) OVER latest")} AS window_mean
    FROM log
    WINDOW arrival AS (PARTITION BY product ORDER BY seq),
        latest AS (PARTITION BY product ORDER BY seq ROWS 14 PRECEDING)
)"""


def checks(thresholds: str = "[20]") -> str:
    """Build the drop detector CTEs: one row per check, advancing 1 review, or 16 after an alert."""
    baseline = ratio("c.base_points", "c.base_cents")
    return f"""
checks AS (
    SELECT unnest({thresholds}) AS threshold, product, n, 75::BIGINT AS next_n,
        points_so_far AS base_points, cents_so_far AS base_cents,
        NULL::DOUBLE AS baseline, NULL::DOUBLE AS fall, false AS alerted
    FROM numbered WHERE n = 60
    UNION ALL
    SELECT threshold, product, n, n + if(raises, 16, 1),
        base_points + if(raises, 0, points), base_cents + if(raises, 0, cents), b, found, raises
    FROM (
        SELECT c.threshold, r.product, r.n, r.points, r.cents, c.base_points, c.base_cents,
            {baseline} AS b, {round2("(b - r.window_mean) / nullif(b, 0) * 100")} AS found,
            coalesce(found >= c.threshold, false) AS raises
        FROM checks c JOIN numbered r ON r.product = c.product AND r.n = c.next_n
    )
),
alerts AS (
    SELECT threshold, product, n, seq, baseline,
        row_number() OVER (PARTITION BY threshold, product ORDER BY n) AS alert_seq,
        {round2("baseline")} AS previous_average, {round2("window_mean")} AS current_average,
        fall AS drop_percentage, {severity("fall")} AS severity, reviewed_at AS alerted_at
    FROM checks JOIN numbered USING (product, n) WHERE alerted
)"""


SUMMARISED_CTE = f"""
recorded AS (
    SELECT product, request_no AS alert_seq,
        arg_min(coalesce({json_string("doc", "summary")}, ''), reply_id) AS answer
    FROM (SELECT *, {REPLY_JSON} AS doc FROM summary_replies)
    WHERE json_type(doc) = 'OBJECT' GROUP BY ALL
),
summarised AS (SELECT * FROM alerts LEFT JOIN recorded USING (product, alert_seq)),
last_alerts AS (
    SELECT product, previous_average, current_average, drop_percentage, severity,
        coalesce(answer, 'LLM summary failed') AS summary,
        first_value(alerted_at) OVER (PARTITION BY product ORDER BY alert_seq) AS first_detected,
        alerted_at
    FROM summarised QUALIFY alert_seq = max(alert_seq) OVER (PARTITION BY product)
)"""
