"""DuckDB SQL equivalents of the unseeded queries in ``plaudit.queries.datasets``."""

from plaudit.queries.common_sql import (
    REPLY_JSON,
    json_integer,
    json_string,
    build_query,
)

_RANGES_CTE = """
shares AS (
    SELECT plan_id, mix_no::INTEGER AS mix_no, mix.product AS product, n,
        greatest(0, (n * mix.positive_pct + 50) // 100) AS positive,
        greatest(0, (n * mix.neutral_pct + 50) // 100) AS neutral
    FROM (
        SELECT plan_id, review_count::BIGINT // nullif(len(mixes), 0) AS n,
            unnest(mixes) AS mix, generate_subscripts(mixes, 1) AS mix_no
        FROM dataset_plans WHERE review_count >= 0
    )
    QUALIFY bool_and(
        mix.product IS NOT NULL AND mix.positive_pct IS NOT NULL
        AND mix.neutral_pct IS NOT NULL AND mix.negative_pct IS NOT NULL
    ) OVER (PARTITION BY plan_id)
),
ranges AS (
    SELECT plan_id, mix_no, sentiment, product, quota,
        (sum(quota) OVER in_plan - quota + 1)::BIGINT AS first_id,
        (sum(quota) OVER in_plan)::BIGINT AS last_id
    FROM (
        SELECT *, unnest([1, 2, 3]) AS label_no,
            unnest(['POSITIVE', 'NEUTRAL', 'NEGATIVE']) AS sentiment,
            unnest([positive, neutral, greatest(0, n - positive - neutral)]) AS quota
        FROM shares
    )
    WHERE quota > 0 WINDOW in_plan AS (PARTITION BY plan_id ORDER BY mix_no, label_no)
)"""

QUOTA_ID_RANGES = build_query(_RANGES_CTE, "SELECT * FROM ranges")

LABEL_MIX_AUDIT = build_query(
    _RANGES_CTE,
    f"""
    items AS (
        SELECT plan_id, unnest(json_extract(arg_min(doc, reply_id), '$[*]')) AS item
        FROM (SELECT *, {REPLY_JSON} AS doc FROM dataset_replies)
        WHERE json_type(doc) = 'ARRAY' GROUP BY plan_id
    )""",
    f"""
    texts AS (
        SELECT plan_id, {json_integer("item", "id")} AS id, {json_string("item", "body")} AS body,
            {json_string("item", "product")} AS product,
            {json_string("item", "sentiment")} AS sentiment
        FROM items
    )""",
    """
    SELECT r.plan_id, r.mix_no, r.sentiment, r.product, r.quota, count(DISTINCT id) AS delivered,
        count(DISTINCT id) FILTER (
            t.product = r.product AND t.sentiment = r.sentiment AND body IS NOT NULL
        ) AS matching,
        r.quota - delivered AS missing
    FROM ranges r LEFT JOIN texts t ON t.plan_id = r.plan_id AND id BETWEEN first_id AND last_id
    GROUP BY r.plan_id, r.mix_no, r.sentiment, r.product, r.quota""",
)
