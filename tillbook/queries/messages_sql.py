"""DuckDB reference queries for the :mod:`tillbook.queries.messages` queries that have exact results."""

from tillbook.queries.shared_sql import FIGURES_CTE, IS_LATEST_MESSAGE, MESSAGES_CTE

JSON_PARSE_FILTER = f"WITH {MESSAGES_CTE} SELECT topic_partition, msg_offset, year, month, category, sales, date FROM valid"

TOPIC_REPLAY_BACKFILL = f"""
WITH {MESSAGES_CTE}
SELECT category, sales, make_date(year, month, 1)::VARCHAR AS date, year, month FROM valid
WHERE names_series AND year BETWEEN 1992 AND 2030 AND month BETWEEN 1 AND 12 AND sales > 1000 AND sales < 10000000
QUALIFY {IS_LATEST_MESSAGE}
"""

TOPIC_FIELD_DISCOVERY = f"""
WITH {MESSAGES_CTE}, fields AS (
    SELECT topic_partition, msg_offset, produced_at, unnest(json_keys(doc)) AS field_name,
           unnest(json_type(doc, '$.*')) AS type, generate_subscripts(json_keys(doc), 1) AS place
    FROM messages
), last_values AS (
    SELECT * FROM fields QUALIFY place = max(place) OVER (PARTITION BY topic_partition, msg_offset, field_name)
)
SELECT field_name,
       CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_type,
       count(*) AS messages, min(produced_at) AS first_seen, max(produced_at) AS last_seen,
       field_name IN ('year', 'month', 'category', 'sales', 'date') AS declared
FROM last_values GROUP BY ALL
"""

BATCH_STREAM_RECONCILE = f"""
WITH {MESSAGES_CTE}, {FIGURES_CTE}, latest AS (SELECT * FROM valid WHERE names_series QUALIFY {IS_LATEST_MESSAGE})
SELECT category, year, month, latest.sales AS stream_sales, stored.sales AS stored_sales,
       CASE WHEN stored_sales IS NULL THEN 'stream_only' WHEN abs(stream_sales - stored_sales) <= 0.5 THEN 'agree'
            ELSE 'differ' END AS status
FROM latest LEFT JOIN finite_figures stored USING (category, year, month)
"""

FIGURES_WITH_LIVE_UPDATES = f"""
WITH {MESSAGES_CTE}, {FIGURES_CTE}, live AS (
    SELECT category, year, month, sales, 'stream' AS origin FROM valid
    WHERE names_series AND year BETWEEN 1992 AND 2030 AND month BETWEEN 1 AND 12 AND isfinite(sales) AND sales > 0
    QUALIFY {IS_LATEST_MESSAGE}
)
SELECT * FROM live
UNION ALL SELECT category, year, month, sales, 'stored' FROM figures ANTI JOIN live USING (category, year, month)
"""
