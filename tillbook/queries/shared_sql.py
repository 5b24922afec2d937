"""DuckDB SQL common table expressions and helpers shared by the other ``*_sql`` modules."""


def leading_date(text: str) -> str:
    """Return SQL that parses a leading ISO date from ``text``, or yields NULL if there is no valid one."""
    return f"""CASE WHEN regexp_matches({text}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND NOT starts_with({text}, '0000')
                    THEN try_cast(left({text}, 10) AS DATE) END"""


def decimal_number(text: str) -> str:
    """Return SQL that casts ``text`` to DOUBLE, or yields NULL if it is not a decimal number."""
    return f"""CASE WHEN regexp_full_match({text}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                    THEN try_cast({text} AS DOUBLE) END"""


def whole_number(text: str, data_type: str) -> str:
    """Return SQL that casts ``text`` to ``data_type``, or yields NULL if it is not an integer in that type's range."""
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN try_cast({text} AS {data_type}) END"


def round_total_sql(total: str) -> str:
    """Return SQL that rounds a near-zero total to zero, removing floating-point error left by offsetting sales."""
    return f"CASE WHEN abs({total}) <= 1e-6 THEN 0 ELSE {total} END"


def growth_pct_sql(current: str, previous: str) -> str:
    """Return SQL for percentage growth to two decimals. Scaling before dividing keeps rounding midpoints exact."""
    return f"round(10000 * ({current} - {previous}) / nullif({previous}, 0)) / 100"


def monthly_totals_sql(relation: str) -> str:
    """Return a query that aggregates the sales in ``relation`` by category and month."""
    return f"""
    SELECT category, sum(quantity)::BIGINT AS total_quantity, {round_total_sql("sum(revenue)")} AS total_revenue,
           count(*) AS transaction_count, year, month
    FROM {relation} GROUP BY category, year, month"""


FITS_WAREHOUSE_PREDICATE = "coalesce(strlen(category), 0) <= 64"

SALES_CTE = f"""
sales AS (
    SELECT *, {leading_date("sale_date")} AS sale_day, year(sale_day)::INT AS year, month(sale_day)::INT AS month,
           quantity * unit_price AS revenue, make_timestamp(epoch_us(uploaded_at))::DATE AS upload_date
    FROM sale_transactions
), valued AS (
    SELECT * FROM sales WHERE sale_day IS NOT NULL AND isfinite(revenue)
), purchases AS (
    SELECT * FROM sales WHERE product IS NOT NULL AND quantity > 0 AND isfinite(unit_price) AND unit_price > 0
)"""

LATEST_VERSION_ORDER = """uploaded_at DESC, quantity DESC NULLS LAST, unit_price DESC NULLS LAST,
    sale_date DESC NULLS LAST, category DESC NULLS LAST, product DESC NULLS LAST"""

FIGURES_CTE = """
figures AS (
    SELECT category, year, month, year * 12 + month - 1 AS n, max(sales) AS sales
    FROM monthly_figures
    WHERE category IS NOT NULL AND year BETWEEN 1992 AND 2030 AND month BETWEEN 1 AND 12
      AND isfinite(sales) AND sales > 0
    GROUP BY category, year, month
), finite_figures AS (
    SELECT category, year, month, max(sales) AS sales FROM monthly_figures WHERE isfinite(sales) GROUP BY ALL
)"""

ATTEMPTS_CTE = """
attempts AS (
    SELECT *, coalesce(http_status < 400 AND body <> '', false) AS good FROM survey_downloads
), landed AS (
    SELECT ingest_date, category, arg_max(body, fetch_id) AS body,
           'raw/retail_sales/ingest_date=' || ingest_date || '/' || category || '.csv' AS file_key
    FROM attempts WHERE good GROUP BY ingest_date, category
), landed_lines AS (
    SELECT file_key AS file_path, unnest(string_split(body, chr(10))) AS line FROM landed
)"""

# DuckDB's JSON parser accepts NaN, Infinity and trailing commas, so check for them outside string literals.
MESSAGES_CTE = r"""
texts AS MATERIALIZED (
    SELECT *, try(decode(value)) AS text, coalesce(octet_length(value), 0) AS bytes FROM topic_messages
), documents AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') AND NOT regexp_matches(
                  regexp_replace(text, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[}\]]') THEN text END AS doc
    FROM texts
), messages AS MATERIALIZED (
    SELECT topic_partition, msg_offset, produced_at, value, bytes, doc,
           CASE WHEN json_type(doc, '$.year') LIKE '%BIGINT' THEN try_cast(doc ->> '$.year' AS INT) END AS year,
           CASE WHEN json_type(doc, '$.month') LIKE '%BIGINT' THEN try_cast(doc ->> '$.month' AS INT) END AS month,
           doc ->> '$.category' AS category,
           CASE WHEN json_type(doc, '$.sales') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try_cast(doc ->> '$.sales' AS DOUBLE) END AS sales,
           doc ->> '$.date' AS date,
           json_type(doc, '$.category') = 'VARCHAR' AS names_series
    FROM documents
), valid AS (
    SELECT * FROM messages WHERE year IS NOT NULL AND month IS NOT NULL AND sales IS NOT NULL
)"""

IS_LATEST_MESSAGE = """row_number() OVER (
    PARTITION BY category, year, month ORDER BY produced_at DESC, topic_partition DESC, msg_offset DESC) = 1"""


def released_cells_cte(relation: str = "landing_lines", min_months: int = 12) -> str:
    """Build the ``year_lines``, ``cells``, ``kept``, ``releases`` and ``curated`` CTEs from a relation of raw lines."""
    return rf"""
located AS (
    SELECT *, regexp_extract(file_path, '/ingest_date=([0-9-]{{10}})/([^/]+)[.](csv|txt)$', ['day', 'name']) AS part,
           list_filter(regexp_split_to_array(line, '[ \t\n\v\f\r]'), lambda token: token <> '') AS tokens
    FROM {relation}
), year_lines AS (
    SELECT *, {leading_date("part.day")} AS ingest_date, part.name AS category, try_cast(tokens[1] AS INT) AS year
    FROM located WHERE ingest_date IS NOT NULL AND regexp_full_match(tokens[1], '[0-9]{{4}}')
), cells AS (
    SELECT year_lines.*, m::INT AS month, {decimal_number("tokens[m + 1]")} AS sales
    FROM year_lines JOIN range(1, 13) months(m) ON m < len(tokens)
), kept AS (
    SELECT * FROM cells
    WHERE len(tokens) > {min_months} AND year BETWEEN 1992 AND 2030 AND sales > 1000 AND sales < 10000000
), releases AS (
    SELECT category, year, month, ingest_date, sales FROM kept
    QUALIFY row_number() OVER (PARTITION BY category, year, month, ingest_date ORDER BY file_path DESC, line DESC) = 1
), curated AS (
    SELECT category, arg_max(sales, ingest_date) AS sales, make_date(year, month, 1)::VARCHAR AS date, year, month,
           max(ingest_date) AS ingest_date
    FROM releases GROUP BY category, year, month
)"""


def yearly_growth(relation: str) -> str:
    """Build the ``yearly`` and ``yearly_growth`` CTEs from a relation of monthly figures."""
    return f"""
yearly AS (
    SELECT year, category, sum(sales) AS total FROM {relation} WHERE year IS NOT NULL AND sales IS NOT NULL GROUP BY ALL
), yearly_growth AS (
    SELECT a.year, a.category, a.total AS total_sales, b.total AS prior_year_sales,
           {growth_pct_sql("a.total", "b.total")} AS yoy_growth_pct
    FROM yearly a LEFT JOIN yearly b ON b.category = a.category AND b.year = a.year::BIGINT - 1
)"""
