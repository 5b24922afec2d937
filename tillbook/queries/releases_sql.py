"""DuckDB reference queries for :mod:`tillbook.queries.releases`."""

from tillbook.queries.shared_sql import (
    ATTEMPTS_CTE,
    leading_date,
    released_cells_cte,
    yearly_growth,
)

SURVEY_LAND_DOWNLOADS = f"""
WITH {ATTEMPTS_CTE}, tried AS (
    SELECT ingest_date, category, count(*) AS attempts, last(error ORDER BY fetch_id) AS last_error
    FROM attempts GROUP BY ALL
)
SELECT ingest_date, category, if(file_key IS NULL, 'failed', 'ok') AS status, attempts, file_key,
       strlen(body) AS byte_count, CASE WHEN file_key IS NULL THEN coalesce(last_error, 'empty body') END AS error
FROM tried LEFT JOIN landed USING (ingest_date, category)
"""

INGEST_MANIFEST = f"SELECT * REPLACE (if(status = 'ok', 'dry_run', status) AS status) FROM ({SURVEY_LAND_DOWNLOADS})"

SURVEY_SOURCE_FRESHNESS = f"""
WITH {ATTEMPTS_CTE}, compared AS (
    SELECT *, good AND body IS DISTINCT FROM lag(body) OVER (PARTITION BY category, good ORDER BY fetch_id) AS changed,
           bool_or(good) OVER (PARTITION BY category ORDER BY fetch_id DESC) AS recovered
    FROM attempts
)
SELECT category, count(*) AS attempts, count(*) FILTER (NOT good) AS failures,
       count(*) FILTER (NOT recovered) AS failing_streak,
       arg_max(ingest_date, fetch_id) FILTER (good) AS last_good_date,
       arg_max(ingest_date, fetch_id) FILTER (changed) AS last_change_date
FROM compared GROUP BY category
"""

CRAWL_LANDING_FOLDER = f"""
WITH located AS (
    SELECT *, regexp_extract(file_path, '/ingest_date=([0-9-]{{10}})/([^/]+)$', ['day', 'name']) AS part
    FROM landing_lines
), named AS (
    SELECT *, {leading_date("part.day")} AS ingest_date, part.name LIKE '_%.csv' OR part.name LIKE '_%.txt' AS is_data
    FROM located
)
SELECT ingest_date, count(DISTINCT file_path) FILTER (is_data) AS data_files,
       count(DISTINCT file_path) FILTER (NOT is_data) AS other_files,
       count(DISTINCT left(part.name, -4)) FILTER (is_data) AS categories, count(*) FILTER (is_data) AS line_count,
       sum(if(is_data, strlen(line) + 1, 0))::BIGINT AS byte_count
FROM named WHERE ingest_date IS NOT NULL GROUP BY 1
"""

SURVEY_WIDE_PARSE = f"""
WITH {released_cells_cte()}
SELECT file_path, line_no, ingest_date, category, year,
       {", ".join(f"tokens[{month + 1}] AS m{month:02d}" for month in range(1, 13))}
FROM year_lines WHERE len(tokens) >= 13
"""

SURVEY_UNPIVOT_VALIDATE = f"""
WITH {released_cells_cte()}
SELECT file_path, line_no, month, category, year, sales,
       CASE WHEN year NOT BETWEEN 1992 AND 2030 THEN 'bad_year' WHEN sales IS NULL THEN 'not_a_number'
            WHEN sales <= 1000 THEN 'too_small' WHEN sales >= 10000000 THEN 'too_large'
            WHEN len(tokens) < 13 THEN 'short_year' ELSE 'ok' END AS verdict
FROM cells
"""

SURVEY_CURATE = (
    f"WITH {released_cells_cte()} SELECT * EXCLUDE (ingest_date) FROM curated"
)

SURVEY_CURATE_SHORT_YEARS = f"WITH {released_cells_cte(min_months=1)} SELECT * EXCLUDE (ingest_date) FROM curated"

SURVEY_MERGE_INGEST_DATE = f"""
WITH {released_cells_cte()}, fresh AS (
    SELECT category, sales, make_date(year, month, 1)::VARCHAR AS date, year, month
    FROM releases WHERE ingest_date = DATE '2026-01-15'
)
SELECT * FROM monthly_figures ANTI JOIN fresh USING (category, year, month) UNION ALL SELECT * FROM fresh
"""

SURVEY_DAILY_RUN = f"""
WITH {ATTEMPTS_CTE}, all_lines AS (
    SELECT file_path, line FROM landing_lines ANTI JOIN landed ON file_path = file_key
    UNION ALL SELECT * FROM landed_lines
), {released_cells_cte("all_lines")}, {yearly_growth("curated")}
SELECT * FROM yearly_growth
"""

SURVEY_REVISION_HISTORY = f"""
WITH {released_cells_cte()}, changes AS (
    SELECT * FROM releases
    QUALIFY sales IS DISTINCT FROM lag(sales) OVER (PARTITION BY category, year, month ORDER BY ingest_date)
)
SELECT category, year, month, (row_number() OVER figure)::INT AS version, sales, ingest_date AS valid_from,
       lead(ingest_date) OVER figure AS valid_to
FROM changes WINDOW figure AS (PARTITION BY category, year, month ORDER BY ingest_date)
"""

SURVEY_FIGURES_AS_OF = f"""
WITH {released_cells_cte()}, known AS (
    SELECT *, sales IS DISTINCT FROM lag(sales) OVER (PARTITION BY category, year, month ORDER BY ingest_date) AS is_new
    FROM releases WHERE ingest_date <= DATE '2025-12-31'
)
SELECT category, arg_max(sales, ingest_date) AS sales, make_date(year, month, 1)::VARCHAR AS date, year, month,
       count_if(is_new)::INT AS version
FROM known GROUP BY category, year, month
"""

SURVEY_RELEASE_DIFF = f"""
WITH {released_cells_cte()}, days AS (
    SELECT *, lag(ingest_date) OVER (PARTITION BY category ORDER BY ingest_date) AS previous_date
    FROM (SELECT DISTINCT category, ingest_date FROM releases)
), earlier AS (
    SELECT d.category, d.ingest_date, year, month, sales AS old
    FROM days d JOIN releases r ON r.category = d.category AND r.ingest_date = d.previous_date
)
SELECT category, ingest_date, previous_date, count(*) FILTER (old IS NULL) AS added,
       count(*) FILTER (sales IS NULL) AS withdrawn, count(*) FILTER (sales <> old) AS revised,
       count(*) FILTER (sales = old) AS unchanged, nullif(max(abs(sales - old)), 0) AS largest_revision
FROM (SELECT * FROM releases FULL JOIN earlier USING (category, ingest_date, year, month))
JOIN days USING (category, ingest_date) GROUP BY ALL
"""
