"""DuckDB reference SQL for :mod:`tillbook.queries.uploads`."""

from tillbook.queries.shared_sql import (
    FITS_WAREHOUSE_PREDICATE,
    decimal_number,
    leading_date,
    monthly_totals_sql,
    whole_number,
)


def _field_sql(name: str) -> str:
    return f"nullif(fields[list_position(names, '{name}')], '')"


_RECORDS_CTE = f"""
split_lines AS (
    SELECT *, regexp_extract_all(',' || line, ',("(?:""|[^"])*"?[^,]*|[^,]*)', 1) AS written,
           list_transform(written, lambda field: CASE WHEN starts_with(field, '"')
               THEN replace(regexp_extract(field, '^"((?:""|[^"])*)', 1), '""', '"')
                    || regexp_replace(field, '^"(?:""|[^"])*"?', '') ELSE field END) AS fields
    FROM upload_lines
), headers AS (
    SELECT file_path, arg_min(line, line_no) AS header, arg_min(fields, line_no) AS names FROM split_lines GROUP BY 1
), records AS (
    SELECT *, {whole_number(_field_sql("id"), "BIGINT")} AS id, {_field_sql("product")} AS product,
           {_field_sql("category")} AS category, {whole_number(_field_sql("quantity"), "INT")} AS quantity,
           {decimal_number(_field_sql("unit_price"))} AS unit_price, {leading_date(_field_sql("sale_date"))} AS sale_date,
           {whole_number(_field_sql("till_no"), "INT")} AS till_no, {_field_sql("channel")} AS channel,
           {decimal_number(_field_sql("discount_pct"))} AS discount_pct,
           quantity * unit_price AS revenue, year(sale_date)::INT AS year, month(sale_date)::INT AS month
    FROM split_lines JOIN headers USING (file_path) WHERE line NOT IN ('', header)
)"""

UPLOADS_TO_PROCESSED = f"WITH {_RECORDS_CTE} {monthly_totals_sql('records')}"

UPLOADS_TO_DASHBOARD = f"""
WITH {_RECORDS_CTE}, loaded AS (SELECT * FROM records WHERE {FITS_WAREHOUSE_PREDICATE})
SELECT stage, row_count, quantity::BIGINT AS total_quantity, total_revenue FROM (
    SELECT 'records', count(*), sum(quantity), sum(revenue) FROM records
    UNION ALL SELECT 'processed', count(DISTINCT (category, year, month)), sum(quantity), sum(revenue) FROM records
    UNION ALL SELECT 'warehouse', count(DISTINCT (category, year, month)), sum(quantity), sum(revenue) FROM loaded
    UNION ALL SELECT 'staging', count(DISTINCT (category, year, month)), sum(quantity), sum(revenue) FROM loaded
    UNION ALL SELECT 'by_category', count(DISTINCT [category]), sum(quantity), sum(revenue) FROM loaded
    UNION ALL SELECT 'over_time', count(DISTINCT (year, month)), sum(quantity), sum(revenue) FROM loaded
) stages(stage, row_count, quantity, total_revenue)
"""

UPLOADS_UNION_BY_NAME = f"""
WITH {_RECORDS_CTE}
SELECT file_path, line_no, id, product, category, quantity, unit_price, sale_date, till_no, channel, discount_pct
FROM records
"""

UPLOADS_INFER_TYPES = f"""
WITH {_RECORDS_CTE}, header_columns AS (
    SELECT file_path, generate_subscripts(names, 1)::INT AS position, unnest(names) AS column_name FROM headers
), cells AS (
    SELECT file_path, generate_subscripts(fields, 1)::INT AS position, nullif(unnest(fields), '') AS text FROM records
)
SELECT file_path, position, column_name, count(text) AS filled,
       CASE count(text) WHEN 0 THEN 'empty'
            WHEN count({whole_number("text", "INT")}) THEN 'int'
            WHEN count({whole_number("text", "BIGINT")}) THEN 'bigint'
            WHEN count({decimal_number("text")}) THEN 'double'
            WHEN count({leading_date("text")}) FILTER (length(text) = 10) THEN 'date' ELSE 'string' END AS inferred_type
FROM header_columns LEFT JOIN cells USING (file_path, position) GROUP BY file_path, position, column_name
"""

UPLOADS_QUARANTINE = f"""
WITH {_RECORDS_CTE}
SELECT file_path, line_no, line,
       CASE WHEN len(fields) <> len(names) OR regexp_full_match(written[-1], '"(""|[^"])*') THEN 'field_count'
            WHEN id IS NULL THEN 'bad_id' WHEN quantity IS NULL THEN 'bad_quantity'
            WHEN unit_price IS NULL THEN 'bad_price' WHEN sale_date IS NULL THEN 'bad_date' END AS reason
FROM records WHERE reason IS NOT NULL
"""

UPLOADS_DUPLICATE_FILES = f"""
WITH {_RECORDS_CTE}, contents AS (
    SELECT file_path, list(line ORDER BY line) AS content FROM records GROUP BY 1
)
SELECT file_path, coalesce(len(content), 0) AS record_count,
       min(file_path) OVER (PARTITION BY header, content) AS original, original <> file_path AS is_copy
FROM headers LEFT JOIN contents USING (file_path)
"""

CATALOG_SCHEMA_SYNC = f"""
WITH {_RECORDS_CTE}, named AS (
    SELECT DISTINCT file_path, column_name, list_position(string_split(header, ','), column_name) AS place
    FROM (SELECT *, unnest(string_split(header, ',')) AS column_name FROM headers) WHERE column_name <> ''
), seen AS (
    SELECT column_name, min(file_path) AS first_file, max(file_path) AS last_file, count(*) AS files_with,
           arg_min(place, file_path) AS place
    FROM named GROUP BY 1
)
SELECT column_name, row_number() OVER (ORDER BY first_file, place)::INT AS position, first_file, last_file, files_with,
       (SELECT count(*) FROM headers WHERE file_path >= first_file) - files_with AS files_missing,
       last_file < (SELECT max(file_path) FROM headers) AS vanished
FROM seen
"""
