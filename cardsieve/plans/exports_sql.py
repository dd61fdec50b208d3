"""DuckDB reference SQL for the CSV queries."""

from cardsieve.plans.inputs_sql import (
    CSV_DATA_LINES,
    CSV_FIELDS,
    CSV_NUMBER_PATTERN,
    PARSED_LINES,
    TXN_SELECT_LIST,
)

CSV_INGEST = f"SELECT * FROM {PARSED_LINES}"

CSV_SCAN = f"SELECT {TXN_SELECT_LIST} FROM {PARSED_LINES} WHERE status = 'good'"

CSV_SCHEMA_INFER = f"""
WITH header AS (
    SELECT file_id, generate_subscripts(fields, 1)::INTEGER AS column_no, unnest(fields) AS column_name
    FROM {CSV_FIELDS} WHERE line_no = 1
), cells AS (
    SELECT header.*, line_no, nullif(fields[column_no], '') AS field
    FROM header LEFT JOIN {CSV_DATA_LINES} data_lines USING (file_id)
)
SELECT file_id, column_no, column_name, starts_with(column_name, 'V') AS is_feature,
       CASE WHEN bool_and(regexp_full_match(field, ' *[+-]?[0-9]+ *')) THEN 'integer'
            WHEN bool_and(regexp_full_match(field, '{CSV_NUMBER_PATTERN}')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(line_no) - count(field) AS empty_values
FROM cells GROUP BY file_id, column_no, column_name
"""
