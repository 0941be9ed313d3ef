"""DuckDB SQL for inferring the schema of CSV exports."""

# One row per field of each data line, with its column name from the header and its parsed numeric value.
FIELD_CTES = r"""
numbered AS (
    SELECT file_name, line_text, row_number() OVER (PARTITION BY file_name ORDER BY line_id) - 2 AS row_no
    FROM wine_csv_lines WHERE regexp_matches(line_text, '[^[:space:]]')),
split AS MATERIALIZED (
    SELECT file_name, row_no,
           [regexp_replace(field, '^[[:space:]]+|[[:space:]]+$', '', 'g') FOR field IN string_split(
               CASE WHEN row_no = -1 THEN regexp_replace(line_text, '^\x{FEFF}', '') ELSE line_text END, ',')] AS fields
    FROM numbered),
headers AS (
    SELECT file_name, len(fields) AS width, unnest(fields) AS column_name, generate_subscripts(fields, 1) AS column_no
    FROM split WHERE row_no = -1),
cells AS MATERIALIZED (
    SELECT *, field IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL') AS is_gap,
           CASE WHEN regexp_full_match(field, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(try_cast(field AS DOUBLE)) THEN try_cast(field AS DOUBLE) END AS number
    FROM (SELECT file_name, row_no, len(fields) AS width, unnest(fields) AS field,
                 generate_subscripts(fields, 1) AS column_no
          FROM split WHERE row_no >= 0)
    JOIN headers USING (file_name, width, column_no))"""

CSV_TYPE_INFERENCE = f"""
WITH {FIELD_CTES}
SELECT file_name, column_no::INT AS column_no, column_name,
       count(*) FILTER (NOT is_gap) AS present_values, count(*) FILTER (is_gap) AS null_values,
       CASE WHEN present_values = 0 THEN 'empty'
            WHEN bool_and(is_gap OR regexp_full_match(field, '[+-]?[0-9]+') AND try_cast(field AS BIGINT) IS NOT NULL)
                THEN 'bigint'
            WHEN bool_and(is_gap OR number IS NOT NULL) THEN 'double' ELSE 'string' END AS inferred_type
FROM headers LEFT JOIN cells USING (file_name, column_no, column_name)
GROUP BY file_name, headers.column_no, column_name"""
