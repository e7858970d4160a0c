WITH dated AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(date_cell, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
        THEN CAST(try_strptime(substr(date_cell, 1, 10), '%Y-%m-%d') AS DATE)
      WHEN regexp_full_match(date_cell, '\d{2}/\d{2}/\d{4}')
        THEN CAST(try_strptime(date_cell, '%d/%m/%Y') AS DATE)
    END AS snapshot_date
  FROM snapshot_rows
),
r AS (SELECT * FROM dated WHERE snapshot_date IS NOT NULL)
SELECT 'extract_file' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(extract_file) AS BIGINT) AS nulls, CAST(count(DISTINCT extract_file) AS BIGINT) AS distinct_values FROM snapshot_rows
UNION ALL
SELECT 'sheet_row' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(sheet_row) AS BIGINT) AS nulls, CAST(count(DISTINCT sheet_row) AS BIGINT) AS distinct_values FROM snapshot_rows
UNION ALL
SELECT 'loaded_at' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(loaded_at) AS BIGINT) AS nulls, CAST(count(DISTINCT loaded_at) AS BIGINT) AS distinct_values FROM snapshot_rows
UNION ALL
SELECT 'date_cell' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(date_cell) AS BIGINT) AS nulls, CAST(count(DISTINCT date_cell) AS BIGINT) AS distinct_values FROM snapshot_rows
UNION ALL
SELECT 'ticket_ref' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(ticket_ref) AS BIGINT) AS nulls, CAST(count(DISTINCT ticket_ref) AS BIGINT) AS distinct_values FROM snapshot_rows
UNION ALL
SELECT 'exception' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(exception) AS BIGINT) AS nulls, CAST(count(DISTINCT exception) AS BIGINT) AS distinct_values FROM snapshot_rows
UNION ALL
SELECT 'opened_at' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(opened_at) AS BIGINT) AS nulls, CAST(count(DISTINCT opened_at) AS BIGINT) AS distinct_values FROM snapshot_rows
UNION ALL
SELECT 'updated_at' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(updated_at) AS BIGINT) AS nulls, CAST(count(DISTINCT updated_at) AS BIGINT) AS distinct_values FROM snapshot_rows
UNION ALL
SELECT 'summary' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(summary) AS BIGINT) AS nulls, CAST(count(DISTINCT summary) AS BIGINT) AS distinct_values FROM snapshot_rows
UNION ALL
SELECT 'assignee_group' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(assignee_group) AS BIGINT) AS nulls, CAST(count(DISTINCT assignee_group) AS BIGINT) AS distinct_values FROM snapshot_rows
UNION ALL
SELECT 'priority' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(priority) AS BIGINT) AS nulls, CAST(count(DISTINCT priority) AS BIGINT) AS distinct_values FROM snapshot_rows
UNION ALL
SELECT 'comment' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(comment) AS BIGINT) AS nulls, CAST(count(DISTINCT comment) AS BIGINT) AS distinct_values FROM snapshot_rows
