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
r AS (SELECT * FROM dated WHERE snapshot_date IS NOT NULL),
latest AS (SELECT extract_file, max(loaded_at) AS loaded_at FROM snapshot_rows GROUP BY 1)
SELECT DISTINCT d.extract_file, d.sheet_row, d.loaded_at, d.snapshot_date, d.ticket_ref, d.exception, d.opened_at,
  d.updated_at, d.summary, d.assignee_group, d.priority, d.comment
FROM dated d JOIN latest l ON l.extract_file = d.extract_file AND l.loaded_at = d.loaded_at
WHERE d.snapshot_date IS NOT NULL
