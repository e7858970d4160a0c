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
nw AS (SELECT * FROM r c WHERE c.snapshot_date = DATE '2025-12-16' AND NOT EXISTS (
   SELECT 1 FROM r q WHERE q.snapshot_date = DATE '2025-12-13' AND q.ticket_ref IS NOT DISTINCT FROM c.ticket_ref)),
tr AS (SELECT * FROM r q WHERE q.snapshot_date = DATE '2025-12-13' AND NOT EXISTS (
   SELECT 1 FROM r c WHERE c.snapshot_date = DATE '2025-12-16' AND c.ticket_ref IS NOT DISTINCT FROM q.ticket_ref)),
both_sides AS (SELECT 'new' AS change, * FROM nw UNION ALL SELECT 'treated', * FROM tr)
SELECT change, snapshot_date, ticket_ref, exception,
  CAST(CASE WHEN exception IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY change, exception) END AS BIGINT) AS occurrences,
  extract_file, sheet_row, loaded_at
FROM both_sides
