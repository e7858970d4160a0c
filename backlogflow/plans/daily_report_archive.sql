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
days AS (SELECT DISTINCT snapshot_date AS d FROM r),
pred AS (
  SELECT days.d, COALESCE(o.previous_day, CAST(days.d - INTERVAL 1 DAY AS DATE)) AS p
  FROM days LEFT JOIN calendar_overrides o ON o.day = days.d
),
t AS (SELECT DISTINCT snapshot_date AS d, ticket_ref AS k FROM r),
found AS (
  SELECT pred.d AS report_date, 'new' AS change, r.* FROM pred JOIN r ON r.snapshot_date = pred.d
  WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.d = pred.p AND t.k IS NOT DISTINCT FROM r.ticket_ref)
  UNION ALL
  SELECT pred.d, 'treated', r.* FROM pred JOIN r ON r.snapshot_date = pred.p
  WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.d = pred.d AND t.k IS NOT DISTINCT FROM r.ticket_ref)
)
SELECT report_date, change, snapshot_date, ticket_ref, exception,
  CASE WHEN exception IS NOT NULL THEN count(*) OVER (PARTITION BY report_date, change, exception) END AS occurrences,
  opened_at, updated_at, summary, assignee_group, priority, comment, extract_file, sheet_row, loaded_at
FROM found
