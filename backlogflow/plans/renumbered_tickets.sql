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
t AS (SELECT DISTINCT snapshot_date AS d, ticket_ref AS k FROM r WHERE ticket_ref IS NOT NULL)
SELECT DISTINCT pred.d AS snapshot_date, o.ticket_ref AS old_ref, n.ticket_ref AS new_ref, lower(trim(o.ticket_ref)) = lower(trim(n.ticket_ref)) AS spelling_only
FROM pred JOIN r o ON o.snapshot_date = pred.p JOIN r n ON n.snapshot_date = pred.d AND n.opened_at = o.opened_at AND n.summary = o.summary
WHERE o.ticket_ref IS NOT NULL AND n.ticket_ref IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM t WHERE t.d = pred.d AND t.k = o.ticket_ref) AND NOT EXISTS (SELECT 1 FROM t WHERE t.d = pred.p AND t.k = n.ticket_ref)
