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
gap AS (
  SELECT d, p, (SELECT max(x.d) FROM days x WHERE x.d < pred.d) AS q FROM pred WHERE NOT EXISTS (SELECT 1 FROM days x WHERE x.d = pred.p)
)
SELECT d AS day, p AS current_previous_day, q AS previous_day, (SELECT count(*) FROM t WHERE t.d = gap.d) AS ticket_count,
  (SELECT count(*) FROM t WHERE t.d = gap.d AND NOT EXISTS (SELECT 1 FROM t o WHERE o.d = gap.q AND o.k IS NOT DISTINCT FROM t.k)) AS new_count,
  (SELECT count(*) FROM t WHERE t.d = gap.q AND NOT EXISTS (SELECT 1 FROM t o WHERE o.d = gap.d AND o.k IS NOT DISTINCT FROM t.k)) AS treated_count
FROM gap WHERE q IS NOT NULL
