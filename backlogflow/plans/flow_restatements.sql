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
known AS (
  SELECT pred.d, r.snapshot_date = pred.d AS cur, r.ticket_ref, CAST(r.loaded_at AS DATE) <= pred.d + 1 AS early
  FROM pred JOIN r ON r.snapshot_date IN (pred.d, pred.p)
),
tickets AS (
  SELECT d, ticket_ref, bool_or(cur) AS c, bool_or(NOT cur) AS p, bool_or(cur AND early) AS fc, bool_or(NOT cur AND early) AS fp
  FROM known GROUP BY d, ticket_ref
)
SELECT d AS snapshot_date, CASE WHEN bool_or(fc) THEN count(*) FILTER (fc) END AS first_ticket_count,
  CASE WHEN bool_or(fc) THEN count(*) FILTER (fc AND NOT fp) END AS first_new_count,
  CASE WHEN bool_or(fc) THEN count(*) FILTER (fp AND NOT fc) END AS first_treated_count,
  count(*) FILTER (c) AS ticket_count, count(*) FILTER (c AND NOT p) AS new_count, count(*) FILTER (p AND NOT c) AS treated_count
FROM tickets GROUP BY d
