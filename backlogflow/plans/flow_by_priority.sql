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
tp AS (SELECT DISTINCT snapshot_date AS d, ticket_ref AS k, upper(priority) AS q FROM r),
c AS (
  SELECT pred.d, tp.q, count(*) AS open, count(*) FILTER (NOT EXISTS (SELECT 1 FROM t WHERE t.d = pred.p AND t.k IS NOT DISTINCT FROM tp.k)) AS fresh
  FROM pred JOIN tp ON tp.d = pred.d GROUP BY 1, 2
),
g AS (
  SELECT pred.d, tp.q, count(*) AS gone FROM pred JOIN tp ON tp.d = pred.p
  WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.d = pred.d AND t.k IS NOT DISTINCT FROM tp.k) GROUP BY 1, 2
)
SELECT COALESCE(c.d, g.d) AS snapshot_date, CASE WHEN c.d IS NULL THEN g.q ELSE c.q END AS priority,
  COALESCE(gone, 0) AS treated_count, COALESCE(fresh, 0) AS new_count, COALESCE(open, 0) AS ticket_count
FROM c FULL OUTER JOIN g ON c.d = g.d AND c.q IS NOT DISTINCT FROM g.q
