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
te AS (SELECT DISTINCT snapshot_date AS d, ticket_ref AS k, exception AS e FROM r),
cur AS (
  SELECT pred.d, te.e, EXISTS (SELECT 1 FROM t WHERE t.d = pred.p AND t.k IS NOT DISTINCT FROM te.k) AS other,
    EXISTS (SELECT 1 FROM te x WHERE x.d = pred.p AND x.k IS NOT DISTINCT FROM te.k AND x.e IS NOT DISTINCT FROM te.e) AS same, 1 AS side
  FROM pred JOIN te ON te.d = pred.d
),
prev AS (
  SELECT pred.d, te.e, EXISTS (SELECT 1 FROM t WHERE t.d = pred.d AND t.k IS NOT DISTINCT FROM te.k) AS other,
    EXISTS (SELECT 1 FROM te x WHERE x.d = pred.d AND x.k IS NOT DISTINCT FROM te.k AND x.e IS NOT DISTINCT FROM te.e) AS same, -1 AS side
  FROM pred JOIN te ON te.d = pred.p
)
SELECT d AS snapshot_date, e AS exception, count(*) FILTER (side = 1) AS open_count,
  count(*) FILTER (side = 1 AND NOT other) AS new_count, count(*) FILTER (side = -1 AND NOT other) AS treated_count,
  count(*) FILTER (side = 1 AND other AND NOT same) AS moved_in, count(*) FILTER (side = -1 AND other AND NOT same) AS moved_out,
  CAST(sum(side) AS BIGINT) AS net_change
FROM (SELECT * FROM cur UNION ALL SELECT * FROM prev) GROUP BY d, e
