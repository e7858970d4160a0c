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
tq AS (SELECT DISTINCT snapshot_date, ticket_ref FROM r),
te AS (SELECT DISTINCT snapshot_date, ticket_ref, exception FROM r),
newt AS (
  SELECT pred.d, c.ticket_ref FROM pred JOIN tq c ON c.snapshot_date = pred.d
  WHERE NOT EXISTS (SELECT 1 FROM tq q WHERE q.snapshot_date = pred.p AND q.ticket_ref IS NOT DISTINCT FROM c.ticket_ref)
),
trt AS (
  SELECT pred.d, pred.p, q.ticket_ref FROM pred JOIN tq q ON q.snapshot_date = pred.p
  WHERE NOT EXISTS (SELECT 1 FROM tq c WHERE c.snapshot_date = pred.d AND c.ticket_ref IS NOT DISTINCT FROM q.ticket_ref)
),
n AS (SELECT newt.d, te.exception, count(*) AS c FROM newt
  JOIN te ON te.snapshot_date = newt.d AND te.ticket_ref IS NOT DISTINCT FROM newt.ticket_ref GROUP BY 1, 2),
t AS (SELECT trt.d, te.exception, count(*) AS c FROM trt
  JOIN te ON te.snapshot_date = trt.p AND te.ticket_ref IS NOT DISTINCT FROM trt.ticket_ref GROUP BY 1, 2)
SELECT COALESCE(n.d, t.d) AS snapshot_date, CASE WHEN n.d IS NULL THEN t.exception ELSE n.exception END AS exception,
  CAST(COALESCE(t.c, 0) AS BIGINT) AS treated_count, CAST(COALESCE(n.c, 0) AS BIGINT) AS new_count
FROM n FULL OUTER JOIN t ON n.d = t.d AND n.exception IS NOT DISTINCT FROM t.exception
