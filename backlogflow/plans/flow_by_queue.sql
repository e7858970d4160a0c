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
rq AS (SELECT split_part(extract_file, '/', 1) AS queue, snapshot_date, ticket_ref FROM r),
qd AS (SELECT DISTINCT queue, snapshot_date AS d FROM rq)
SELECT qd.queue, qd.d AS snapshot_date,
  CAST((SELECT count(*) FROM (SELECT ticket_ref FROM rq WHERE queue = qd.queue AND snapshot_date = pred.p
        EXCEPT SELECT ticket_ref FROM rq WHERE queue = qd.queue AND snapshot_date = qd.d)) AS BIGINT) AS treated_count,
  CAST((SELECT count(*) FROM (SELECT ticket_ref FROM rq WHERE queue = qd.queue AND snapshot_date = qd.d
        EXCEPT SELECT ticket_ref FROM rq WHERE queue = qd.queue AND snapshot_date = pred.p)) AS BIGINT) AS new_count,
  CAST((SELECT count(*) FROM (SELECT DISTINCT ticket_ref FROM rq WHERE queue = qd.queue AND snapshot_date = qd.d)) AS BIGINT) AS ticket_count
FROM qd JOIN pred ON pred.d = qd.d
