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
flow AS (
  SELECT pred.d AS snapshot_date,
    (SELECT count(*) FROM (SELECT ticket_ref FROM r WHERE snapshot_date = pred.p
                           EXCEPT SELECT ticket_ref FROM r WHERE snapshot_date = pred.d)) AS treated_count,
    (SELECT count(*) FROM (SELECT ticket_ref FROM r WHERE snapshot_date = pred.d
                           EXCEPT SELECT ticket_ref FROM r WHERE snapshot_date = pred.p)) AS new_count,
    (SELECT count(*) FROM (SELECT DISTINCT ticket_ref FROM r WHERE snapshot_date = pred.d)) AS ticket_count
  FROM pred
),
s AS (
  SELECT *, lead(treated_count) OVER w AS next_treated, lead(new_count) OVER w AS next_new,
         lead(snapshot_date) OVER w AS next_date, count(*) OVER () AS n
  FROM flow WINDOW w AS (ORDER BY snapshot_date)
)
SELECT snapshot_date,
  CAST(CASE WHEN n = 1 THEN treated_count ELSE next_treated END AS BIGINT) AS treated_count,
  CAST(CASE WHEN n = 1 THEN new_count ELSE next_new END AS BIGINT) AS new_count,
  CAST(ticket_count AS BIGINT) AS ticket_count
FROM s WHERE n = 1 OR next_date IS NOT NULL
