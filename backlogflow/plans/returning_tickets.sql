WITH RECURSIVE dated AS (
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
tq AS (SELECT DISTINCT ticket_ref IS NULL AS tnull, COALESCE(ticket_ref, '') AS tkey, ticket_ref, snapshot_date AS d FROM r),
tp AS (SELECT tq.*, pred.p FROM tq JOIN pred ON pred.d = tq.d),
walk(tnull, tkey, d, cur) AS (
  SELECT tnull, tkey, d, d FROM tp
  UNION ALL
  SELECT w.tnull, w.tkey, w.d, back.d
  FROM walk w
  JOIN tp here ON here.tnull = w.tnull AND here.tkey = w.tkey AND here.d = w.cur
  JOIN tp back ON back.tnull = w.tnull AND back.tkey = w.tkey AND back.d = here.p
),
roots AS (SELECT tnull, tkey, d, min(cur) AS episode_start FROM walk GROUP BY ALL),
episodes AS (
  SELECT tnull, tkey, episode_start, max(d) AS episode_end, count(*) AS dates_present
  FROM roots GROUP BY ALL
)
SELECT CASE WHEN tnull THEN NULL ELSE tkey END AS ticket_ref, CAST(count(*) AS BIGINT) AS episodes,
  min(episode_start) AS first_seen, max(episode_end) AS last_seen
FROM episodes GROUP BY tnull, tkey HAVING count(*) >= 2
