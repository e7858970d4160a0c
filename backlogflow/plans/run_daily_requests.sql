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
req AS (
  SELECT q.request_id, q.day, q.previous_day AS given,
    CASE WHEN q.day IS NULL THEN NULL ELSE COALESCE(o.previous_day, CAST(q.day - INTERVAL 1 DAY AS DATE)) END AS rule
  FROM analysis_requests q LEFT JOIN calendar_overrides o ON o.day = q.day
  WHERE lower(q.kind) = 'daily'
),
res AS (
  SELECT request_id, day, COALESCE(given, rule) AS p, given IS NOT NULL AND given IS DISTINCT FROM rule AS overridden,
    (SELECT count(*) FROM r WHERE snapshot_date = req.day OR snapshot_date = COALESCE(req.given, req.rule)) AS n
  FROM req
)
SELECT request_id, day, p AS previous_day,
  CAST(CASE WHEN day IS NULL OR n = 0 THEN NULL ELSE (SELECT count(*) FROM (
      SELECT ticket_ref FROM r WHERE snapshot_date = res.p EXCEPT SELECT ticket_ref FROM r WHERE snapshot_date = res.day)) END AS BIGINT) AS treated_count,
  CAST(CASE WHEN day IS NULL OR n = 0 THEN NULL ELSE (SELECT count(*) FROM (
      SELECT ticket_ref FROM r WHERE snapshot_date = res.day EXCEPT SELECT ticket_ref FROM r WHERE snapshot_date = res.p)) END AS BIGINT) AS new_count,
  CAST(CASE WHEN day IS NULL OR n = 0 THEN NULL ELSE (SELECT count(*) FROM (
      SELECT DISTINCT ticket_ref FROM r WHERE snapshot_date = res.day)) END AS BIGINT) AS ticket_count,
  CASE WHEN day IS NULL OR n = 0 THEN 'empty' ELSE 'ok' END AS status,
  overridden
FROM res
