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
files AS (
  SELECT DISTINCT split_part(extract_file, '/', 1) AS queue, CAST(strptime(regexp_extract(extract_file, 'backlog_(\d{8})', 1), '%Y%m%d') AS DATE) AS m
  FROM snapshot_rows
),
missing AS (
  SELECT q.queue, days.m FROM (SELECT queue, min(m) AS a, max(m) AS b FROM files GROUP BY queue) q
  JOIN (SELECT DISTINCT m FROM files) days ON days.m > q.a AND days.m < q.b
  WHERE NOT EXISTS (SELECT 1 FROM files f WHERE f.queue = q.queue AND f.m = days.m)
),
expected AS (
  SELECT missing.*, COALESCE(o.previous_day, CAST(missing.m - INTERVAL 1 DAY AS DATE)) AS p,
    queue || '/backlog_' || strftime(m, '%Y%m%d') || '.xlsx' AS file
  FROM missing LEFT JOIN calendar_overrides o ON o.day = missing.m
),
gone AS (
  SELECT DISTINCT e.queue, e.m, r.ticket_ref FROM expected e JOIN r ON split_part(r.extract_file, '/', 1) = e.queue AND r.snapshot_date = e.p
  WHERE NOT EXISTS (SELECT 1 FROM r x WHERE x.snapshot_date = e.m AND x.ticket_ref IS NOT DISTINCT FROM r.ticket_ref)
),
lasts AS (SELECT ticket_ref, max(snapshot_date) AS last FROM r GROUP BY ticket_ref)
SELECT e.queue, e.m AS missing_date,
  CASE WHEN NOT EXISTS (SELECT 1 FROM extract_files f WHERE f.extract_file = e.file) THEN 'not delivered'
    WHEN NOT EXISTS (SELECT 1 FROM extract_files f WHERE f.extract_file = e.file AND f.headers IS NOT NULL) THEN 'unreadable'
    ELSE 'no rows' END AS cause,
  (SELECT count(*) FROM gone g WHERE g.queue = e.queue AND g.m = e.m) AS treated_count,
  (SELECT count(*) FROM gone g JOIN lasts l ON l.ticket_ref IS NOT DISTINCT FROM g.ticket_ref
    WHERE g.queue = e.queue AND g.m = e.m AND l.last > e.m) AS returned_count
FROM expected e
