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
  SELECT q.queue, days.m,
    (SELECT max(f.m) FROM files f WHERE f.queue = q.queue AND f.m < days.m) AS before,
    (SELECT min(f.m) FROM files f WHERE f.queue = q.queue AND f.m > days.m) AS after
  FROM (SELECT DISTINCT queue FROM files) q CROSS JOIN (SELECT DISTINCT m FROM files) days
  WHERE NOT EXISTS (SELECT 1 FROM files f WHERE f.queue = q.queue AND f.m = days.m)
),
listed AS (SELECT DISTINCT split_part(extract_file, '/', 1) AS queue, CAST(strptime(regexp_extract(extract_file, 'backlog_(\d{8})', 1), '%Y%m%d') AS DATE) AS m, ticket_ref FROM snapshot_rows),
open AS (
  SELECT snapshot_date AS d, ticket_ref AS k, true AS seen FROM r
  UNION ALL
  SELECT x.m, a.ticket_ref, false FROM missing x JOIN listed a ON a.queue = x.queue AND a.m = x.before
  JOIN listed b ON b.queue = x.queue AND b.m = x.after AND b.ticket_ref IS NOT DISTINCT FROM a.ticket_ref
),
t AS (SELECT d, k, bool_or(seen) AS seen FROM open GROUP BY d, k),
dates AS (
  SELECT x.d, COALESCE(o.previous_day, CAST(x.d - INTERVAL 1 DAY AS DATE)) AS p FROM (SELECT DISTINCT d FROM t) x LEFT JOIN calendar_overrides o ON o.day = x.d
)
SELECT d AS snapshot_date,
  (SELECT count(*) FROM t WHERE t.d = dates.p AND NOT EXISTS (SELECT 1 FROM t o WHERE o.d = dates.d AND o.k IS NOT DISTINCT FROM t.k)) AS treated_count,
  (SELECT count(*) FROM t WHERE t.d = dates.d AND NOT EXISTS (SELECT 1 FROM t o WHERE o.d = dates.p AND o.k IS NOT DISTINCT FROM t.k)) AS new_count,
  (SELECT count(*) FROM t WHERE t.d = dates.d) AS ticket_count, (SELECT count(*) FROM t WHERE t.d = dates.d AND NOT seen) AS bridged_count
FROM dates
