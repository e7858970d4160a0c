WITH opened AS (SELECT * FROM extract_files WHERE headers IS NOT NULL),
expected AS (
  SELECT q.queue, days.m FROM (SELECT DISTINCT queue FROM opened) q JOIN (SELECT DISTINCT file_day AS m FROM opened) days
    ON EXISTS (SELECT 1 FROM opened o WHERE o.queue <> q.queue AND o.file_day = days.m)
    AND EXISTS (SELECT 1 FROM opened o WHERE o.queue = q.queue AND o.file_day < days.m)
),
arrived AS (
  SELECT e.queue, e.m, min(o.delivered_at) AS first_delivered_at
  FROM expected e LEFT JOIN opened o ON o.queue = e.queue AND o.file_day = e.m
  GROUP BY e.queue, e.m
)
SELECT queue, m AS file_day, first_delivered_at, CAST(CAST(first_delivered_at AS DATE) - (m + 1) AS INTEGER) AS days_overdue
FROM arrived
WHERE first_delivered_at IS NULL OR CAST(first_delivered_at AS DATE) > m + 1
