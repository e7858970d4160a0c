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
t AS (SELECT snapshot_date, ticket_ref, split_part(extract_file, '/', 1) AS queue, exception, upper(priority) AS priority FROM r WHERE ticket_ref IS NOT NULL)
SELECT snapshot_date, grouping(queue) = 0 AS by_queue, grouping(exception) = 0 AS by_exception, grouping(priority) = 0 AS by_priority,
  queue, exception, priority, count(DISTINCT ticket_ref) AS ticket_count
FROM t GROUP BY GROUPING SETS ((snapshot_date), (snapshot_date, queue), (snapshot_date, exception), (snapshot_date, priority),
  (snapshot_date, queue, exception), (snapshot_date, queue, priority), (snapshot_date, exception, priority),
  (snapshot_date, queue, exception, priority))
