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
numbered AS (SELECT d, row_number() OVER (ORDER BY d) AS n FROM (SELECT DISTINCT snapshot_date AS d FROM r)),
grid AS (
  SELECT e.exception, numbered.d, numbered.n, count(r.snapshot_date) AS c
  FROM (SELECT DISTINCT exception FROM r WHERE exception IS NOT NULL) e CROSS JOIN numbered
  LEFT JOIN r ON r.exception = e.exception AND r.snapshot_date = numbered.d GROUP BY 1, 2, 3
)
SELECT g.exception, g.d AS snapshot_date, g.c AS occurrences, avg(b.c) AS baseline,
  (g.c - avg(b.c)) / greatest(stddev_pop(b.c), 1) AS score
FROM grid g JOIN grid b ON b.exception = g.exception AND b.n BETWEEN g.n - 14 AND g.n - 1
WHERE g.n > 14 GROUP BY g.exception, g.d, g.c
