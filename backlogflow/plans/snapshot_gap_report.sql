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
gaps AS (
  SELECT CAST(g.day AS DATE) AS missing_date
  FROM (SELECT min(d) AS lo, max(d) AS hi FROM days) b,
       generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(day)
  WHERE CAST(g.day AS DATE) > b.lo AND CAST(g.day AS DATE) < b.hi
    AND CAST(g.day AS DATE) NOT IN (SELECT d FROM days)
)
SELECT missing_date,
  EXISTS (SELECT 1 FROM calendar_overrides o
          WHERE o.previous_day < gaps.missing_date AND o.day > gaps.missing_date
            AND o.day IN (SELECT d FROM days)) AS bridged
FROM gaps
