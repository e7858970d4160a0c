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
kept AS (SELECT * FROM r WHERE snapshot_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'),
e AS (SELECT exception, count(*) AS total FROM kept WHERE exception IS NOT NULL GROUP BY 1),
ranked AS (SELECT exception, total, row_number() OVER (ORDER BY total DESC, exception) AS rank FROM e),
dd AS (SELECT DISTINCT snapshot_date FROM kept WHERE exception IS NOT NULL),
c AS (SELECT exception, snapshot_date, count(*) AS n FROM kept WHERE exception IS NOT NULL GROUP BY 1, 2)
SELECT ranked.exception, dd.snapshot_date, CAST(COALESCE(c.n, 0) AS BIGINT) AS occurrences,
       CAST(ranked.total AS BIGINT) AS total, CAST(ranked.rank AS INTEGER) AS rank
FROM ranked CROSS JOIN dd
LEFT JOIN c ON c.exception = ranked.exception AND c.snapshot_date = dd.snapshot_date
