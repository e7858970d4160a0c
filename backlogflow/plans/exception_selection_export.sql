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
p AS (SELECT * FROM r WHERE snapshot_date BETWEEN DATE '2026-01-01' AND DATE '2026-01-31'),
chosen AS (SELECT exception, count(*) AS total FROM p
   WHERE exception IN ('Contrôle IBAN en échec', 'Champ SIRET manquant') GROUP BY 1),
dd AS (SELECT DISTINCT snapshot_date FROM p WHERE exception IS NOT NULL),
c AS (SELECT exception, snapshot_date, count(*) AS n FROM p GROUP BY 1, 2)
SELECT chosen.exception, dd.snapshot_date, CAST(COALESCE(c.n, 0) AS BIGINT) AS occurrences, CAST(chosen.total AS BIGINT) AS total
FROM chosen CROSS JOIN dd LEFT JOIN c ON c.exception = chosen.exception AND c.snapshot_date = dd.snapshot_date
