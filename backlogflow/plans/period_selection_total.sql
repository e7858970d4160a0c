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
ptop AS (
  SELECT exception, count(*) AS total FROM p WHERE exception IS NOT NULL
  GROUP BY 1 ORDER BY total DESC, exception LIMIT 10
)
SELECT CAST(count(*) AS BIGINT) AS total FROM p
WHERE exception IN (SELECT exception FROM ptop)
  AND exception IN ('Contrôle IBAN en échec',
                    'Anomalie de rapprochement entre le référentiel client et la facturation mensuelle (lot A)')
