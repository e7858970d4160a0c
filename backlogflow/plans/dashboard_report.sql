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
last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY ticket_ref ORDER BY snapshot_date DESC, loaded_at DESC, extract_file DESC, sheet_row DESC) AS rn
    FROM r) WHERE rn = 1
),
top AS (
  SELECT exception, count(*) AS occurrences FROM last WHERE exception IS NOT NULL
  GROUP BY 1 ORDER BY occurrences DESC, exception LIMIT 10
)
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, exception) AS INTEGER) AS rank,
  exception, CAST(occurrences AS BIGINT) AS occurrences, CASE WHEN length(exception) > 60 THEN substr(exception, 1, 60) || '...' ELSE exception END AS label,
  occurrences / sum(occurrences) OVER () AS share
FROM top
