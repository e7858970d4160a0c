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
named AS (
  SELECT *, CAST(try_strptime(regexp_extract(extract_file, 'backlog_(\d{8})', 1), '%Y%m%d') AS DATE) AS file_day FROM dated
),
rows_ AS (SELECT row_number() OVER () AS id, *, COALESCE(snapshot_date, file_day) AS d FROM named),
donor AS (
  SELECT a.id, b.exception AS found, row_number() OVER (PARTITION BY a.id ORDER BY b.d <= a.d DESC,
    CASE WHEN b.d <= a.d THEN a.d - b.d ELSE b.d - a.d END, b.loaded_at DESC, b.extract_file DESC, b.sheet_row DESC) AS rn
  FROM rows_ a JOIN rows_ b ON b.ticket_ref = a.ticket_ref
  WHERE a.exception IS NULL AND b.exception IS NOT NULL AND a.ticket_ref <> 'INC0000000'
)
SELECT extract_file, sheet_row, loaded_at, ticket_ref, d AS snapshot_date, COALESCE(exception, found) AS exception,
  snapshot_date IS NULL AND file_day IS NOT NULL AS date_repaired, exception IS NULL AND found IS NOT NULL AS exception_repaired
FROM rows_ LEFT JOIN donor ON donor.id = rows_.id AND rn = 1
