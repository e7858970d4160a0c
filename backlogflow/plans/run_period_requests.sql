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
src AS (
  SELECT false AS dd, snapshot_date, exception FROM r
  UNION ALL SELECT true, snapshot_date, exception FROM last
),
b AS (SELECT dd, min(snapshot_date) AS lo, max(snapshot_date) AS hi FROM src GROUP BY 1),
req AS (
  SELECT q.request_id, COALESCE(q.dedup, false) AS dd, q.selected,
    COALESCE(q.period_start, b.lo) AS s, COALESCE(q.period_end, b.hi) AS e
  FROM analysis_requests q LEFT JOIN b ON b.dd = COALESCE(q.dedup, false)
  WHERE lower(q.kind) = 'period'
)
SELECT request_id, s AS period_start, e AS period_end,
  CAST(CASE WHEN s > e THEN NULL ELSE (
    SELECT count(*) FROM src WHERE src.dd = req.dd AND src.snapshot_date BETWEEN req.s AND req.e
      AND src.exception IS NOT NULL AND list_contains(COALESCE(req.selected, []), src.exception)) END AS BIGINT) AS total,
  CASE WHEN s > e THEN 'invalid' ELSE 'ok' END AS status
FROM req
