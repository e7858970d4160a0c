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
  SELECT * EXCLUDE rn FROM (
    SELECT *, row_number() OVER (
      PARTITION BY ticket_ref ORDER BY snapshot_date DESC, loaded_at DESC, extract_file DESC, sheet_row DESC) AS rn
    FROM r) WHERE rn = 1
),
used AS (SELECT false AS dedup, snapshot_date AS d, exception AS e FROM r UNION ALL SELECT true, snapshot_date, exception FROM last),
req AS (
  SELECT request_id, COALESCE(a.dedup, false) AS dedup, COALESCE(period_start, b.lo) AS s, COALESCE(period_end, b.hi) AS t, selected
  FROM analysis_requests a JOIN (SELECT dedup, min(d) AS lo, max(d) AS hi FROM used GROUP BY dedup) b ON b.dedup = COALESCE(a.dedup, false)
  WHERE lower(kind) = 'period'
),
pick AS (SELECT DISTINCT request_id, dedup, s, t, unnest(selected) AS e FROM req),
tot AS (
  SELECT p.request_id, p.dedup, p.s, p.t, p.e, count(*) AS total FROM pick p JOIN used u ON u.dedup = p.dedup AND u.e = p.e AND u.d BETWEEN p.s AND p.t
  GROUP BY ALL
),
days AS (SELECT DISTINCT dedup, d FROM used WHERE e IS NOT NULL)
SELECT tot.request_id, tot.s AS period_start, tot.t AS period_end, tot.e AS exception, days.d AS snapshot_date,
  (SELECT count(*) FROM used u WHERE u.dedup = tot.dedup AND u.e = tot.e AND u.d = days.d) AS occurrences, tot.total
FROM tot JOIN days ON days.dedup = tot.dedup AND days.d BETWEEN tot.s AND tot.t
