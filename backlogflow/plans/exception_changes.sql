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
pred AS (
  SELECT days.d, COALESCE(o.previous_day, CAST(days.d - INTERVAL 1 DAY AS DATE)) AS p
  FROM days LEFT JOIN calendar_overrides o ON o.day = days.d
),
sets AS (
  SELECT snapshot_date, ticket_ref IS NULL AS tnull, COALESCE(ticket_ref, '') AS tkey, ticket_ref,
    COALESCE(list_sort(list(DISTINCT exception) FILTER (WHERE exception IS NOT NULL)), []) AS ex
  FROM r GROUP BY 1, 2, 3, 4
)
SELECT a.snapshot_date, a.ticket_ref, b.ex AS before, a.ex AS after
FROM sets a JOIN pred ON pred.d = a.snapshot_date
JOIN sets b ON b.snapshot_date = pred.p AND b.tnull = a.tnull AND b.tkey = a.tkey
WHERE a.ex <> b.ex
