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
bounds AS (SELECT min(snapshot_date) AS a, max(snapshot_date) AS z FROM r WHERE ticket_ref IS NOT NULL),
tickets AS (
  SELECT ticket_ref, first, last, exception FROM (
    SELECT ticket_ref, exception, min(snapshot_date) OVER (PARTITION BY ticket_ref) AS first, snapshot_date AS last,
      row_number() OVER (PARTITION BY ticket_ref ORDER BY snapshot_date DESC, loaded_at DESC, extract_file DESC, sheet_row DESC) AS rn
    FROM r WHERE ticket_ref IS NOT NULL) WHERE rn = 1
),
aged AS (SELECT exception, last - first AS age, last < z AS treated FROM tickets, bounds WHERE first > a),
steps AS (
  SELECT t.exception, t.age, count(*) AS treated,
    (SELECT count(*) FROM aged o WHERE o.exception IS NOT DISTINCT FROM t.exception AND o.age >= t.age) AS at_risk
  FROM aged t WHERE treated GROUP BY t.exception, t.age
)
SELECT exception, CAST(age AS INTEGER) AS age_days, at_risk, treated,
  product(1 - treated / at_risk) OVER (PARTITION BY exception ORDER BY age) AS survival
FROM steps
