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
opened AS (SELECT ticket_ref, CAST(min(opened_at) AS DATE) AS o FROM r WHERE ticket_ref IS NOT NULL GROUP BY 1),
aged AS (
  SELECT t.d, t.d - opened.o AS age FROM (SELECT DISTINCT snapshot_date AS d, ticket_ref FROM r WHERE ticket_ref IS NOT NULL) t
  JOIN opened USING (ticket_ref)
)
SELECT d AS snapshot_date, count(*) AS ticket_count, count(*) - count(age) AS unknown_count,
  CAST(quantile_disc(age, 0.5) AS INTEGER) AS median_age, CAST(quantile_disc(age, 0.9) AS INTEGER) AS p90_age, CAST(max(age) AS INTEGER) AS oldest_age
FROM aged GROUP BY d
