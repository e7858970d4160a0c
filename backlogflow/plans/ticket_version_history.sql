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
numbered AS (SELECT d, row_number() OVER (ORDER BY d) AS n FROM (SELECT DISTINCT snapshot_date AS d FROM r)),
state AS (
  SELECT * FROM (
    SELECT r.ticket_ref, r.snapshot_date AS d, r.exception, r.priority, r.assignee_group, numbered.n,
      row_number() OVER (PARTITION BY ticket_ref, snapshot_date ORDER BY loaded_at DESC, extract_file DESC, sheet_row DESC) AS rn
    FROM r JOIN numbered ON numbered.d = r.snapshot_date WHERE ticket_ref IS NOT NULL) WHERE rn = 1
),
starts AS (
  SELECT s.*, CASE WHEN b.ticket_ref IS NULL THEN 1 ELSE 0 END AS begins
  FROM state s LEFT JOIN state b ON b.ticket_ref = s.ticket_ref AND b.n = s.n - 1 AND b.exception IS NOT DISTINCT FROM s.exception
    AND b.priority IS NOT DISTINCT FROM s.priority AND b.assignee_group IS NOT DISTINCT FROM s.assignee_group
),
versions AS (SELECT *, sum(begins) OVER (PARTITION BY ticket_ref ORDER BY n) AS v FROM starts)
SELECT ticket_ref, min(d) AS valid_from, max(d) AS valid_to, arg_min(struct_pack(x := exception), d).x AS exception,
  arg_min(struct_pack(x := priority), d).x AS priority, arg_min(struct_pack(x := assignee_group), d).x AS assignee_group,
  count(*) AS snapshots, max(n) = (SELECT max(n) FROM numbered) AS is_current
FROM versions GROUP BY ticket_ref, v
