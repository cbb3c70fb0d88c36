SELECT table_name, id + 1 AS gap_start, following - 1 AS gap_end, following - id - 1 AS n_missing, row_no AS rows_before
FROM (SELECT *, lead(id) OVER (PARTITION BY table_name ORDER BY id) AS following FROM stored_ids)
WHERE following > id + 1
