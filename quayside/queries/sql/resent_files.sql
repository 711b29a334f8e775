-- The files that equal an earlier one of their interface, compared line by line.
WITH files AS (
    SELECT
        lines.interface, file_id, min(dat_exec_year || dat_exec_month || dat_exec_day) AS exec_date,
        count(*) AS line_count, list((line_no, line_text) ORDER BY line_no) AS content
    FROM landed_lines AS lines LEFT JOIN raw_specs AS spec ON spec.interface = lines.interface AND table_no = 1
    GROUP BY lines.interface, file_id
    HAVING bool_or(line_no > coalesce(header_lines, 0))
)
SELECT
    interface, file_id, first(file_id) OVER copies AS first_file_id,
    exec_date, first(exec_date) OVER copies AS first_exec_date, line_count
FROM files
WINDOW copies AS (PARTITION BY interface, content ORDER BY file_id)
QUALIFY file_id > first_file_id
