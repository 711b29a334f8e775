-- The date folders without a data line.
WITH dated AS (
    SELECT *, key.interface AS interface, key.year || key.month || key.day AS exec_date
    FROM (
        SELECT *, regexp_extract(
            object_key,
            '^DM/([^/]+)/dat_exec_year=([0-9]{4})/dat_exec_month=([0-9]{2})/dat_exec_day=([0-9]{2})/',
            ['interface', 'year', 'month', 'day']
        ) AS key
        FROM landed_files
    )
    WHERE key.interface <> ''
),
folders AS (
    SELECT
        interface, exec_date, count(*) AS file_count,
        exec_date = max(exec_date) OVER (PARTITION BY interface) AS is_latest
    FROM dated
    GROUP BY interface, exec_date
),
lines AS (
    SELECT interface, dat_exec_year || dat_exec_month || dat_exec_day AS exec_date, count(*) AS n, max(line_no) AS last
    FROM landed_lines
    GROUP BY ALL
)
SELECT
    interface, exec_date, file_count, coalesce(n, 0) AS line_count,
    if(n IS NULL, 'no_lines', 'header_only') AS cause, is_latest
FROM folders JOIN raw_specs USING (interface) LEFT JOIN lines USING (interface, exec_date)
WHERE table_no = 1 AND (n IS NULL OR last <= header_lines)
