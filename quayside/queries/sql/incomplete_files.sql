-- The files whose lines don't add up to their size or have gaps.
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
)
SELECT
    file_id, dated.interface, exec_date, size_bytes,
    coalesce(sum(strlen(line_text) + 1), 0)::BIGINT AS read_bytes,
    count(line_no) AS line_count,
    coalesce(min(line_no) <> 1 OR max(line_no) <> count(line_no), false) AS has_gaps
FROM dated LEFT JOIN landed_lines USING (file_id)
GROUP BY file_id, dated.interface, exec_date, size_bytes
HAVING read_bytes <> size_bytes OR has_gaps
