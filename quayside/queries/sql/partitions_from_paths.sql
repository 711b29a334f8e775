-- Each interface's date partitions, from the object listing alone.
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
    interface, exec_date, count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes,
    max(modified_at) AS last_modified,
    row_number() OVER (PARTITION BY interface ORDER BY exec_date DESC)::INTEGER AS recency
FROM dated
GROUP BY interface, exec_date
