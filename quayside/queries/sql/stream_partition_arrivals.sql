-- The date partitions once every file has arrived.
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
    min(modified_at) AS first_landed, max(modified_at) AS last_landed,
    count(*) FILTER (strftime(modified_at, '%Y%m%d') > exec_date) AS late_files,
    exec_date = max(exec_date) OVER (PARTITION BY interface) AS is_latest
FROM dated
GROUP BY interface, exec_date
