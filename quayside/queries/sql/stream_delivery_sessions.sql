-- Runs of files that land no more than 30 minutes apart.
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
gaps AS (
    SELECT *, modified_at - lag(modified_at) OVER (PARTITION BY interface ORDER BY modified_at) AS gap
    FROM dated
),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE) OVER (PARTITION BY interface ORDER BY modified_at) AS delivery
    FROM gaps
)
SELECT
    interface, min(modified_at) AS started_at, max(modified_at) AS ended_at, count(*) AS file_count,
    sum(size_bytes)::BIGINT AS total_bytes, min(exec_date) AS oldest_date, max(exec_date) AS newest_date
FROM numbered
GROUP BY interface, delivery
