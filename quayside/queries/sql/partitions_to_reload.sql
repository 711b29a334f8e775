-- The dates with files that landed after their last successful load.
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
loads AS (
    SELECT interface, exec_date, max(logged_at) AS loaded_at
    FROM run_reports
    WHERE report_type = 'ODS' AND operation = 'INSERT 1' AND status = 'OK'
    GROUP BY ALL
)
SELECT
    interface, exec_date, loaded_at, count(*) AS new_files, sum(size_bytes)::BIGINT AS new_bytes,
    max(modified_at) AS last_landed, if(loaded_at IS NULL, 'never_loaded', 'late_files') AS reason
FROM dated LEFT JOIN loads USING (interface, exec_date)
WHERE (loaded_at IS NULL OR modified_at > loaded_at)
  AND interface IN (SELECT interface FROM interface_lists WHERE list_name = 'run' AND interface <> '')
  AND NOT interface IN (SELECT interface FROM interface_lists WHERE list_name = 'no_copy' AND interface <> '')
GROUP BY interface, exec_date, loaded_at
