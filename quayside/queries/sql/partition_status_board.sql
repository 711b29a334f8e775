-- The current status of every step and partition.
WITH entries AS (
    SELECT DISTINCT
        *, CASE WHEN status = 'OK' AND regexp_full_match(row_count, '[0-9]{1,15}') THEN row_count::BIGINT END AS counted
    FROM run_reports
)
SELECT
    report_type, interface, operation, exec_date,
    count(*) AS attempts,
    count(*) FILTER (status = 'KO') AS failures,
    last(status ORDER BY logged_at NULLS FIRST, entry_id) AS last_status,
    last(run_id ORDER BY logged_at NULLS FIRST, entry_id) AS last_run_id,
    coalesce(last_status = 'KO' AND bool_or(status = 'OK'), false) AS regressed,
    (list(counted ORDER BY logged_at NULLS FIRST, entry_id) FILTER (counted IS NOT NULL))[-1] AS last_count,
    (list(counted ORDER BY logged_at NULLS FIRST, entry_id) FILTER (counted IS NOT NULL))[-2] AS previous_count
FROM entries
GROUP BY report_type, interface, operation, exec_date
