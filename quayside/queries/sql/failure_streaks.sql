-- Each run of two or more consecutive failures of a step.
WITH entries AS (
    SELECT
        *, lead(logged_at) OVER step AS next_at,
        row_number() OVER step - count(*) FILTER (status = 'KO') OVER step AS streak
    FROM (SELECT DISTINCT * FROM run_reports WHERE logged_at IS NOT NULL AND status IN ('OK', 'KO'))
    WINDOW step AS (PARTITION BY report_type, interface, operation, exec_date ORDER BY logged_at, entry_id)
)
SELECT
    first(entry_id ORDER BY logged_at, entry_id) AS first_entry_id,
    report_type, interface, operation, exec_date,
    count(*) AS failures, min(logged_at) AS first_failed_at, max(logged_at) AS last_failed_at,
    last(error_text ORDER BY logged_at, entry_id) AS last_error,
    last(next_at ORDER BY logged_at, entry_id) AS recovered_at
FROM entries
WHERE status = 'KO'
GROUP BY report_type, interface, operation, exec_date, streak
HAVING failures >= 2
