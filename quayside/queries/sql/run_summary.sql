-- One line per validator run.
WITH entries AS (
    SELECT
        *, CASE WHEN status = 'OK' AND regexp_full_match(row_count, '[0-9]{1,15}') THEN row_count::BIGINT END AS counted,
        count(*) OVER (PARTITION BY run_id, report_type, status, error_text) AS frequency
    FROM (SELECT DISTINCT * FROM run_reports)
)
SELECT
    run_id, report_type, count(*) AS entries,
    count(*) FILTER (status = 'OK') AS ok_entries,
    count(*) FILTER (status = 'KO') AS ko_entries,
    count(DISTINCT interface) AS interfaces,
    count(DISTINCT interface) FILTER (status = 'KO') AS failed_interfaces,
    coalesce(sum(counted), 0)::BIGINT AS rows_counted,
    min(logged_at) AS started_at,
    max(logged_at) AS ended_at,
    any_value(error_text ORDER BY frequency DESC, error_text) FILTER (status = 'KO') AS top_error
FROM entries
GROUP BY run_id, report_type
