-- Each delivery's line count against the same weekday in the four weeks before it.
WITH volumes AS (
    SELECT
        interface, dat_exec_year || dat_exec_month || dat_exec_day AS exec_date,
        try_strptime(exec_date, '%Y%m%d')::DATE AS day, count(*) AS line_count
    FROM landed_lines
    WHERE regexp_full_match(exec_date, '[0-9]{8}') AND year(day) > 0
    GROUP BY ALL
)
SELECT
    today.interface, today.exec_date, today.line_count,
    count(earlier.day)::INTEGER AS history_days,
    if(history_days >= 2, median(earlier.line_count), NULL) AS baseline,
    CASE
        WHEN baseline IS NULL THEN 'unknown'
        WHEN today.line_count < baseline / 2 THEN 'low'
        WHEN today.line_count > baseline * 2 THEN 'high'
        ELSE 'normal'
    END AS verdict
FROM volumes AS today
LEFT JOIN volumes AS earlier ON earlier.interface = today.interface AND today.day - earlier.day IN (7, 14, 21, 28)
GROUP BY today.interface, today.exec_date, today.line_count
