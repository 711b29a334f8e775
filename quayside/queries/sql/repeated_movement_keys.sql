-- The movements that were delivered more than once.
WITH deliveries AS (
    SELECT
        interface, movement_id, dat_exec_year || dat_exec_month || dat_exec_day AS exec_date,
        (account_id, booked_at, amount, currency) AS version,
        count(DISTINCT version) OVER (PARTITION BY interface, movement_id, exec_date) AS versions_that_day
    FROM et_movements
    WHERE movement_id <> ''
)
SELECT
    interface, movement_id, count(*) AS copies, count(DISTINCT version) AS versions,
    min(exec_date) AS first_date, max(exec_date) AS last_date,
    CASE
        WHEN versions = 1 THEN 'identical'
        WHEN max(versions_that_day) > 1 THEN 'conflict'
        ELSE 'corrected'
    END AS repeat_kind
FROM deliveries
GROUP BY interface, movement_id
HAVING copies > 1
