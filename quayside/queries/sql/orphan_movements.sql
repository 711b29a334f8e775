-- Per date, the movements whose account is absent, unknown or not yet delivered.
WITH accounts AS (
    SELECT account_id, min(dat_exec_year || dat_exec_month || dat_exec_day) AS first_date
    FROM et_accounts
    WHERE account_id <> ''
    GROUP BY account_id
),
movements AS (
    SELECT interface, dat_exec_year || dat_exec_month || dat_exec_day AS exec_date, nullif(account_id, '') AS account_id
    FROM et_movements
)
SELECT
    interface, exec_date, count(*) AS row_count,
    count(*) FILTER (account_id IS NULL) AS no_account,
    count(account_id) FILTER (first_date IS NULL) AS unknown_account,
    count(*) FILTER (first_date > exec_date) AS early_account,
    count(DISTINCT account_id) FILTER (first_date IS NULL) AS unknown_ids
FROM movements LEFT JOIN accounts USING (account_id)
GROUP BY interface, exec_date
