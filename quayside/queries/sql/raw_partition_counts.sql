-- The rows of each date partition of the attached raw tables.
WITH raw AS (
    SELECT 'et_movements' AS raw_table, interface, dat_exec_year, dat_exec_month, dat_exec_day FROM et_movements
    UNION ALL
    SELECT 'et_accounts', interface, dat_exec_year, dat_exec_month, dat_exec_day FROM et_accounts
),
counts AS (
    SELECT *, dat_exec_year || dat_exec_month || dat_exec_day AS exec_date, count(*) AS row_count FROM raw GROUP BY ALL
)
SELECT *, exec_date = max(exec_date) OVER (PARTITION BY raw_table, interface) AS is_latest
FROM counts
