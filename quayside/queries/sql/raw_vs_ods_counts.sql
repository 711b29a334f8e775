-- Raw and ODS reconciled per date.
WITH wanted AS (
    SELECT *, dat_exec_year || dat_exec_month || dat_exec_day AS exec_date
    FROM et_movements
    WHERE movement_type <> 'TEST'
      AND NOT interface IN (SELECT interface FROM interface_lists WHERE list_name = 'no_copy' AND interface <> '')
),
sides AS (
    SELECT 'raw' AS side, interface, dat_exec_year || dat_exec_month || dat_exec_day AS exec_date, NULL AS amount
    FROM et_movements
    UNION ALL
    SELECT
        'wanted', interface, exec_date,
        try_cast(regexp_extract(amount, '^ *([+-]?[0-9]+([.][0-9]+)?) *$', 1) AS DECIMAL(12, 2))
    FROM wanted
    UNION ALL
    SELECT 'ods', interface, exec_date, amount FROM ods_movements
)
SELECT
    interface, exec_date,
    count(*) FILTER (side = 'raw') AS raw_count,
    count(*) FILTER (side = 'wanted') AS wanted_count,
    count(*) FILTER (side = 'ods') AS ods_count,
    coalesce(sum(amount) FILTER (side = 'wanted'), 0)::DECIMAL(22, 2) AS wanted_amount,
    coalesce(sum(amount) FILTER (side = 'ods'), 0)::DECIMAL(22, 2) AS ods_amount,
    CASE
        WHEN raw_count = 0 THEN 'no_raw'
        WHEN ods_count = wanted_count THEN 'match'
        WHEN ods_count = 0 THEN 'not_loaded'
        WHEN ods_count < wanted_count THEN 'short'
        ELSE 'surplus'
    END AS verdict
FROM sides
GROUP BY interface, exec_date
