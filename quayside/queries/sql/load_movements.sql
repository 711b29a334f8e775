-- The typed movement ODS after a load of all dates.
WITH wanted AS (
    SELECT *, dat_exec_year || dat_exec_month || dat_exec_day AS exec_date
    FROM et_movements
    WHERE movement_type <> 'TEST'
      AND NOT interface IN (SELECT interface FROM interface_lists WHERE list_name = 'no_copy' AND interface <> '')
)
SELECT
    interface, movement_id, account_id, card_number,
    CASE WHEN trim(booked_at) NOT LIKE '0000%' THEN try_cast(regexp_extract(
        booked_at, '^ *([0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]) *$', 1
    ) AS TIMESTAMP) END AS booked_at,
    try_cast(regexp_extract(amount, '^ *([+-]?[0-9]+([.][0-9]+)?) *$', 1) AS DECIMAL(12, 2)) AS amount,
    left(currency, 3) AS currency,
    try_cast(regexp_extract(instalments, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS instalments,
    movement_type,
    left(concept, 40) AS concept,
    '2022-02-01' AS insert_date,
    if(exec_date = max(exec_date) OVER (PARTITION BY interface), 'LATEST', 'HISTORIC') AS snapshot,
    exec_date,
    CASE
        WHEN interface IN (SELECT interface FROM interface_lists WHERE list_name = 'pt' AND interface <> '') THEN 'PT'
        WHEN interface IN (SELECT interface FROM interface_lists WHERE list_name = 'es' AND interface <> '') THEN 'ES'
        ELSE 'XX'
    END AS country
FROM wanted
