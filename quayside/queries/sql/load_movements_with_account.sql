-- Each movement with its account's state on its date.
WITH wanted AS (
    SELECT *, dat_exec_year || dat_exec_month || dat_exec_day AS exec_date
    FROM et_movements
    WHERE movement_type <> 'TEST'
      AND NOT interface IN (SELECT interface FROM interface_lists WHERE list_name = 'no_copy' AND interface <> '')
),
accounts AS (
    SELECT account_id, dat_exec_year || dat_exec_month || dat_exec_day AS account_date, account_status, credit_limit
    FROM et_accounts
    WHERE account_id <> ''
    QUALIFY row_id = max(row_id) OVER (PARTITION BY account_id, account_date)
)
SELECT
    row_id, interface, wanted.account_id, exec_date,
    try_cast(regexp_extract(amount, '^ *([+-]?[0-9]+([.][0-9]+)?) *$', 1) AS DECIMAL(12, 2)) AS amount,
    account_date, account_status,
    try_cast(regexp_extract(credit_limit, '^ *([+-]?[0-9]+([.][0-9]+)?) *$', 1) AS DECIMAL(12, 2)) AS credit_limit
FROM wanted ASOF LEFT JOIN accounts ON wanted.account_id = accounts.account_id AND exec_date >= account_date
