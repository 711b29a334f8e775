-- The counts and labels of each partition of the existing ODS.
WITH partitions AS (
    SELECT
        interface, snapshot, exec_date, country,
        count(*) AS row_count, count(insert_date) AS loaded_count, count(DISTINCT insert_date) AS load_days
    FROM ods_movements
    GROUP BY ALL
)
SELECT
    interface, snapshot, exec_date, country, row_count, loaded_count,
    (sum(loaded_count) OVER same_date)::BIGINT AS date_count,
    load_days,
    count(*) OVER same_date AS date_copies,
    snapshot = 'LATEST' AND exec_date < max(exec_date) OVER (PARTITION BY interface, snapshot) AS stale_latest,
    country <> CASE
        WHEN interface IN (SELECT interface FROM interface_lists WHERE list_name = 'pt' AND interface <> '') THEN 'PT'
        WHEN interface IN (SELECT interface FROM interface_lists WHERE list_name = 'es' AND interface <> '') THEN 'ES'
        ELSE 'XX'
    END AS wrong_country
FROM partitions
WINDOW same_date AS (PARTITION BY interface, exec_date)
