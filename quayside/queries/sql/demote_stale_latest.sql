-- The partitions of the existing ODS once each interface has one LATEST date.
WITH partitions AS (
    SELECT
        interface, snapshot AS stored_as, exec_date, country,
        count(*) AS row_count, sum(amount)::DECIMAL(22, 2) AS amount_sum,
        snapshot = 'LATEST' AND exec_date < max(exec_date) OVER (PARTITION BY interface, snapshot) AS demoted
    FROM ods_movements
    GROUP BY interface, snapshot, exec_date, country
)
SELECT interface, if(demoted, 'HISTORIC', stored_as) AS snapshot, exec_date, country, row_count, amount_sum, demoted
FROM partitions
QUALIFY row_number() OVER (PARTITION BY interface, snapshot, exec_date, country ORDER BY demoted DESC) = 1
