-- Days of the quarter on which a held foreign currency has no rate in force.
WITH acc AS (
  SELECT * EXCLUDE (feed_row) FROM md_account_d
  QUALIFY row_number() OVER (PARTITION BY data_actual_date, account_rk ORDER BY feed_row DESC) = 1
),
rate AS (
  SELECT * EXCLUDE (feed_row) FROM md_exchange_rate_d
  QUALIFY row_number() OVER (PARTITION BY data_actual_date, currency_rk ORDER BY feed_row DESC) = 1
),
cur AS (SELECT DISTINCT currency_rk FROM acc WHERE currency_rk IS NOT NULL AND NOT COALESCE(currency_code IN ('810', '643'), false)),
days AS (SELECT CAST(range AS DATE) AS on_date FROM range(DATE '2018-01-01', DATE '2018-04-01', INTERVAL 1 DAY))
SELECT c.currency_rk, d.on_date FROM cur c, days d
WHERE NOT EXISTS (SELECT 1 FROM rate r WHERE r.currency_rk = c.currency_rk
                  AND d.on_date BETWEEN r.data_actual_date AND r.data_actual_end_date)
