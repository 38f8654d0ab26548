-- Snapshot balances of 2017-12-31 no account version covers on that day.
WITH acc AS (
  SELECT * EXCLUDE (feed_row) FROM md_account_d
  QUALIFY row_number() OVER (PARTITION BY data_actual_date, account_rk ORDER BY feed_row DESC) = 1
),
bal AS (
  SELECT * EXCLUDE (feed_row) FROM ft_balance_f
  QUALIFY row_number() OVER (PARTITION BY on_date, account_rk ORDER BY feed_row DESC) = 1
)
SELECT b.account_rk, b.currency_rk, b.balance_out,
  CASE WHEN NOT EXISTS (SELECT 1 FROM acc a WHERE a.account_rk = b.account_rk) THEN 'unknown_account'
       WHEN (SELECT min(data_actual_date) FROM acc a WHERE a.account_rk = b.account_rk) > DATE '2017-12-31' THEN 'not_yet_open'
       ELSE 'inactive' END AS reason
FROM bal b
WHERE b.on_date = DATE '2017-12-31'
  AND NOT EXISTS (SELECT 1 FROM acc a WHERE a.account_rk = b.account_rk
                  AND DATE '2017-12-31' BETWEEN a.data_actual_date AND a.data_actual_end_date)
