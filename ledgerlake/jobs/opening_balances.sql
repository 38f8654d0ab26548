-- Seed rows of the balance mart for 2017-12-31 with rouble values.
WITH acc AS (
  SELECT * EXCLUDE (feed_row) FROM md_account_d
  QUALIFY row_number() OVER (PARTITION BY data_actual_date, account_rk ORDER BY feed_row DESC) = 1
),
rate AS (
  SELECT * EXCLUDE (feed_row) FROM md_exchange_rate_d
  QUALIFY row_number() OVER (PARTITION BY data_actual_date, currency_rk ORDER BY feed_row DESC) = 1
),
bal AS (
  SELECT * EXCLUDE (feed_row) FROM ft_balance_f
  QUALIFY row_number() OVER (PARTITION BY on_date, account_rk ORDER BY feed_row DESC) = 1
),
seed AS (
  SELECT b.on_date, b.account_rk,
    CAST(CAST(b.balance_out AS VARCHAR) AS DECIMAL(23,8)) AS balance_out,
    CAST(ROUND(CAST(CAST(b.balance_out AS VARCHAR) AS DECIMAL(23,8)) * COALESCE(CAST(CAST(r.reduced_cource AS VARCHAR) AS DECIMAL(14,8)), 1), 8) AS DECIMAL(23,8)) AS balance_out_rub
  FROM bal b
  LEFT JOIN (
    SELECT account_rk, currency_rk FROM acc
    WHERE DATE '2017-12-31' BETWEEN data_actual_date AND data_actual_end_date
    QUALIFY row_number() OVER (PARTITION BY account_rk ORDER BY data_actual_date DESC) = 1
  ) a ON a.account_rk = b.account_rk
  LEFT JOIN (
    SELECT currency_rk, reduced_cource FROM rate
    WHERE DATE '2017-12-31' BETWEEN data_actual_date AND data_actual_end_date
    QUALIFY row_number() OVER (PARTITION BY currency_rk ORDER BY data_actual_date DESC) = 1
  ) r ON r.currency_rk = a.currency_rk
  WHERE b.on_date = DATE '2017-12-31'
)
SELECT on_date, account_rk, balance_out, balance_out_rub FROM seed
