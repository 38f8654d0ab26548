-- Loaded account versions in force on 2018-02-15.
WITH acc AS (
  SELECT * EXCLUDE (feed_row) FROM md_account_d
  QUALIFY row_number() OVER (PARTITION BY data_actual_date, account_rk ORDER BY feed_row DESC) = 1
)
SELECT data_actual_date, account_rk, data_actual_end_date, account_number, char_type, currency_rk, currency_code FROM acc WHERE DATE '2018-02-15' BETWEEN data_actual_date AND data_actual_end_date
