-- Ledger account, chapter and name of each account in force on 2018-03-31.
WITH acc AS (
  SELECT * EXCLUDE (feed_row) FROM md_account_d
  QUALIFY row_number() OVER (PARTITION BY data_actual_date, account_rk ORDER BY feed_row DESC) = 1
),
led AS (
  SELECT * EXCLUDE (feed_row) FROM md_ledger_account_s
  QUALIFY row_number() OVER (PARTITION BY ledger_account, start_date ORDER BY feed_row DESC) = 1
),
cur AS (
  SELECT account_rk, substr(account_number, 1, 5) AS ledger_account FROM acc
  WHERE DATE '2018-03-31' BETWEEN data_actual_date AND data_actual_end_date
  QUALIFY row_number() OVER (PARTITION BY account_rk ORDER BY data_actual_date DESC) = 1
),
chart AS (
  SELECT CAST(ledger_account AS VARCHAR) AS ledger_account, chapter, ledger_account_name FROM led
  WHERE start_date <= DATE '2018-03-31' AND COALESCE(end_date, DATE '9999-12-31') >= DATE '2018-03-31'
  QUALIFY row_number() OVER (PARTITION BY ledger_account ORDER BY start_date DESC) = 1
)
SELECT c.account_rk, c.ledger_account, h.chapter, h.ledger_account_name FROM cur c LEFT JOIN chart h USING (ledger_account)
