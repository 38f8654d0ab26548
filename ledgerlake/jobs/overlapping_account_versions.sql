-- Pairs of loaded versions of one account whose intervals overlap.
WITH acc AS (
  SELECT * EXCLUDE (feed_row) FROM md_account_d
  QUALIFY row_number() OVER (PARTITION BY data_actual_date, account_rk ORDER BY feed_row DESC) = 1
)
SELECT a.account_rk, a.data_actual_date AS first_from, b.data_actual_date AS second_from,
       b.data_actual_date AS overlap_from, least(a.data_actual_end_date, b.data_actual_end_date) AS overlap_to,
       CAST(least(a.data_actual_end_date, b.data_actual_end_date) - b.data_actual_date + 1 AS INTEGER) AS overlap_days
FROM acc a JOIN acc b ON a.account_rk = b.account_rk AND a.data_actual_date < b.data_actual_date
 AND b.data_actual_date <= a.data_actual_end_date
 AND a.data_actual_date <= a.data_actual_end_date AND b.data_actual_date <= b.data_actual_end_date
