-- Pairs of loaded rate versions of one currency whose intervals overlap.
WITH rate AS (
  SELECT * EXCLUDE (feed_row) FROM md_exchange_rate_d
  QUALIFY row_number() OVER (PARTITION BY data_actual_date, currency_rk ORDER BY feed_row DESC) = 1
),
r AS (SELECT * FROM rate WHERE data_actual_end_date IS NOT NULL)
SELECT a.currency_rk, a.data_actual_date AS first_from, b.data_actual_date AS second_from,
       a.reduced_cource AS first_rate, b.reduced_cource AS second_rate,
       CAST(least(a.data_actual_end_date, b.data_actual_end_date) - b.data_actual_date + 1 AS INTEGER) AS overlap_days
FROM r a JOIN r b ON a.currency_rk = b.currency_rk AND a.data_actual_date < b.data_actual_date
 AND b.data_actual_date <= a.data_actual_end_date
 AND a.data_actual_date <= a.data_actual_end_date AND b.data_actual_date <= b.data_actual_end_date
