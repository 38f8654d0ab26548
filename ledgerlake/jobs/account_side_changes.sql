-- Consecutive account versions whose side differs.
WITH acc AS (
  SELECT * EXCLUDE (feed_row) FROM md_account_d
  QUALIFY row_number() OVER (PARTITION BY data_actual_date, account_rk ORDER BY feed_row DESC) = 1
),
s AS (
  SELECT account_rk, lag(data_actual_date) OVER w AS first_from, data_actual_date AS second_from,
         lag(char_type) OVER w AS old_char_type, char_type AS new_char_type, lag(1) OVER w AS has_prev
  FROM acc WINDOW w AS (PARTITION BY account_rk ORDER BY data_actual_date)
)
SELECT account_rk, first_from, second_from, old_char_type, new_char_type FROM s
WHERE has_prev IS NOT NULL AND old_char_type IS DISTINCT FROM new_char_type
