-- Stored account table after loading the feed into an empty target.
SELECT data_actual_date, account_rk, data_actual_end_date, account_number, char_type, currency_rk, currency_code FROM md_account_d
WHERE data_actual_date IS NOT NULL AND account_rk IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY data_actual_date, account_rk ORDER BY feed_row DESC) = 1
