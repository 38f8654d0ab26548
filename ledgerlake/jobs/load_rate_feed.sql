-- Stored rate table after loading the feed into an empty target.
SELECT data_actual_date, currency_rk, data_actual_end_date, reduced_cource, code_iso_num FROM md_exchange_rate_d
WHERE data_actual_date IS NOT NULL AND currency_rk IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY data_actual_date, currency_rk ORDER BY feed_row DESC) = 1
