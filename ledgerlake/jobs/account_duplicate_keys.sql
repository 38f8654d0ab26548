-- Keys of the account feed delivered more than once.
SELECT data_actual_date, account_rk, count(*) AS row_count FROM md_account_d GROUP BY ALL HAVING count(*) > 1
