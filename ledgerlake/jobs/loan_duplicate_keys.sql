-- Repeated version keys of the loan sources.
SELECT 'rd.deal_info' AS table_name, deal_rk AS key_rk, effective_from_date, count(*) AS row_count FROM deal_info GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'rd.loan_holiday', deal_rk, effective_from_date, count(*) FROM loan_holiday GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'rd.product', product_rk, effective_from_date, count(*) FROM product GROUP BY ALL HAVING count(*) > 1
