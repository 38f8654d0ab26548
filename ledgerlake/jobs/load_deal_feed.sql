-- Stored deal table after loading the feed into an empty target.
SELECT deal_rk, effective_from_date, deal_num, deal_name, deal_sum, client_rk, agreement_rk, deal_start_date, department_rk, product_rk, deal_type_cd, effective_to_date FROM deal_info
WHERE deal_rk IS NOT NULL AND effective_from_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY deal_rk, effective_from_date ORDER BY feed_row DESC) = 1
