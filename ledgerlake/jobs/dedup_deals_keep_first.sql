-- Deal table keeping the first delivered row per version key.
SELECT deal_rk, effective_from_date, deal_num, deal_name, deal_sum, client_rk, agreement_rk, deal_start_date, department_rk, product_rk, deal_type_cd, effective_to_date, feed_row FROM (SELECT * FROM deal_info QUALIFY row_number() OVER (PARTITION BY deal_rk, effective_from_date ORDER BY feed_row) = 1)
