-- Loan-holiday mart: one row per deal version.
WITH d AS (SELECT * FROM deal_info QUALIFY row_number() OVER (PARTITION BY deal_rk, effective_from_date ORDER BY feed_row) = 1),
h AS (SELECT * FROM loan_holiday QUALIFY row_number() OVER (PARTITION BY deal_rk, effective_from_date ORDER BY
  loan_holiday_type_cd ASC NULLS FIRST, loan_holiday_start_date ASC NULLS FIRST, loan_holiday_finish_date ASC NULLS FIRST,
  loan_holiday_fact_finish_date ASC NULLS FIRST, loan_holiday_finish_flg ASC NULLS FIRST,
  loan_holiday_last_possible_date ASC NULLS FIRST, effective_to_date ASC NULLS FIRST) = 1),
pr AS (SELECT * FROM product QUALIFY row_number() OVER (PARTITION BY product_rk, effective_from_date ORDER BY feed_row) = 1),
mart AS (
  SELECT d.deal_rk, h.effective_from_date, h.effective_to_date, d.agreement_rk, d.client_rk, d.department_rk,
    d.product_rk, pr.product_name, d.deal_type_cd, d.deal_start_date, d.deal_name, d.deal_num AS deal_number, d.deal_sum,
    h.loan_holiday_type_cd, h.loan_holiday_start_date, h.loan_holiday_finish_date, h.loan_holiday_fact_finish_date,
    h.loan_holiday_finish_flg, h.loan_holiday_last_possible_date
  FROM d LEFT JOIN h ON h.deal_rk = d.deal_rk AND h.effective_from_date = d.effective_from_date
  LEFT JOIN pr ON pr.product_rk = d.product_rk AND pr.effective_from_date = d.effective_from_date
)
SELECT * FROM mart
