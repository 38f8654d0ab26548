-- Stored product table after the reload.
SELECT product_rk, effective_from_date, product_name, effective_to_date FROM product
WHERE product_rk IS NOT NULL AND effective_from_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_rk, effective_from_date ORDER BY feed_row DESC) = 1
