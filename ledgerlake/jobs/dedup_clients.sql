-- Client table with one row per version key.
SELECT * FROM client QUALIFY row_number() OVER (PARTITION BY client_rk, effective_from_date
  ORDER BY effective_to_date ASC NULLS FIRST, client_name ASC NULLS FIRST, client_type_cd ASC NULLS FIRST) = 1
