-- Customer state codes swapped for trimmed state names; unknown codes drop out.
SELECT c.customer_id, c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city,
       trim(t.state_name, ' ') AS customer_state, trim(t.state_code, ' ') AS customer_state_abbr
FROM customers c JOIN states t ON c.customer_state = t.state_code
