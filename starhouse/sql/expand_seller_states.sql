-- Seller state codes swapped for state names (untrimmed); unknown codes drop out.
SELECT s.seller_id, s.seller_zip_code_prefix, s.seller_city, t.state_name AS seller_state,
       t.state_code AS seller_state_abbr
FROM sellers s JOIN states t ON s.seller_state = t.state_code
