-- The sellers table after two overwriting writes: exactly the sellers rows.
SELECT * FROM sellers
