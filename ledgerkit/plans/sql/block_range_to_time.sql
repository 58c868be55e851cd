SELECT * FROM block_covers WHERE regexp_matches(table_name, '^alpha[_.]')
