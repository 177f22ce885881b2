SELECT test_date, student FROM comp_keys
