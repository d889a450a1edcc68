SELECT * FROM clean_towers
