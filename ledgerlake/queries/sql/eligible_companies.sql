SELECT * EXCLUDE (real_estate) FROM universe_rows WHERE NOT real_estate
