SELECT nullif(COLUMNS(*), '') FROM raw_used_car_listings
