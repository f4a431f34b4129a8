SELECT cnt::DOUBLE AS label, [temp, atemp, hum, windspeed, holiday::DOUBLE, workingday::DOUBLE] AS features
FROM rentals WHERE hum IS NOT NULL
