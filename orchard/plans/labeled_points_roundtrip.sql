SELECT cnt::DOUBLE AS label, [temp, atemp, hum, windspeed] AS features FROM rentals WHERE hum IS NOT NULL
