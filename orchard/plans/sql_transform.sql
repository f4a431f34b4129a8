WITH r AS (SELECT DISTINCT ON (instant) * FROM rentals)
SELECT instant, (casual + registered)::BIGINT AS v_sum, temp * hum AS v_prod FROM r
