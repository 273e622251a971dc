-- Routes with both airports' city and country (exact match on the staged codes) and a return-route flag.
WITH r AS (
    SELECT route_id, trim(origin_airport_code) AS o, trim(destination_airport_code) AS d, trim(route_type) AS route_type,
           CAST(distance_km AS INTEGER) AS distance_km, CAST(block_time_min AS INTEGER) AS block_time_min
    FROM routes WHERE route_id IS NOT NULL),
a AS (SELECT upper(trim(airport_code)) AS code, trim(city) AS city, trim(country) AS country
      FROM airports WHERE airport_code IS NOT NULL)
SELECT r.route_id, r.o AS origin_airport_code, r.d AS destination_airport_code, r.route_type, r.distance_km,
       r.block_time_min, ao.city AS origin_city, ao.country AS origin_country, ad.city AS destination_city,
       ad.country AS destination_country,
       CASE WHEN EXISTS (SELECT 1 FROM r r2 WHERE r2.o = r.d AND r2.d = r.o) THEN 1 ELSE 0 END AS has_return_route
FROM r LEFT JOIN a ao ON ao.code = r.o LEFT JOIN a ad ON ad.code = r.d
