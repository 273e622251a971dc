-- Latest cost row per flight with each component as a percentage of the total (rows per flight are copies).
WITH c AS (
    SELECT DISTINCT flight_id, route_id, trim(aircraft_type) AS aircraft_type,
           CASE WHEN regexp_full_match(replace(replace(replace(replace(regexp_replace(fuel_cost_usd, '^\s+|\s+$', '', 'g'), '$', ''), ' ', ''), chr(160), ''), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(replace(replace(replace(regexp_replace(fuel_cost_usd, '^\s+|\s+$', '', 'g'), '$', ''), ' ', ''), chr(160), ''), ',', '.') AS DOUBLE) END AS fuel_cost_usd,
           CASE WHEN regexp_full_match(replace(replace(replace(replace(regexp_replace(crew_cost_usd, '^\s+|\s+$', '', 'g'), '$', ''), ' ', ''), chr(160), ''), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(replace(replace(replace(regexp_replace(crew_cost_usd, '^\s+|\s+$', '', 'g'), '$', ''), ' ', ''), chr(160), ''), ',', '.') AS DOUBLE) END AS crew_cost_usd,
           CASE WHEN regexp_full_match(replace(replace(replace(replace(regexp_replace(airport_handling_usd, '^\s+|\s+$', '', 'g'), '$', ''), ' ', ''), chr(160), ''), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(replace(replace(replace(regexp_replace(airport_handling_usd, '^\s+|\s+$', '', 'g'), '$', ''), ' ', ''), chr(160), ''), ',', '.') AS DOUBLE) END AS airport_handling_usd,
           CASE WHEN regexp_full_match(replace(replace(replace(replace(regexp_replace(maintenance_usd, '^\s+|\s+$', '', 'g'), '$', ''), ' ', ''), chr(160), ''), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(replace(replace(replace(regexp_replace(maintenance_usd, '^\s+|\s+$', '', 'g'), '$', ''), ' ', ''), chr(160), ''), ',', '.') AS DOUBLE) END AS maintenance_usd,
           CASE WHEN regexp_full_match(replace(replace(replace(replace(regexp_replace(total_cost_usd, '^\s+|\s+$', '', 'g'), '$', ''), ' ', ''), chr(160), ''), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(replace(replace(replace(regexp_replace(total_cost_usd, '^\s+|\s+$', '', 'g'), '$', ''), ' ', ''), chr(160), ''), ',', '.') AS DOUBLE) END AS total_cost_usd,
           CASE WHEN regexp_full_match(replace(replace(replace(replace(regexp_replace(cost_per_seat_usd, '^\s+|\s+$', '', 'g'), '$', ''), ' ', ''), chr(160), ''), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(replace(replace(replace(regexp_replace(cost_per_seat_usd, '^\s+|\s+$', '', 'g'), '$', ''), ' ', ''), chr(160), ''), ',', '.') AS DOUBLE) END AS cost_per_seat_usd
    FROM flight_costs WHERE flight_id IS NOT NULL)
SELECT flight_id, route_id, aircraft_type, fuel_cost_usd, crew_cost_usd, airport_handling_usd, maintenance_usd,
       total_cost_usd, cost_per_seat_usd,
       round(CASE WHEN total_cost_usd > 0 THEN fuel_cost_usd / total_cost_usd * 100 END, 1) AS fuel_pct,
       round(CASE WHEN total_cost_usd > 0 THEN crew_cost_usd / total_cost_usd * 100 END, 1) AS crew_pct,
       round(CASE WHEN total_cost_usd > 0 THEN airport_handling_usd / total_cost_usd * 100 END, 1) AS handling_pct,
       round(CASE WHEN total_cost_usd > 0 THEN maintenance_usd / total_cost_usd * 100 END, 1) AS maintenance_pct
FROM c
