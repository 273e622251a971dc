-- One row per current flight on a known route with booking, cost and sentiment measures.
WITH fl AS (
    SELECT * FROM (
        SELECT flight_id, route_id,
               TRY_CAST(trim(scheduled_departure) AS TIMESTAMP) AS sched,
               CAST(seat_capacity AS INTEGER) AS seat_capacity,
               upper(trim(flight_status)) AS status,
               CAST(delay_min AS INTEGER) AS delay_min,
               row_number() OVER (PARTITION BY flight_id ORDER BY extracted_at DESC) AS rn
        FROM flights WHERE flight_id IS NOT NULL) WHERE rn = 1),
b AS (
    SELECT * FROM (
        SELECT flight_id, upper(trim(booking_status)) AS st,
               CASE WHEN regexp_full_match(replace(replace(replace(replace(regexp_replace(ticket_price_usd, '^\s+|\s+$', '', 'g'), '$', ''), ' ', ''), chr(160), ''), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(replace(replace(replace(regexp_replace(ticket_price_usd, '^\s+|\s+$', '', 'g'), '$', ''), ' ', ''), chr(160), ''), ',', '.') AS DOUBLE) END AS t,
               CASE WHEN regexp_full_match(replace(replace(replace(replace(regexp_replace(ancillary_revenue_usd, '^\s+|\s+$', '', 'g'), '$', ''), ' ', ''), chr(160), ''), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(replace(replace(replace(regexp_replace(ancillary_revenue_usd, '^\s+|\s+$', '', 'g'), '$', ''), ' ', ''), chr(160), ''), ',', '.') AS DOUBLE) END AS a,
               row_number() OVER (PARTITION BY booking_id ORDER BY extracted_at DESC) AS rn
        FROM bookings WHERE booking_id IS NOT NULL) WHERE rn = 1),
ba AS (
    SELECT flight_id,
           count(*) FILTER (WHERE st IN ('CONFIRMED', 'FLOWN')) AS sold,
           CAST(sum(CAST(t AS DECIMAL(38,9))) FILTER (WHERE st IN ('CONFIRMED', 'FLOWN')) AS DOUBLE) AS tick,
           CAST(sum(CAST(a AS DECIMAL(38,9))) FILTER (WHERE st IN ('CONFIRMED', 'FLOWN')) AS DOUBLE) AS anc,
           CAST(sum(CAST(t + a AS DECIMAL(38,9))) FILTER (WHERE st IN ('CONFIRMED', 'FLOWN')) AS DOUBLE) AS tot,
           count(*) FILTER (WHERE st IN ('CONFIRMED', 'FLOWN') AND a > 0) AS bwa,
           count(*) FILTER (WHERE st = 'NO SHOW') AS ns
    FROM b GROUP BY flight_id),
c AS (
    SELECT DISTINCT flight_id, CASE WHEN regexp_full_match(replace(replace(replace(replace(regexp_replace(total_cost_usd, '^\s+|\s+$', '', 'g'), '$', ''), ' ', ''), chr(160), ''), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(replace(replace(replace(regexp_replace(total_cost_usd, '^\s+|\s+$', '', 'g'), '$', ''), ' ', ''), chr(160), ''), ',', '.') AS DOUBLE) END AS cost
    FROM flight_costs WHERE flight_id IS NOT NULL),
sig AS (
    SELECT flight_id,
           CASE upper(trim(nlp_sentiment)) WHEN 'POSITIF' THEN 1 WHEN 'NEUTRE' THEN 0
                WHEN 'NÉGATIF' THEN -1 WHEN 'NEGATIF' THEN -1 END AS score,
           CAST(rating_1_5 AS INTEGER) AS rating
    FROM reviews WHERE review_id IS NOT NULL AND flight_id IS NOT NULL
    UNION ALL
    SELECT flight_id, -1, NULL FROM complaints WHERE complaint_id IS NOT NULL AND flight_id IS NOT NULL),
sa AS (
    SELECT flight_id, round(avg(score), 3) AS avg_sentiment, round(avg(rating), 2) AS avg_rating,
           count(*) AS signal_count
    FROM sig GROUP BY flight_id)
SELECT fl.flight_id, fl.route_id, CAST(fl.sched AS DATE) AS flight_date, fl.seat_capacity,
       coalesce(ba.sold, 0) AS seats_sold, coalesce(ba.tick, 0) AS ticket_revenue_usd,
       coalesce(ba.anc, 0) AS ancillary_revenue_usd, coalesce(ba.tot, 0) AS total_revenue_usd,
       coalesce(ba.bwa, 0) AS bookings_with_ancillary, coalesce(ba.ns, 0) AS no_show_count,
       round(CASE WHEN fl.seat_capacity > 0 THEN coalesce(ba.sold, 0) / fl.seat_capacity END, 4) AS load_factor,
       c.cost AS total_cost_usd, coalesce(ba.tot, 0) - coalesce(c.cost, 0) AS flight_margin_usd,
       round(CASE WHEN coalesce(ba.sold, 0) > 0 THEN coalesce(ba.tick, 0) / ba.sold END, 2) AS yield_usd,
       sa.avg_sentiment, sa.avg_rating, sa.signal_count,
       CASE WHEN fl.status = 'ON TIME' THEN 1 ELSE 0 END AS is_on_time,
       CASE WHEN fl.status = 'DELAYED' THEN 1 ELSE 0 END AS is_delayed,
       CASE WHEN fl.status = 'CANCELLED' THEN 1 ELSE 0 END AS is_cancelled,
       CASE WHEN fl.delay_min > 60 THEN 1 ELSE 0 END AS is_severely_delayed
FROM fl
JOIN (SELECT DISTINCT route_id FROM routes WHERE route_id IS NOT NULL) r USING (route_id)
LEFT JOIN ba USING (flight_id)
LEFT JOIN c USING (flight_id)
LEFT JOIN sa USING (flight_id)
