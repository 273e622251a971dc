-- Most used trimmed booking channel per customer over current bookings; ties to the smallest, NULL last.
WITH cur AS (
    SELECT * FROM (
        SELECT customer_id, trim(booking_channel) AS ch,
               row_number() OVER (PARTITION BY booking_id ORDER BY extracted_at DESC) AS rn
        FROM bookings WHERE booking_id IS NOT NULL) WHERE rn = 1 AND customer_id IS NOT NULL),
counts AS (SELECT customer_id, ch, count(*) AS n FROM cur GROUP BY customer_id, ch)
SELECT customer_id, ch AS top_channel, n AS channel_count FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, ch ASC NULLS LAST) AS r FROM counts)
WHERE r = 1
