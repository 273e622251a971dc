-- Money text of booking ticket prices read as doubles, one row per raw booking row.
SELECT booking_id, extracted_at, ticket_price_usd AS raw_ticket_price,
       CASE WHEN regexp_full_match(replace(replace(replace(replace(regexp_replace(ticket_price_usd, '^\s+|\s+$', '', 'g'), '$', ''), ' ', ''), chr(160), ''), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(replace(replace(replace(regexp_replace(ticket_price_usd, '^\s+|\s+$', '', 'g'), '$', ''), ' ', ''), chr(160), ''), ',', '.') AS DOUBLE) END AS ticket_price
FROM bookings
