-- uses: geocoder_answers
SELECT lat, lon, found, formatted, city, area, street
FROM geocoder_answers
QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY fetched_at DESC, reply_id DESC) = 1
