-- uses: position_readings
SELECT upload_id, count(lat) AS positioned, count(*) FILTER (as_read) AS near_as_read,
       count(*) FILTER (exchanged) AS near_swapped,
       CASE sign(near_swapped - near_as_read) WHEN 1 THEN 'swapped' WHEN -1 THEN 'ok'
            ELSE 'unknown' END AS verdict
FROM position_readings
GROUP BY upload_id
