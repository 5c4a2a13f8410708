-- uses: audit_coordinate_order
SELECT row_id, upload_id, r.lon AS lat, r.lat AS lon, exchanged AS confirmed
FROM position_readings r JOIN audit_coordinate_order USING (upload_id)
WHERE verdict = 'swapped' AND r.lat IS NOT NULL AND NOT as_read
