-- uses: neighbouring_sites
SELECT row_id_a, row_id_b, format_key, distance_m
FROM neighbouring_sites
WHERE row_id_a < row_id_b AND NOT is_known
