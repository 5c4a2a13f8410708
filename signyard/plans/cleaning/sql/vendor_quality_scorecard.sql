-- uses: quarantine_rejected_sites, impute_dimensions, derive_rates
SELECT vendor_id, count(DISTINCT r.upload_id) AS uploads, count(*) AS input_rows,
       count(*) FILTER (reason = 'no_id') AS no_id,
       count(*) FILTER (reason = 'duplicate') AS duplicates,
       count(*) FILTER (reason = 'no_image') AS no_image,
       count(*) FILTER (reason = 'no_coordinates') AS no_coordinates,
       count(*) FILTER (reason IS NULL) AS valid_rows,
       count(*) FILTER (reason IS NULL AND (width_source NOT IN ('own', 'text')
                                            OR height_source NOT IN ('own', 'text')))
           AS guessed_sizes,
       count(*) FILTER (reason IS NULL AND base_source IN ('median', 'default')) AS guessed_rates,
       valid_rows / input_rows AS valid_share
FROM site_rows r
LEFT JOIN quarantine_rejected_sites USING (row_id)
LEFT JOIN impute_dimensions USING (row_id)
LEFT JOIN derive_rates USING (row_id)
GROUP BY vendor_id
