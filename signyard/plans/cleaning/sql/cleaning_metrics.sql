-- uses: backfill_locations, quarantine_rejected_sites
SELECT r.upload_id, count(*) AS input_rows, count(s.row_id) AS deduped_rows,
       count(*) FILTER (needed) AS empty_location,
       count(b.location) FILTER (needed) AS geocode_success,
       empty_location - geocode_success AS geocode_failed,
       count(*) FILTER (reason = 'no_image') AS dropped_images,
       count(*) FILTER (reason = 'no_coordinates') AS dropped_coords,
       deduped_rows - dropped_images - dropped_coords AS validated_rows,
       if(dropped_images + dropped_coords > 0, 'SUCCESS_WITH_DROPS', 'SUCCESS') AS status
FROM site_rows r
LEFT JOIN standardize_sites s ON s.row_id = r.row_id
LEFT JOIN backfill_locations b ON b.row_id = s.row_id
LEFT JOIN quarantine_rejected_sites q ON q.row_id = r.row_id
GROUP BY r.upload_id
