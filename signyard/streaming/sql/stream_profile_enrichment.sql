-- uses: plan_profile_batches
SELECT row_id, sheet_id, billboard_id,
       CASE WHEN skipped THEN 'skipped' WHEN lat + lon IS NULL THEN 'error' ELSE 'success' END
           AS status,
       if(status = 'error', 'no position', NULL) AS error,
       if(status = 'success', location, NULL) AS title
FROM site_inventory JOIN plan_profile_batches USING (row_id, sheet_id)
