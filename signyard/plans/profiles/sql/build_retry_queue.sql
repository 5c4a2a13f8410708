-- uses: build_profiles
SELECT p.row_id, p.sheet_id, p.batch_num, i.billboard_id,
       CASE WHEN attempt IS NULL THEN 'batch_failed' WHEN count(a.pos) = 0 THEN 'unanswered'
            ELSE 'rejected' END AS reason,
       arg_min(coalesce(message, 'Unknown error'), a.pos) AS error
FROM plan_profile_batches p
JOIN formed_batches USING (sheet_id, batch_num)
JOIN site_inventory i ON i.row_id = p.row_id
LEFT JOIN build_profiles a
    ON a.origin = 'service' AND a.sheet_id = p.sheet_id AND a.batch_num = p.batch_num
   AND a.billboard_id IS NOT DISTINCT FROM i.billboard_id
GROUP BY p.row_id, p.sheet_id, p.batch_num, i.billboard_id, attempt
HAVING count(*) FILTER (status = 'success') = 0
