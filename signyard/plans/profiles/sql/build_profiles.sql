-- uses: formed_batches, flatten_profile_replies
SELECT sheet_id, 0::BIGINT AS batch_num,
       row_number() OVER (PARTITION BY sheet_id ORDER BY min(row_id)) AS pos, 'skipped' AS origin,
       billboard_id, 'skipped' AS status, 'Already exists in database' AS message,
       NULL::TEXT AS title
FROM plan_profile_batches JOIN site_inventory USING (row_id, sheet_id)
WHERE skipped
GROUP BY sheet_id, billboard_id
UNION ALL
SELECT sheet_id, batch_num, pos, 'service', billboard_id, status, error, title
FROM formed_batches JOIN flatten_profile_replies USING (sheet_id, batch_num, attempt)
UNION ALL
SELECT sheet_id, batch_num, pos, 'failed', billboard_id, 'error', NULL, NULL
FROM formed_batches
JOIN plan_profile_batches USING (sheet_id, batch_num)
JOIN site_inventory USING (row_id, sheet_id)
WHERE attempt IS NULL
