-- uses: flatten_profile_replies
SELECT billboard_id, profile, received_at
FROM flatten_profile_replies JOIN judged_replies USING (sheet_id, batch_num, attempt)
WHERE status = 'success' AND billboard_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY billboard_id
                           ORDER BY (received_at, sheet_id, batch_num, attempt, pos) DESC) = 1
