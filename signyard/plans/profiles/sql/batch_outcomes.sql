-- uses: build_profiles
SELECT sheet_id, batch_num, sent, attempt IS NULL AS failed,
       count(*) FILTER (status = 'success') AS successes, count(pos) - successes AS errors,
       coalesce((list(coalesce(message, 'Unknown error') ORDER BY pos)
                 FILTER (origin = 'service' AND status IS DISTINCT FROM 'success'))[:3], [])
           AS first_errors
FROM formed_batches LEFT JOIN build_profiles USING (sheet_id, batch_num)
GROUP BY sheet_id, batch_num, sent, attempt
