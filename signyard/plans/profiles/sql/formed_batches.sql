-- uses: plan_profile_batches, judged_replies
SELECT sheet_id, batch_num, count(*) AS sent,
       (SELECT min(attempt) FROM judged_replies r
        WHERE usable AND attempt BETWEEN 1 AND 4
          AND r.sheet_id = p.sheet_id AND r.batch_num = p.batch_num) AS attempt
FROM plan_profile_batches p
WHERE NOT skipped
GROUP BY sheet_id, batch_num
