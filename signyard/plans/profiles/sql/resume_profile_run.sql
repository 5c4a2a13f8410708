-- uses: batch_outcomes
SELECT sheet_id, batch_num,
       if(batch_num <= count(*) OVER (PARTITION BY sheet_id) // 2, 1, 2) AS phase,
       coalesce(attempt, 4) AS calls, successes + errors AS results, successes, errors
FROM formed_batches JOIN batch_outcomes USING (sheet_id, batch_num)
