-- uses: build_profiles
WITH planned AS (
    SELECT sheet_id, count(*) AS total_records, count(pos) AS sent
    FROM plan_profile_batches GROUP BY sheet_id
), counted AS (
    SELECT sheet_id, total_records, sent, count(origin) AS result_rows,
           count(*) FILTER (status = 'success') AS won,
           count(*) FILTER (origin <> 'skipped') - won AS lost,
           10000 * won // nullif(sent, 0) AS hundredths,
           2 * (10000 * won % nullif(sent, 0)) AS twice_rest
    FROM planned LEFT JOIN build_profiles USING (sheet_id)
    GROUP BY sheet_id, total_records, sent
)
SELECT sheet_id, total_records, sent AS records_to_process, (sent + 9) // 10 AS total_batches,
       if(sent = 0, total_records, sent) AS total_processed, won AS total_success,
       lost AS total_errors, total_records - sent AS total_skipped,
       if(sent = 0, 100, (hundredths + (twice_rest + hundredths % 2 > sent)::INT) / 100)
           AS success_rate,
       result_rows
FROM counted
