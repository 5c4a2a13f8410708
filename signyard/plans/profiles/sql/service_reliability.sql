-- uses: judged_replies
SELECT (received_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS calls,
       count(*) FILTER (usable) AS usable, count(*) FILTER (http_status IS NULL) AS timeouts,
       count(*) FILTER (http_status <> 200) AS http_errors,
       count(*) FILTER (http_status = 200 AND NOT usable) AS bad_bodies,
       count(*) FILTER (attempt > 1) AS retries, count(*) FILTER (attempt > 1 AND usable) AS rescued
FROM judged_replies
GROUP BY 1
