-- uses: step_timeline
SELECT task, count(*) AS steps, count(*) FILTER (status = 'Completed') AS completed,
       count(*) FILTER (status = 'Failed') AS failed,
       count(*) FILTER (status = 'Running') AS running,
       avg(took) AS mean_seconds, median(took) AS median_seconds, max(took) AS max_seconds
FROM (SELECT *, if(status = 'Completed', (epoch_us(end_time) - epoch_us(start_time)) / 1e6, NULL)
                AS took
      FROM step_timeline)
GROUP BY task
