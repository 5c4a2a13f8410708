SELECT run_id, line_no, kind, trim(line, @BLANKS) AS line,
       count(*) FILTER (kind = 'retry') OVER (PARTITION BY run_id ORDER BY line_no)
           AS retries_so_far,
       kind <> 'retry' AND count(*) FILTER (kind <> 'retry')
           OVER (PARTITION BY run_id ORDER BY line_no DESC) <= 10 AS recent
FROM (SELECT DISTINCT *, CASE WHEN contains(line, 'Retrying') THEN 'retry'
                              WHEN regexp_matches(line, 'ERROR|Exception') THEN 'error'
                              WHEN contains(line, 'WARNING') THEN 'warning' END AS kind
      FROM log_lines)
WHERE kind IS NOT NULL
