SELECT run_id,
       arg_min(rtrim(regexp_extract(line, 'View at (https://[^@SPACE]+)', 1), '.'), line_no)
           FILTER (regexp_matches(line, 'View at https://[^@SPACE]')) AS dashboard_url,
       arg_max(trim(regexp_extract(line, '(?s)Saving Output:(.*?)(\.\.\.|$)', 1), @BLANKS), line_no)
           FILTER (contains(line, 'Saving Output:')) AS output_file,
       arg_max(trim(split_part(line, '>>>', 2), @BLANKS), line_no)
           FILTER (contains(line, 'FLOW_RUN_ID >>>')) AS flow_run_id,
       bool_or(contains(line, 'PIPELINE_COMPLETE >>>')) IS TRUE AS completed
FROM log_lines
GROUP BY run_id
