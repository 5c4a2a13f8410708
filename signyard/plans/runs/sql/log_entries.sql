-- Entries in two views: 'full' keeps every line, 'quiet' drops indentation and progress lines.
WITH views AS (
    SELECT 'full' AS view, run_id, line_no, rtrim(line, @BLANKS) AS line FROM log_lines
    UNION
    SELECT 'quiet', run_id, line_no, trim(line, @BLANKS) FROM log_lines
    WHERE line NOT LIKE '%Step 2 Progress%'
), parsed AS (
    SELECT *, regexp_extract(
               line,
               '(?s)^(\d\d:\d\d:\d\d\.\d\d\d)[@SPACE]+\|[@SPACE]+([A-Z]+)[@SPACE]+\|[@SPACE]+'
                   || '(.*?)[@SPACE]+-[@SPACE]+(.*)',
               ['clock', 'level', 'source', 'message']) AS h
    FROM views WHERE line <> ''
), placed AS (
    SELECT *, coalesce(max(line_no) FILTER (h.level <> '')
                           OVER (PARTITION BY view, run_id ORDER BY line_no), line_no) AS opener
    FROM parsed
)
SELECT view, run_id, line_no, h.clock AS log_time, if(h.level = '', 'RAW', h.level) AS level,
       if(h.level = '', 'System', h.source) AS source, if(h.level = '', line, h.message) AS message,
       coalesce((SELECT string_agg(d.line, chr(10) ORDER BY d.line_no) FROM placed d
                 WHERE d.view = e.view AND d.run_id = e.run_id AND d.opener = e.line_no
                   AND d.line_no <> d.opener), '') AS details
FROM placed e
WHERE line_no = opener
