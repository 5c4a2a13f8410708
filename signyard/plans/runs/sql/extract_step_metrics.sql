WITH reports AS (
    SELECT DISTINCT run_id, line_no, regexp_extract(line, '(?s)>>> (.*)', 1) AS said,
           string_split(said, '|') AS pieces
    FROM log_lines WHERE line LIKE '%>>> Step%'
)
SELECT run_id, line_no, pos::INT AS pos, trim(pieces[1], @BLANKS) AS step,
       trim(split_part(piece, ':', 1), @BLANKS) AS metric,
       coalesce(array_to_string(
           list_transform(regexp_extract_all(replace(metric, '_', ' '), '\pL+|\PL+'),
                          lambda w: upper(w[1]) || lower(w[2:])), ''), '') AS label,
       trim(regexp_extract(piece, '(?s):(.*)', 1), @BLANKS) AS value,
       said LIKE '%Progress%' AS is_progress
FROM (SELECT *, unnest(pieces[2:]) AS piece, generate_subscripts(pieces[2:], 1) AS pos FROM reports)
WHERE piece LIKE '%:%'
