-- uses: missing_categories
-- levenshtein() counts bytes, so each pair's letters are first renamed to single-byte ones.
WITH formats AS (
    SELECT format_type, count(*) AS sheets, sum(sites)::BIGINT AS sites,
           regexp_replace(lower(format_type), '[@SPACE_]', '', 'g') AS a
    FROM missing_categories GROUP BY format_type
), pairs AS (
    SELECT format_type, name, category_id, seq,
           array_to_string(list_sort(list_distinct(string_split(a || b, ''))), '') AS letters,
           array_to_string(list_transform(range(1, 128), lambda c: chr(c::INT)), '') AS bytes,
           levenshtein(translate(a, letters, bytes), translate(b, letters, bytes))::INT AS distance
    FROM formats
    JOIN (SELECT *, regexp_replace(lower(name), '[@SPACE_]', '', 'g') AS b
          FROM merge_category_fixes) ON abs(length(a) - length(b)) <= 2
)
SELECT format_type, sheets, sites, name AS suggested_name, category_id, distance
FROM formats LEFT JOIN (SELECT * FROM pairs WHERE distance <= 2) USING (format_type)
QUALIFY row_number() OVER (PARTITION BY format_type ORDER BY distance, seq DESC) = 1
