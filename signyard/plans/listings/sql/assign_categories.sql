-- uses: merge_category_fixes
WITH cleaned AS (
    SELECT row_id, if(format_type IS NULL OR format_type = 'nan', '',
                      regexp_replace(trim(format_type, @BLANKS), '[@SPACE]+', '_', 'g')) AS format,
           regexp_replace(lower(format), '[@SPACE_]', '', 'g') AS format_key
    FROM site_inventory
)
SELECT row_id, format AS format_type, format_key, category_id
FROM cleaned
LEFT JOIN merge_category_fixes ON format_key = regexp_replace(lower(name), '[@SPACE_]', '', 'g')
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY seq DESC) = 1
