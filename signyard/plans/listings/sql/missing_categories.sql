-- uses: assign_categories
SELECT sheet_id, a.format_type, count(*) AS sites
FROM assign_categories a JOIN site_inventory USING (row_id)
WHERE category_id IS NULL AND a.format_type <> ''
GROUP BY ALL
