SELECT name, last(id ORDER BY entry_id) AS category_id,
       row_number() OVER (ORDER BY min(entry_id)) AS seq, count(*) AS saves
FROM (SELECT *, trim(category_id, @BLANKS) AS id FROM category_entries)
WHERE id <> ''
GROUP BY name
