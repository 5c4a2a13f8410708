WITH RECURSIVE identified AS (
    SELECT vendor_id, file_name, site, image_urls,
           min(row_id) OVER (PARTITION BY vendor_id, file_name, site) AS node
    FROM (SELECT *, trim(billboard_id, @BLANKS) AS site FROM site_rows) WHERE site <> ''
), photos AS (
    SELECT * FROM (SELECT DISTINCT node, trim(piece, @BLANKS) AS photo
                   FROM (SELECT node, unnest(string_split(image_urls, ',')) AS piece
                         FROM identified))
    WHERE starts_with(photo, 'http')
    QUALIFY count(*) OVER (PARTITION BY photo) <= 20
), links AS (
    SELECT DISTINCT a.node AS here, b.node AS there FROM photos a JOIN photos b USING (photo)
), reached(node, origin) AS (
    SELECT node, node FROM identified
    UNION
    SELECT there, origin FROM reached JOIN links ON here = node WHERE origin < there
)
SELECT vendor_id, file_name, site AS billboard_id, group_id, count(*) OVER w AS group_size,
       count(DISTINCT vendor_id) OVER w AS vendor_count
FROM (SELECT node, min(origin) AS group_id FROM reached GROUP BY node)
JOIN (SELECT DISTINCT vendor_id, file_name, site, node FROM identified) USING (node)
WINDOW w AS (PARTITION BY group_id)
