-- uses: nearest_place
SELECT DISTINCT lat, lon,
       nullif(concat_ws(', ', 'Near ' || nullif(name, ''), nullif(street, ''), nullif(n.area, ''),
                        nullif(n.city, '')), '') AS formatted,
       n.city, n.area, street
FROM site_inventory JOIN nearest_place n USING (row_id)
WHERE place_id IS NOT NULL
