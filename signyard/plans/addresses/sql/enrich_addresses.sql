-- uses: parse_addresses
SELECT row_id, formatted AS google_location, if(a.city <> '', a.city, i.city) AS city,
       if(a.area <> '', a.area, i.area) AS area, if(a.street <> '', a.street, i.area) AS street
FROM site_inventory i LEFT JOIN parse_addresses a USING (lat, lon)
