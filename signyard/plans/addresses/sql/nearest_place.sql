SELECT row_id, place_id, name, street, n.area, n.city, distance_m
FROM site_inventory LEFT JOIN (
    SELECT row_id, p.*,
           12742000 * asin(sqrt(least(1, abs(
               sin(radians(p.lat - i.lat) / 2) ** 2
               + cos(radians(i.lat)) * cos(radians(p.lat)) * sin(radians(p.lon - i.lon) / 2) ** 2
           )))) AS distance_m
    FROM site_inventory i JOIN places p ON p.lat BETWEEN i.lat - 0.003 AND i.lat + 0.003
    WHERE abs(i.lat) <= 90 AND abs(i.lon) <= 180 AND abs(p.lat) <= 90 AND abs(p.lon) <= 180
      AND distance_m <= 250
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY round(distance_m, 6), place_id) = 1
) n USING (row_id)
