-- uses: resolve_coordinates, parse_addresses
SELECT row_id, titled AS city, coalesce(district, titled) AS district,
       if(needed, formatted, location) AS location, needed
FROM (SELECT row_id, lat, lon, district, location,
             if(city = '', '', array_to_string(
                 list_transform(regexp_extract_all(city, '\pL+|\PL+'),
                                lambda w: upper(w[1]) || lower(w[2:])), '')) AS titled,
             coalesce(trim(location, @BLANKS), '') = '' AND lat + lon IS NOT NULL AS needed
      FROM site_rows JOIN resolve_coordinates USING (row_id))
LEFT JOIN parse_addresses USING (lat, lon)
