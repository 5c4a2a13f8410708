-- Every recorded reply with the address that it gives.
WITH documents AS (
    SELECT *, if(http_status = 200 AND json_valid(body), body, '{}') AS doc,
           ((doc ->> '$.status') = 'OK' AND json_array_length(doc, '$.results') > 0) IS TRUE
               AS found,
           if(found, doc -> '$.results[0]', NULL) AS result
    FROM geocoder_replies
), roles AS (
    SELECT *, list_transform(
        from_json(result -> '$.address_components', '[{"long_name": "TEXT", "types": ["TEXT"]}]'),
        lambda c: {name: c.long_name,
                   role: CASE WHEN list_contains(c.types, 'locality') THEN 'city'
                              WHEN list_has_any(c.types, ['sublocality', 'neighborhood'])
                                  THEN 'area'
                              WHEN list_contains(c.types, 'route') THEN 'street' END}) AS parts
    FROM documents
)
SELECT reply_id, lat, lon, fetched_at, http_status, found,
       result ->> '$.formatted_address' AS formatted,
       list_filter(parts, lambda p: p.role = 'city')[-1].name AS city,
       list_filter(parts, lambda p: p.role = 'area')[-1].name AS area,
       list_filter(parts, lambda p: p.role = 'street')[-1].name AS street
FROM roles
