-- Every recorded call once, with its results if the reply is usable.
SELECT *, if(json_valid(body), body, '{}') -> '$.results' AS results,
       (http_status = 200 AND json_type(results) = 'ARRAY') IS TRUE AS usable
FROM (SELECT DISTINCT * FROM profile_replies)
