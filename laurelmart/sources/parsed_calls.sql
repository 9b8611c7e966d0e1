-- The distinct calls, with the headers and entries of the good ones.
WITH opened AS (
    SELECT *, CASE WHEN http_status = 200 THEN json_extract(TRY_CAST(payload AS JSON), '$.resultSets[0]') END AS result
    FROM (SELECT DISTINCT * FROM api_responses)
), judged AS (
    SELECT *,
           NOT coalesce(json_type(result, '$.headers') = 'ARRAY'
                        AND json_type(result, '$.rowSet') = 'ARRAY'
                        AND list_has_all(['VARCHAR'], json_type(result, '$.headers[*]'))
                        AND list_has_all(['ARRAY'], json_type(result, '$.rowSet[*]')), false) AS failed
    FROM opened
)
SELECT * EXCLUDE (result),
       CASE WHEN NOT failed THEN json_extract_string(result, '$.headers[*]') END AS headers,
       CASE WHEN NOT failed THEN json_extract(result, '$.rowSet[*]') END AS entries,
       len(entries) AS award_rows
FROM judged
