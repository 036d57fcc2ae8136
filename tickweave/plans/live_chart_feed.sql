-- Every bar and average record as one tagged feed.
SELECT 'bar' AS source, "offset", key, json_extract_string(j, '$.type') AS kind, json_extract_string(j, '$.symbol') AS symbol,
       timezone('UTC', TRY_CAST(json_extract_string(j, '$.end') AS TIMESTAMPTZ)) AS "end", value
FROM (SELECT *, CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN value::JSON END END AS j FROM bar_log)
UNION ALL
SELECT 'average' AS source, "offset", key, json_extract_string(j, '$.type') AS kind, json_extract_string(j, '$.symbol') AS symbol,
       timezone('UTC', TRY_CAST(json_extract_string(j, '$.end') AS TIMESTAMPTZ)) AS "end", value
FROM (SELECT *, CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN value::JSON END END AS j FROM average_log)
