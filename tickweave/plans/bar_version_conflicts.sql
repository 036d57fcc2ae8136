-- Bar seconds published more than once, whether versions disagree, and the kept offset.
WITH bar_parsed AS (
    SELECT "offset", "partition", ingest_time, key, value, CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN value::JSON END END AS j
    FROM bar_log
),
bar_decoded AS (
    SELECT "offset", "partition", ingest_time, key, value, j IS NOT NULL AS is_object,
           json_extract_string(j, '$.symbol') AS "symbol",
           json_extract_string(j, '$.type') AS "type",
           timezone('UTC', TRY_CAST(json_extract_string(j, '$.start') AS TIMESTAMPTZ)) AS "start",
           timezone('UTC', TRY_CAST(json_extract_string(j, '$.end') AS TIMESTAMPTZ)) AS "end",
           timezone('UTC', TRY_CAST(json_extract_string(j, '$.current_time') AS TIMESTAMPTZ)) AS "current_time",
           timezone('UTC', TRY_CAST(json_extract_string(j, '$.last_data_time') AS TIMESTAMPTZ)) AS "last_data_time",
           CASE WHEN json_type(j, '$.real_data_count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.real_data_count') AS BIGINT) END AS "real_data_count",
           CASE WHEN json_type(j, '$.filled_data_count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.filled_data_count') AS BIGINT) END AS "filled_data_count",
           json_extract_string(j, '$.real_or_filled') AS "real_or_filled",
           CASE WHEN json_type(j, '$.vwap_price_per_sec') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(j, '$.vwap_price_per_sec') AS DOUBLE) END AS "vwap_price_per_sec",
           CASE WHEN json_type(j, '$.size_per_sec') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.size_per_sec') AS BIGINT) END AS "size_per_sec",
           CASE WHEN json_type(j, '$.volume_till_now') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.volume_till_now') AS BIGINT) END AS "volume_till_now",
           CASE WHEN json_type(j, '$.yesterday_price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(j, '$.yesterday_price') AS DOUBLE) END AS "yesterday_price",
           CASE WHEN json_type(j, '$.price_change_percentage') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(j, '$.price_change_percentage') AS DOUBLE) END AS "price_change_percentage"
    FROM bar_parsed
),
accepted AS (SELECT * FROM bar_decoded WHERE is_object AND symbol IS NOT NULL AND start IS NOT NULL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, start
                                 ORDER BY "current_time" DESC NULLS LAST, "offset" DESC) AS rn
    FROM accepted
)
SELECT symbol, start, CAST(count(*) AS BIGINT) AS records,
       CAST(count(DISTINCT value) AS BIGINT) AS distinct_values,
       count(DISTINCT (real_data_count, size_per_sec, vwap_price_per_sec, volume_till_now)) > 1 AS conflicting,
       min("current_time") AS first_current_time, max("current_time") AS last_current_time,
       max("offset") FILTER (WHERE rn = 1) AS kept_offset
FROM ranked GROUP BY symbol, start HAVING count(*) >= 2
