-- Trades (type not 'heartbeat') published more than once: same symbol and serial text.
WITH records AS (
    SELECT "partition", "offset", ingest_time, value
    FROM tick_log
    QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY value) = 1
),
parsed AS (
    SELECT *, CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN value::JSON END END AS j
    FROM records
),
fields AS (
    SELECT "partition", "offset", ingest_time, value,
           json_extract_string(j, '$.symbol') AS symbol,
           json_extract_string(j, '$.type') AS type,
           json_extract_string(j, '$.exchange') AS exchange,
           json_extract_string(j, '$.market') AS market,
           CASE WHEN json_type(j, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(j, '$.price') AS DOUBLE) END AS price,
           CASE WHEN json_type(j, '$.size') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.size') AS BIGINT) END AS size,
           CASE WHEN json_type(j, '$.bid') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(j, '$.bid') AS DOUBLE) END AS bid,
           CASE WHEN json_type(j, '$.ask') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(j, '$.ask') AS DOUBLE) END AS ask,
           CASE WHEN json_type(j, '$.volume') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.volume') AS BIGINT) END AS volume,
           CASE WHEN json_type(j, '$.isContinuous') = 'BOOLEAN' THEN CAST(json_extract_string(j, '$.isContinuous') AS BOOLEAN) END AS is_continuous,
           json_extract_string(j, '$.serial') AS serial,
           json_extract_string(j, '$.id') AS id,
           json_extract_string(j, '$.channel') AS channel,
           CASE WHEN json_type(j, '$.yesterday_price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(j, '$.yesterday_price') AS DOUBLE) END AS yesterday_price,
           CASE WHEN regexp_full_match(json_extract_string(j, '$.time'), '[0-9]+')
                THEN TRY_CAST(json_extract_string(j, '$.time') AS BIGINT) END AS micros,
           j IS NOT NULL AS is_object
    FROM parsed
),
ticks AS (
    SELECT *, make_timestamp(micros) AS event_time,
           (DATE '1970-01-01' + CAST((CASE WHEN (micros + 28800000000) >= 0 THEN (micros + 28800000000) // 86400000000 ELSE -((-(micros + 28800000000) + 86399999999) // 86400000000) END) AS INTEGER)) AS trade_date,
           coalesce(type <> 'heartbeat', false) AS trade,
           coalesce(type = 'heartbeat', false) AS heartbeat,
           TRY_CAST(serial AS BIGINT) AS serial_num
    FROM fields
    WHERE is_object AND symbol IS NOT NULL AND micros IS NOT NULL
)
SELECT symbol, serial, CAST(count(*) AS BIGINT) AS copies, count(DISTINCT value) = 1 AS identical,
       min("offset") AS first_offset, max("offset") AS last_offset,
       timezone('UTC', min(ingest_time)) AS first_ingest, timezone('UTC', max(ingest_time)) AS last_ingest
FROM ticks
WHERE (type IS NULL OR type <> 'heartbeat') AND serial IS NOT NULL
GROUP BY symbol, serial
HAVING count(*) >= 2
