-- Seconds per watched symbol and session without, with one, or with several heartbeats.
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
),
closes AS (
    SELECT symbol, trade_date, max(close_price) AS close_price
    FROM prior_closes GROUP BY symbol, trade_date
),
sessions AS (
    SELECT trade_date, (CASE WHEN min(micros) >= 0 THEN min(micros) // 1000000 ELSE -((-min(micros) + 999999) // 1000000) END) AS first_sec, (CASE WHEN max(micros) >= 0 THEN max(micros) // 1000000 ELSE -((-max(micros) + 999999) // 1000000) END) AS last_sec
    FROM ticks GROUP BY trade_date
),
session_symbols AS (
    SELECT trade_date, first_sec, last_sec, w.symbol AS symbol, w.partition_no AS partition_no
    FROM (SELECT s.*, unnest((SELECT list({'symbol': symbol, 'partition_no': partition_no}) FROM watchlist)) AS w FROM sessions s)
),
grid_seconds AS (
    SELECT symbol, trade_date, unnest(range(first_sec, last_sec + 1)) AS sec FROM session_symbols
),
grid AS (
    SELECT g.symbol, g.trade_date, g.sec, c.close_price AS yesterday_price
    FROM grid_seconds g
    LEFT JOIN closes c ON c.symbol = g.symbol AND c.trade_date = g.trade_date
),
beats AS (
    SELECT symbol, trade_date, (CASE WHEN micros >= 0 THEN micros // 1000000 ELSE -((-micros + 999999) // 1000000) END) AS sec, count(*) AS n
    FROM ticks WHERE heartbeat GROUP BY symbol, trade_date, sec
),
per_symbol AS (
    SELECT symbol, trade_date, count(*) FILTER (WHERE n = 1) AS single,
           count(*) FILTER (WHERE n >= 2) AS multiple, sum(n) AS heartbeats
    FROM beats GROUP BY symbol, trade_date
)
SELECT ss.symbol, ss.trade_date, CAST(ss.last_sec - ss.first_sec + 1 AS BIGINT) AS seconds,
       CAST(ss.last_sec - ss.first_sec + 1 - coalesce(p.single, 0) - coalesce(p.multiple, 0) AS BIGINT) AS without,
       CAST(coalesce(p.single, 0) AS BIGINT) AS single,
       CAST(coalesce(p.multiple, 0) AS BIGINT) AS multiple,
       CAST(coalesce(p.heartbeats, 0) AS BIGINT) AS heartbeats
FROM session_symbols ss
LEFT JOIN per_symbol p ON p.symbol = ss.symbol AND p.trade_date = ss.trade_date
