-- One row per symbol and trading day of trades (type neither NULL nor 'heartbeat').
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
day AS (
    SELECT symbol, trade_date, count(*) AS trades, sum(size) AS total_size,
           sum(CASE WHEN price IS NOT NULL AND size IS NOT NULL
                    THEN CAST(price AS DECIMAL(18,6)) * CAST(size AS DECIMAL(20,0)) END) AS traded,
           min(micros) AS first_us, max(micros) AS last_us,
           first(price ORDER BY micros DESC, serial_num DESC NULLS LAST)
               FILTER (WHERE price IS NOT NULL) AS last_price,
           first(volume ORDER BY micros DESC, serial_num DESC NULLS LAST) AS last_volume
    FROM ticks WHERE trade
    GROUP BY symbol, trade_date
)
SELECT d.symbol, d.trade_date, CAST(d.trades AS BIGINT) AS trades,
       CAST(d.total_size AS BIGINT) AS total_size,
       CASE WHEN d.total_size = 0 THEN 0.0 ELSE CAST(d.traded AS DOUBLE) / d.total_size END AS day_vwap,
       make_timestamp(d.first_us) AS first_trade, make_timestamp(d.last_us) AS last_trade,
       d.last_price, CAST(d.last_volume AS BIGINT) AS last_volume, c.close_price AS prior_close,
       CASE WHEN c.close_price IS NULL OR c.close_price = 0 THEN NULL
            ELSE CAST(round(CAST(CAST(((d.last_price - c.close_price) * 100.0) / c.close_price AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) END AS change_pct
FROM day d LEFT JOIN closes c ON c.symbol = d.symbol AND c.trade_date = d.trade_date
