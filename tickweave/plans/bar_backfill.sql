-- Bars recomputed from the whole tick topic for the latest local trading date.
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
bar_groups AS (
    SELECT symbol, (CASE WHEN micros >= 0 THEN micros // 1000000 ELSE -((-micros + 999999) // 1000000) END) AS bucket,
           coalesce(sum(CASE WHEN trade AND price IS NOT NULL AND size IS NOT NULL
                    THEN CAST(price AS DECIMAL(18,6)) * CAST(size AS DECIMAL(20,0)) END),
                    CASE WHEN NOT bool_and(trade) THEN 0 END) AS traded,
           CAST(coalesce(sum(CASE WHEN trade THEN size END), 0) AS BIGINT) AS size_per_sec,
           first(CASE WHEN trade THEN volume ELSE 0 END
                 ORDER BY micros DESC, trade DESC, serial_num DESC NULLS LAST) AS volume_till_now,
           max(micros) AS last_micros,
           count(*) FILTER (WHERE trade) AS real_data_count,
           count(*) FILTER (WHERE heartbeat) AS filled_data_count,
           first(yesterday_price ORDER BY micros DESC, trade DESC, serial_num DESC NULLS LAST)
               FILTER (WHERE yesterday_price IS NOT NULL) AS yesterday_price
    FROM ticks
    GROUP BY symbol, bucket
),
bar_priced AS (
    SELECT *, CASE WHEN size_per_sec = 0 THEN 0.0
                   ELSE CAST(traded AS DOUBLE) / size_per_sec END AS vwap
    FROM bar_groups
),
bars_out AS (
    SELECT symbol, 'per_sec_data' AS type,
           make_timestamp(bucket * 1000000) AS start,
           make_timestamp((bucket + 1) * 1000000) AS "end",
           make_timestamp(last_micros) AS last_data_time,
           CAST(real_data_count AS BIGINT) AS real_data_count,
           CAST(filled_data_count AS BIGINT) AS filled_data_count,
           CASE WHEN real_data_count > 0 THEN 'real' ELSE 'filled' END AS real_or_filled,
           vwap AS vwap_price_per_sec, size_per_sec,
           CAST(volume_till_now AS BIGINT) AS volume_till_now, yesterday_price,
           CASE WHEN yesterday_price IS NULL OR yesterday_price = 0 THEN 0.0
                ELSE CAST(round(CAST(CAST(((vwap - yesterday_price) * 100.0) / yesterday_price AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) END
               AS price_change_percentage
    FROM bar_priced
),
dated AS (SELECT *, (DATE '1970-01-01' + CAST((CASE WHEN (epoch_us(start) + 28800000000) >= 0 THEN (epoch_us(start) + 28800000000) // 86400000000 ELSE -((-(epoch_us(start) + 28800000000) + 86399999999) // 86400000000) END) AS INTEGER)) AS trade_date FROM bars_out)
SELECT symbol, type, start, "end", last_data_time, real_data_count, filled_data_count, real_or_filled, vwap_price_per_sec, size_per_sec, volume_till_now, yesterday_price, price_change_percentage, trade_date FROM dated
WHERE trade_date = (SELECT max(trade_date) FROM dated)
