-- Moving averages over the gap-filled one-second bars.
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
filled_ticks AS (
    SELECT symbol, trade, heartbeat, price, size, volume, yesterday_price, micros, serial_num
    FROM ticks WHERE type IS NULL OR type <> 'heartbeat'
    UNION ALL
    SELECT symbol, false, true, 0.0, 0, 0, yesterday_price, sec * 1000000, NULL
    FROM grid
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
    FROM filled_ticks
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
avg_input AS (
    SELECT symbol, start, vwap_price_per_sec, size_per_sec, real_or_filled FROM bars_out
),
avg_expanded AS (
    SELECT symbol, start, vwap_price_per_sec, size_per_sec, real_or_filled, i, sec - i AS ws,
           (vwap_price_per_sec IS NOT NULL AND size_per_sec IS NOT NULL AND size_per_sec <> 0) AS valid
    FROM (SELECT b.*, (CASE WHEN epoch_us(b.start) >= 0 THEN epoch_us(b.start) // 1000000 ELSE -((-epoch_us(b.start) + 999999) // 1000000) END) AS sec, unnest(range(15)) AS i FROM avg_input b)
),
avg_groups AS (
    SELECT symbol, ws,
           sum(CASE WHEN valid AND i < 5 THEN CAST(CAST(vwap_price_per_sec AS VARCHAR) AS DECIMAL(28,10)) END) AS s_5,
           count(*) FILTER (WHERE valid AND i < 5) AS cov_5,
           count(*) FILTER (WHERE i < 5) AS wdc_5,
           count(*) FILTER (WHERE i < 5 AND real_or_filled = 'real') AS real_5,
           count(*) FILTER (WHERE i < 5 AND real_or_filled IS NOT NULL AND real_or_filled <> 'real') AS filled_5,
           min(start) FILTER (WHERE i < 5) AS first_5,
           max(start) FILTER (WHERE i < 5) AS last_5,
           sum(CASE WHEN valid AND i < 10 THEN CAST(CAST(vwap_price_per_sec AS VARCHAR) AS DECIMAL(28,10)) END) AS s_10,
           count(*) FILTER (WHERE valid AND i < 10) AS cov_10,
           count(*) FILTER (WHERE i < 10) AS wdc_10,
           count(*) FILTER (WHERE i < 10 AND real_or_filled = 'real') AS real_10,
           count(*) FILTER (WHERE i < 10 AND real_or_filled IS NOT NULL AND real_or_filled <> 'real') AS filled_10,
           min(start) FILTER (WHERE i < 10) AS first_10,
           max(start) FILTER (WHERE i < 10) AS last_10,
           sum(CASE WHEN valid AND i < 15 THEN CAST(CAST(vwap_price_per_sec AS VARCHAR) AS DECIMAL(28,10)) END) AS s_15,
           count(*) FILTER (WHERE valid AND i < 15) AS cov_15,
           count(*) FILTER (WHERE i < 15) AS wdc_15,
           count(*) FILTER (WHERE i < 15 AND real_or_filled = 'real') AS real_15,
           count(*) FILTER (WHERE i < 15 AND real_or_filled IS NOT NULL AND real_or_filled <> 'real') AS filled_15,
           min(start) FILTER (WHERE i < 15) AS first_15,
           max(start) FILTER (WHERE i < 15) AS last_15
    FROM avg_expanded
    GROUP BY symbol, ws
),
avg_lengths AS (
    SELECT symbol, ws, 5 AS n, s_5 AS s, cov_5 AS count_of_vwap, wdc_5 AS window_data_count, real_5 AS real_data_count, filled_5 AS filled_data_count, first_5 AS first_in_window, last_5 AS last_in_window FROM avg_groups WHERE wdc_5 > 0
    UNION ALL
    SELECT symbol, ws, 10 AS n, s_10 AS s, cov_10 AS count_of_vwap, wdc_10 AS window_data_count, real_10 AS real_data_count, filled_10 AS filled_data_count, first_10 AS first_in_window, last_10 AS last_in_window FROM avg_groups WHERE wdc_10 > 0
    UNION ALL
    SELECT symbol, ws, 15 AS n, s_15 AS s, cov_15 AS count_of_vwap, wdc_15 AS window_data_count, real_15 AS real_data_count, filled_15 AS filled_data_count, first_15 AS first_in_window, last_15 AS last_in_window FROM avg_groups WHERE wdc_15 > 0
),
averages_out AS (
    SELECT symbol, 'MA_data' AS type, CAST(n AS VARCHAR) || '_MA_data' AS "MA_type",
           make_timestamp(ws * 1000000) AS start, make_timestamp((ws + n) * 1000000) AS "end",
           CASE WHEN count_of_vwap = 0 THEN 0.0 ELSE CAST((CAST(replace(CAST(CAST(s AS DECIMAL(28,10)) AS VARCHAR), '.', '') AS HUGEINT) * 200 + count_of_vwap * 10000000000) // (count_of_vwap * 20000000000) AS DOUBLE) / 100 END AS sma_value,
           coalesce(CAST(s AS DOUBLE), 0.0) AS sum_of_vwap,
           CAST(count_of_vwap AS BIGINT) AS count_of_vwap,
           CAST(window_data_count AS BIGINT) AS window_data_count,
           CAST(real_data_count AS BIGINT) AS real_data_count,
           CAST(filled_data_count AS BIGINT) AS filled_data_count
    FROM avg_lengths
)
SELECT symbol, type, "MA_type", start, "end", sma_value, sum_of_vwap, count_of_vwap, window_data_count, real_data_count, filled_data_count FROM averages_out
