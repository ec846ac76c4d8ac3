-- Record lines of every green monthly file, fields bound by the file's header names.
WITH h AS (
    SELECT source_file, string_split(line, ',') AS header
    FROM trip_csv_lines WHERE line_number = 1 AND source_file LIKE 'green_tripdata_%'
), r AS (
    SELECT l.source_file, l.line_number, string_split(l.line, ',') AS f, h.header
    FROM trip_csv_lines l JOIN h USING (source_file)
    WHERE l.line_number > 1
)
SELECT source_file, line_number,
    CAST(round(TRY_CAST(nullif(f[list_position(header, 'VendorID')], '') AS DECIMAL(38,9))) AS BIGINT) AS VendorID,
    TRY_STRPTIME(nullif(f[list_position(header, 'lpep_pickup_datetime')], ''), '%Y-%m-%d %H:%M:%S') AS lpep_pickup_datetime,
    TRY_STRPTIME(nullif(f[list_position(header, 'lpep_dropoff_datetime')], ''), '%Y-%m-%d %H:%M:%S') AS lpep_dropoff_datetime,
    nullif(f[list_position(header, 'store_and_fwd_flag')], '') AS store_and_fwd_flag,
    CAST(round(TRY_CAST(nullif(f[list_position(header, 'RatecodeID')], '') AS DECIMAL(38,9))) AS BIGINT) AS RatecodeID,
    CAST(round(TRY_CAST(nullif(f[list_position(header, 'PULocationID')], '') AS DECIMAL(38,9))) AS BIGINT) AS PULocationID,
    CAST(round(TRY_CAST(nullif(f[list_position(header, 'DOLocationID')], '') AS DECIMAL(38,9))) AS BIGINT) AS DOLocationID,
    CAST(round(TRY_CAST(nullif(f[list_position(header, 'passenger_count')], '') AS DECIMAL(38,9))) AS BIGINT) AS passenger_count,
    TRY_CAST(nullif(f[list_position(header, 'trip_distance')], '') AS DOUBLE) AS trip_distance,
    TRY_CAST(nullif(f[list_position(header, 'fare_amount')], '') AS DOUBLE) AS fare_amount,
    TRY_CAST(nullif(f[list_position(header, 'extra')], '') AS DOUBLE) AS extra,
    TRY_CAST(nullif(f[list_position(header, 'mta_tax')], '') AS DOUBLE) AS mta_tax,
    TRY_CAST(nullif(f[list_position(header, 'tip_amount')], '') AS DOUBLE) AS tip_amount,
    TRY_CAST(nullif(f[list_position(header, 'tolls_amount')], '') AS DOUBLE) AS tolls_amount,
    TRY_CAST(nullif(f[list_position(header, 'ehail_fee')], '') AS DOUBLE) AS ehail_fee,
    TRY_CAST(nullif(f[list_position(header, 'improvement_surcharge')], '') AS DOUBLE) AS improvement_surcharge,
    TRY_CAST(nullif(f[list_position(header, 'total_amount')], '') AS DOUBLE) AS total_amount,
    CAST(round(TRY_CAST(nullif(f[list_position(header, 'payment_type')], '') AS DECIMAL(38,9))) AS BIGINT) AS payment_type,
    CAST(round(TRY_CAST(nullif(f[list_position(header, 'trip_type')], '') AS DECIMAL(38,9))) AS BIGINT) AS trip_type,
    TRY_CAST(nullif(f[list_position(header, 'congestion_surcharge')], '') AS DOUBLE) AS congestion_surcharge
FROM r
