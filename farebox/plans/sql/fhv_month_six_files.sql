-- For-hire records of the 2019-10 files, fields bound by position, quotes removed.
WITH r AS (
    SELECT list_transform(string_split(line, ','), lambda x: nullif(regexp_replace(x, '^"(.*)"$', '\1'), '')) AS f
    FROM trip_csv_lines WHERE source_file LIKE 'fhv_tripdata_2019-10%' AND line_number > 1
)
SELECT f[1] AS dispatching_base_num,
       TRY_STRPTIME(f[2], '%Y-%m-%d %H:%M:%S') AS pickup_datetime,
       TRY_STRPTIME(f[3], '%Y-%m-%d %H:%M:%S') AS dropOff_datetime,
       CAST(round(TRY_CAST(f[4] AS DECIMAL(38,9))) AS INTEGER) AS PUlocationID,
       CAST(round(TRY_CAST(f[5] AS DECIMAL(38,9))) AS INTEGER) AS DOlocationID,
       f[6] AS SR_Flag,
       f[7] AS Affiliated_base_number
FROM r
