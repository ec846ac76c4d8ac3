-- Monthly files holding records whose pickup month differs from the file name's month.
WITH h AS (
    SELECT source_file, string_split(line, ',') AS header FROM trip_csv_lines
    WHERE line_number = 1 AND (source_file LIKE 'green_tripdata_%' OR source_file LIKE 'fhv_tripdata_%')
), r AS (
    SELECT l.source_file, string_split(l.line, ',') AS f, h.header
    FROM trip_csv_lines l JOIN h USING (source_file) WHERE l.line_number > 1
), p AS (
    SELECT source_file,
           CAST(regexp_extract(source_file, '_tripdata_(\d{4}-\d{2})', 1) || '-01' AS DATE) AS file_month,
           coalesce(TRY_STRPTIME(nullif(f[list_position(header, 'lpep_pickup_datetime')], ''), '%Y-%m-%d %H:%M:%S'),
                    TRY_STRPTIME(nullif(f[list_position(header, 'pickup_datetime')], ''), '%Y-%m-%d %H:%M:%S')) AS pickup
    FROM r
)
SELECT source_file, file_month,
       CAST(count(*) FILTER (WHERE pickup IS NULL OR CAST(date_trunc('month', pickup) AS DATE) != file_month) AS BIGINT) AS stray_rows,
       CAST(count(*) AS BIGINT) AS records
FROM p GROUP BY 1, 2
HAVING count(*) FILTER (WHERE pickup IS NULL OR CAST(date_trunc('month', pickup) AS DATE) != file_month) > 0
