-- Files landing on a later UTC day than the date in their path.
WITH files AS (
  SELECT file_name, min(landed_at) AS landed_at,
         strptime(regexp_extract(file_name, 'exports/(\d{4}-\d{2}-\d{2})/', 1), '%Y-%m-%d')::DATE AS file_date
  FROM friend_lines GROUP BY file_name
)
SELECT file_name, file_date, landed_at,
       (CAST(landed_at AT TIME ZONE 'UTC' AS DATE) - file_date)::INTEGER AS days_late
FROM files
WHERE CAST(landed_at AT TIME ZONE 'UTC' AS DATE) > file_date
