-- Per client: requests, retries (same unordered pair at most 60 s after the previous ask),
-- requests received over an hour late, mean and largest latency in seconds.
WITH keyed AS (
  SELECT client, request_id,
         CASE WHEN person_y IS NULL THEN person_x ELSE least(person_x, person_y) END AS lo,
         CASE WHEN person_y IS NULL THEN NULL ELSE greatest(person_x, person_y) END AS hi,
         epoch_us(requested_at) AS asked,
         (epoch_us(received_at) - epoch_us(requested_at)) / 1000000.0 AS latency
  FROM pair_requests
),
ordered AS (
  SELECT *, lag(asked) OVER (PARTITION BY client, lo, hi ORDER BY asked, request_id) AS prev
  FROM keyed
)
SELECT client,
       count(*) AS n_requests,
       count(*) FILTER (WHERE prev IS NOT NULL AND asked - prev <= 60000000) AS n_retries,
       count(*) FILTER (WHERE latency > 3600) AS n_late,
       avg(latency) AS mean_latency_sec,
       max(latency) AS max_latency_sec
FROM ordered
GROUP BY client
