-- Distinct unordered pairs asked about, with counts and the first request time.
SELECT least(person_x, person_y) AS person_a, greatest(person_x, person_y) AS person_b,
       count(*) AS n_requests, min(requested_at) AS first_requested_at
FROM pair_requests
WHERE person_x IS NOT NULL AND person_y IS NOT NULL AND person_x <> person_y
GROUP BY ALL
