-- Sizes of the non-empty intersections over the pages.
WITH page_rows AS (
  SELECT page_id, person, coalesce(friends, []::VARCHAR[]) AS friends
  FROM friend_lists
  WHERE person IS NOT NULL
),
edges AS (
  SELECT DISTINCT person, friend
  FROM (SELECT person, unnest(friends) AS friend FROM page_rows)
  WHERE friend IS NOT NULL
)
SELECT a.person AS person_a, b.person AS person_b, count(*) AS n_common
FROM edges a JOIN edges b ON a.friend = b.friend AND a.person < b.person
GROUP BY a.person, b.person
