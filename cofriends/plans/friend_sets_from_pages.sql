-- Each person's pages merged into one sorted set, with distinct pages.
WITH page_rows AS (
  SELECT page_id, person, coalesce(friends, []::VARCHAR[]) AS friends
  FROM friend_lists
  WHERE person IS NOT NULL
),
edges AS (
  SELECT DISTINCT person, friend
  FROM (SELECT person, unnest(friends) AS friend FROM page_rows)
  WHERE friend IS NOT NULL
),
page_sets AS (
  SELECT person, list_sort(list_distinct(list_filter(flatten(list(friends)), lambda f: f IS NOT NULL))) AS friends
  FROM page_rows
  GROUP BY person
)
SELECT s.person, s.friends, len(s.friends)::BIGINT AS n_friends, c.n_pages
FROM page_sets s JOIN (SELECT person, count(DISTINCT page_id) AS n_pages FROM page_rows GROUP BY person) c
  ON s.person = c.person
