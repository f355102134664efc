-- Everyone sharing a friend with the welcome account '1'.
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
SELECT b.person, list_sort(list(a.friend)) AS common_friends
FROM edges a JOIN edges b ON a.friend = b.friend
WHERE a.person = '1' AND b.person <> '1'
GROUP BY b.person
