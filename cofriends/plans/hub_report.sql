-- Per id listed by at least 10 people: listers, pairs it makes, pairs it alone makes.
WITH pieces AS (
  SELECT list_filter(string_split(value, ','), lambda x: x <> '') AS p
  FROM friend_lines
),
parsed AS (
  SELECT p[1] AS person,
         list_filter(regexp_split_to_array(p[2], '[ \t\r\n\f]+'), lambda x: x <> '') AS friends
  FROM pieces
  WHERE len(p) >= 2
),
edges AS (
  SELECT DISTINCT person, friend FROM (SELECT person, unnest(friends) AS friend FROM parsed)
),
pair_friends AS (
  SELECT a.person AS person_a, b.person AS person_b, a.friend
  FROM edges a JOIN edges b ON a.friend = b.friend AND a.person < b.person
),
sole AS (
  SELECT min(friend) AS friend FROM pair_friends GROUP BY person_a, person_b HAVING count(*) = 1
),
sole_counts AS (
  SELECT friend, count(*) AS n_sole_pairs FROM sole GROUP BY friend
),
listers AS (
  SELECT friend, count(*) AS n_listers FROM edges GROUP BY friend
)
SELECT l.friend, l.n_listers,
       (l.n_listers * (l.n_listers - 1) // 2)::BIGINT AS n_pairs,
       coalesce(s.n_sole_pairs, 0)::BIGINT AS n_sole_pairs
FROM listers l LEFT JOIN sole_counts s ON l.friend = s.friend
WHERE l.n_listers >= 10
