-- Each person's lines merged into one sorted set.
WITH pieces AS (
  SELECT file_name, line_no, value, landed_at,
         list_filter(string_split(value, ','), lambda x: x <> '') AS p
  FROM friend_lines
),
parsed AS (
  SELECT file_name, line_no, p[1] AS person,
         list_filter(regexp_split_to_array(p[2], '[ \t\r\n\f]+'), lambda x: x <> '') AS friends
  FROM pieces
  WHERE len(p) >= 2
),
tokens AS (
  SELECT person, unnest(friends) AS friend FROM parsed
),
edges AS (
  SELECT DISTINCT person, friend FROM tokens
),
sets AS (
  SELECT person, list_sort(list_distinct(flatten(list(friends)))) AS friends
  FROM parsed
  GROUP BY person
)
SELECT person, friends, len(friends)::BIGINT AS n_friends FROM sets
