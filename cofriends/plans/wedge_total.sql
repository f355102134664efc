-- Sizes of the all-pairs job.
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
per_friend AS (SELECT friend, count(*) AS d FROM edges GROUP BY friend)
SELECT (SELECT count(DISTINCT person) FROM parsed) AS n_people,
       (SELECT count(*) FROM edges) AS n_edges,
       (SELECT count(*) FROM per_friend) AS n_listed,
       (SELECT coalesce(sum(d * (d - 1) // 2), 0) FROM per_friend)::BIGINT AS n_wedges,
       (SELECT coalesce(max(d), 0) FROM per_friend) AS max_listers
