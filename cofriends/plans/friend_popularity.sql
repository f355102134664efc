-- Per listed id: occurrences, distinct listers, and the pairs it alone makes.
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
)
SELECT friend, count(*) AS n_entries, count(DISTINCT person) AS n_listers,
       (count(DISTINCT person) * (count(DISTINCT person) - 1) // 2)::BIGINT AS n_pairs
FROM tokens GROUP BY friend
