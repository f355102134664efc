-- The hundred ids with the most distinct listers.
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
per_friend AS (SELECT friend, count(*) AS n_listers FROM edges GROUP BY friend),
ranked AS (SELECT row_number() OVER (ORDER BY n_listers DESC, friend ASC) AS rank, friend, n_listers FROM per_friend)
SELECT rank::INTEGER AS rank, friend, n_listers, (n_listers * (n_listers - 1) // 2)::BIGINT AS n_pairs
FROM ranked WHERE rank <= 100
