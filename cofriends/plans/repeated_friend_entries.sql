-- Ids a person lists at least twice, each delivered line counted once.
WITH once AS (
  SELECT file_name, line_no, any_value(value) AS value, count(*) AS copies
  FROM friend_lines
  GROUP BY file_name, line_no
),
once_parsed AS (
  SELECT file_name, line_no, p[1] AS person,
         list_filter(regexp_split_to_array(p[2], '[ \t\r\n\f]+'), lambda x: x <> '') AS friends
  FROM (SELECT *, list_filter(string_split(value, ','), lambda x: x <> '') AS p FROM once)
  WHERE len(p) >= 2
),
per_line AS (
  SELECT person, friend, file_name, line_no, count(*) AS n
  FROM (SELECT file_name, line_no, person, unnest(friends) AS friend FROM once_parsed)
  GROUP BY person, friend, file_name, line_no
)
SELECT person, friend, sum(n)::BIGINT AS n_entries, count(*) AS n_lines
FROM per_line GROUP BY person, friend HAVING sum(n) >= 2
