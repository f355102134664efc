-- People with two or more distinct well-formed lines.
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
)
SELECT person, count(*) AS n_lines, count(DISTINCT file_name) AS n_files
FROM once_parsed GROUP BY person HAVING count(*) >= 2
