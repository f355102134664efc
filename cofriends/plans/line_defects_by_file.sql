-- Per file: rows, distinct lines, malformed lines, empty lists, CR endings.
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
flags AS (
  SELECT file_name, copies, value,
         list_filter(string_split(value, ','), lambda x: x <> '') AS p
  FROM once
)
SELECT file_name,
       sum(copies)::BIGINT AS n_rows,
       count(*) AS n_lines,
       count(*) FILTER (WHERE len(p) < 2) AS n_malformed,
       count(*) FILTER (WHERE len(p) >= 2 AND
         len(list_filter(regexp_split_to_array(p[2], '[ \t\r\n\f]+'), lambda x: x <> '')) = 0) AS n_empty_lists,
       count(*) FILTER (WHERE suffix(value, chr(13))) AS n_cr_endings
FROM flags GROUP BY file_name
