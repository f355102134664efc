-- Listings not returned, and whether the friend has a line.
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
owners AS (SELECT DISTINCT person FROM parsed)
SELECT e.person, e.friend, e.friend IN (SELECT person FROM owners) AS friend_has_line
FROM edges e
WHERE e.person <> e.friend
  AND NOT EXISTS (SELECT 1 FROM edges r WHERE r.person = e.friend AND r.friend = e.person)
