-- Ids holding anything but ASCII digits, where they occur, and whether they hold a tab.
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
ids AS (
  SELECT person AS id, true AS as_person, false AS as_friend FROM parsed
  UNION ALL
  SELECT friend, false, true FROM tokens
)
SELECT id, bool_or(as_person) AS as_person, bool_or(as_friend) AS as_friend, instr(id, chr(9)) > 0 AS has_tab
FROM ids WHERE NOT regexp_full_match(id, '[0-9]+') GROUP BY id
