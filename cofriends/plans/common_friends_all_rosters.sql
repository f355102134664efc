-- Common friends of member pairs within every roster.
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
members AS (
  SELECT DISTINCT roster_id, person FROM rosters WHERE person IS NOT NULL
),
member_edges AS (SELECT m.roster_id, e.person, e.friend FROM members m JOIN edges e ON m.person = e.person)
SELECT a.roster_id, a.person AS person_a, b.person AS person_b, list_sort(list(a.friend)) AS common_friends
FROM member_edges a
JOIN member_edges b ON a.roster_id = b.roster_id AND a.friend = b.friend AND a.person < b.person
GROUP BY a.roster_id, a.person, b.person
