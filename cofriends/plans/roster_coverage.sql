-- Per roster: members, members with lines, pairs and pairs sharing a friend.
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
owners AS (SELECT DISTINCT person FROM parsed),
member_edges AS (SELECT m.roster_id, e.person, e.friend FROM members m JOIN edges e ON m.person = e.person),
sharing AS (
  SELECT roster_id, count(*) AS n FROM (
    SELECT DISTINCT a.roster_id, a.person AS pa, b.person AS pb
    FROM member_edges a
    JOIN member_edges b ON a.roster_id = b.roster_id AND a.friend = b.friend AND a.person < b.person
  ) GROUP BY roster_id
),
ids AS (SELECT DISTINCT roster_id FROM rosters),
counts AS (
  SELECT roster_id, count(*) AS n_members,
         count(*) FILTER (WHERE person IN (SELECT person FROM owners)) AS n_with_lines
  FROM members GROUP BY roster_id
)
SELECT i.roster_id,
       coalesce(c.n_members, 0)::BIGINT AS n_members,
       coalesce(c.n_with_lines, 0)::BIGINT AS n_with_lines,
       (coalesce(c.n_members, 0) * (coalesce(c.n_members, 0) - 1) // 2)::BIGINT AS n_pairs,
       coalesce(s.n, 0)::BIGINT AS n_sharing_pairs
FROM ids i LEFT JOIN counts c ON c.roster_id = i.roster_id LEFT JOIN sharing s ON s.roster_id = i.roster_id
