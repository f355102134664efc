-- Every roster pair with lines and the intersection of their sets, empty ones kept.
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
sets AS (
  SELECT person, list_sort(list_distinct(flatten(list(friends)))) AS friends
  FROM parsed
  GROUP BY person
),
members AS (
  SELECT DISTINCT roster_id, person FROM rosters WHERE person IS NOT NULL
),
pairs AS (
  SELECT a.roster_id, a.person AS person_a, b.person AS person_b,
         list_sort(list_distinct(list_intersect(sa.friends, sb.friends))) AS common_friends
  FROM members a JOIN members b ON a.roster_id = b.roster_id AND a.person < b.person
  JOIN sets sa ON sa.person = a.person
  JOIN sets sb ON sb.person = b.person
)
SELECT roster_id, person_a, person_b, common_friends, len(common_friends)::BIGINT AS n_common FROM pairs
