-- Common friends rebuilt from saved index lines: friend before the first tab, members after it.
WITH members AS (
  SELECT split_part(value, chr(9), 1) AS friend,
         list_filter(string_split(CASE WHEN instr(value, chr(9)) > 0
                                       THEN substr(value, instr(value, chr(9)) + 1) ELSE '' END, ','),
                     lambda x: x <> '') AS people
  FROM saved_index_lines
),
edges AS (
  SELECT DISTINCT person, friend FROM (SELECT friend, unnest(people) AS person FROM members)
)
SELECT a.person AS person_a, b.person AS person_b, list_sort(list(a.friend)) AS common_friends
FROM edges a JOIN edges b ON a.friend = b.friend AND a.person < b.person
GROUP BY a.person, b.person
