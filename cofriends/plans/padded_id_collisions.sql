-- All-digit ids with several spellings through leading zeros.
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
ids AS (SELECT DISTINCT id FROM (SELECT person AS id FROM parsed UNION ALL SELECT friend FROM tokens)
        WHERE regexp_full_match(id, '[0-9]+'))
SELECT CASE WHEN ltrim(id, '0') = '' THEN '0' ELSE ltrim(id, '0') END AS canonical,
       list_sort(list(id)) AS spellings, count(*) AS n_spellings
FROM ids GROUP BY canonical HAVING count(*) >= 2
