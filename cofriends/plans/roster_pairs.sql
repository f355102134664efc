-- Every pair of distinct members within each roster.
WITH members AS (
  SELECT DISTINCT roster_id, person FROM rosters WHERE person IS NOT NULL
)
SELECT a.roster_id, a.person AS person_a, b.person AS person_b
FROM members a JOIN members b ON a.roster_id = b.roster_id AND a.person < b.person
