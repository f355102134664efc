-- Saved index lines as typed rows, members sorted with repeats.
WITH members AS (
  SELECT file_name, line_no, split_part(value, chr(9), 1) AS friend,
         list_sort(list_filter(string_split(CASE WHEN instr(value, chr(9)) > 0
                                       THEN substr(value, instr(value, chr(9)) + 1) ELSE '' END, ','),
                     lambda x: x <> '')) AS people
  FROM saved_index_lines
)
SELECT file_name, line_no, friend, people, len(people)::BIGINT AS n_people FROM members
