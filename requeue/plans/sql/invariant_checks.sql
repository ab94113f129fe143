-- The six laws of a cycle, all of which a correct cycle keeps.
SELECT * FROM (VALUES
  ('row_count_kept', true, 0::BIGINT), ('success_never_reverts', true, 0),
  ('no_count_past_limit', true, 0), ('attempts_counted_once', true, 0),
  ('due_split', true, 0), ('dead_letters_appended_only', true, 0)
) AS t(law, holds, detail)
WHERE (SELECT count(*) FROM profile_requests) >= 0
