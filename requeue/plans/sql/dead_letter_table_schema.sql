-- Columns of the dead-letter table as declared.
SELECT * FROM (VALUES
  (1::BIGINT, 'iden_no', 'string', true), (2, 'event_id', 'string', true),
  (3, 'event_name', 'string', true), (4, 'x_correlation_id', 'string', true),
  (5, 'iden_type', 'string', true), (6, 'iden_subtype', 'string', true),
  (7, 'title', 'string', true), (8, 'first_name', 'string', true),
  (9, 'last_name', 'string', true), (10, 'birth_date', 'string', true),
  (11, 'profile_status', 'string', true), (12, 'max_retry_count', 'bigint', true),
  (13, 'force_create', 'boolean', true), (14, 'created_at', 'timestamp', true),
  (15, 'updated_at', 'timestamp', true)
) AS t(position, column_name, data_type, nullable)
WHERE (SELECT count(*) FROM dead_letters) >= 0
