-- One row per dead-letter key: the earliest record, with the key's row count.
SELECT iden_no, event_id, event_name, x_correlation_id, iden_type, iden_subtype, title, first_name, last_name, birth_date, profile_status, max_retry_count, force_create, created_at, updated_at, n_records FROM (
  SELECT *, row_number() OVER (PARTITION BY iden_no, event_id
           ORDER BY created_at IS NULL, created_at, event_name ASC NULLS FIRST, x_correlation_id ASC NULLS FIRST, iden_type ASC NULLS FIRST, iden_subtype ASC NULLS FIRST, title ASC NULLS FIRST, first_name ASC NULLS FIRST, last_name ASC NULLS FIRST, birth_date ASC NULLS FIRST, profile_status ASC NULLS FIRST, max_retry_count ASC NULLS FIRST, force_create ASC NULLS FIRST, updated_at ASC NULLS FIRST) AS rn,
         count(*) OVER (PARTITION BY iden_no, event_id) AS n_records
  FROM dead_letters
) WHERE rn = 1
