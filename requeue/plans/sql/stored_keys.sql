-- Distinct stored dead-letter keys, NULL parts grouped as values.
SELECT DISTINCT iden_no, event_id FROM dead_letters
