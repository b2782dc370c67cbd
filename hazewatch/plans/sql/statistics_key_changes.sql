SELECT DISTINCT seq, before.id AS old_id, before.af_id AS old_af_id, after.id AS new_id, after.af_id AS new_af_id,
    CAST(before.id AS VARCHAR) || '_' || CAST(before.af_id AS VARCHAR) AS old_doc_id,
    CAST(after.id AS VARCHAR) || '_' || CAST(after.af_id AS VARCHAR) AS new_doc_id
FROM statistics_changes
WHERE op = 'u' AND before IS NOT NULL AND after IS NOT NULL
  AND (before.id IS DISTINCT FROM after.id OR before.af_id IS DISTINCT FROM after.af_id)
