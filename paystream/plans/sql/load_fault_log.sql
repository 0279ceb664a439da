SELECT DISTINCT ON (logged_at, event_type, transaction_id) logged_at AS logged_at_text, event_type, transaction_id,
    CASE WHEN regexp_full_match(logged_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
         THEN TRY_CAST(logged_at AS TIMESTAMPTZ) END AS logged_at, detail
FROM fault_log
