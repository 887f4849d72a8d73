SELECT
    row_seq, resource_id, is_assigned_to_user0, is_virtual_machine0, decommissioned0, obsolete0, active0,
    nullif(nullif(nullif(COLUMNS(* EXCLUDE (
        row_seq, resource_id, is_assigned_to_user0, is_virtual_machine0, decommissioned0, obsolete0, active0,
        resourcetype, __loaded_at
    )), 'null'), 'NULL'), 'Null')
FROM devices
