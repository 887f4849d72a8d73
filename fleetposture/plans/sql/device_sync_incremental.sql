SELECT external_id, personnel_id, alias, change <> 'unchanged' AS sent
FROM ({{device_register_upsert}})
WHERE change <> 'retained'
