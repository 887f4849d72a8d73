SELECT 'installed_software' AS table_name, row_seq, resource_id, scanned_at, __loaded_at FROM installed_software
UNION ALL SELECT 'windows_update', row_seq, resource_id, scanned_at, __loaded_at FROM windows_update
UNION ALL SELECT 'antivirus_product', row_seq, resource_id, scanned_at, __loaded_at FROM antivirus_product
UNION ALL SELECT 'firewall_product', row_seq, resource_id, scanned_at, __loaded_at FROM firewall_product
UNION ALL SELECT 'bitlocker', row_seq, resource_id, scanned_at, __loaded_at FROM bitlocker
UNION ALL SELECT 'screensaver', row_seq, resource_id, scanned_at, __loaded_at FROM screensaver
UNION ALL SELECT 'device_services', row_seq, resource_id, scanned_at, __loaded_at FROM device_services
UNION ALL SELECT 'network_adapter', row_seq, resource_id, scanned_at, __loaded_at FROM network_adapter
