SELECT unnest([
    'installed_software', 'windows_update', 'antivirus_product', 'firewall_product',
    'bitlocker', 'screensaver', 'device_services', 'network_adapter'
]) AS table_name
