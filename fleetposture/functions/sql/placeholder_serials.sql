SELECT unnest([
    '', 'to be filled by o.e.m.', 'system serial number', 'default string', 'none', 'n/a', 'na', 'not specified',
    'not applicable', 'invalid', 'serial number', 'chassis serial number', '0', '00000000', '1234567890', 'unknown'
]) AS serial
