SELECT * FROM (VALUES
    ('1', 'Disabled'),
    ('2', 'Notify before download'),
    ('3', 'Auto download, notify before install'),
    ('4', 'Auto download and install')
) AS options(code, meaning)
