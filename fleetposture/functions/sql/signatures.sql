SELECT 'antivirus' AS signature_list, unnest([
    'crowdstrike', 'defender', 'norton', 'mcafee', 'symantec', 'bitdefender', 'kaspersky', 'malwarebytes', 'eset',
    'avast', 'avg', 'sophos', 'trend micro', 'cylance', 'sentinel one', 'sentinelone', 'carbon black', 'webroot'
]) AS signature
UNION ALL
SELECT 'password_manager', unnest([
    '1password', 'lastpass', 'bitwarden', 'dashlane', 'keepass', 'roboform', 'keeper', 'nordpass', 'enpass'
])
