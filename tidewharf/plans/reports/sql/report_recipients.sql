WITH lists AS (
    SELECT name AS group_name, coalesce(mail.subject, 'Final Output') AS subject,
        unnest([1, 2, 3]) AS list_nbr, unnest(['to', 'cc', 'bcc']) AS list_kind,
        regexp_split_to_array(unnest(
            [coalesce(mail.email_list, 'reports@corp.example'), mail.cc_list, mail.bcc_list]
        ), '[,;]') AS pieces
    FROM (
        FROM ref_codes WHERE code_set = 'mail_group' AND name IS NOT NULL
        QUALIFY code = min(code) OVER (PARTITION BY name)
    )
), firsts AS (
    FROM (
        SELECT *, unnest(range(len(pieces))) AS place, trim(unnest(pieces), E' \t\r\n') AS address
        FROM lists
    )
    WHERE address <> ''
    QUALIFY row_number() OVER (PARTITION BY group_name, lower(address) ORDER BY list_nbr, place) = 1
)
SELECT group_name,
    (row_number() OVER (PARTITION BY group_name ORDER BY list_nbr, place))::INT AS recipient_nbr,
    address, list_kind, subject
FROM firsts
