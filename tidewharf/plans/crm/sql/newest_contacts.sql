SELECT * FROM crm_mirror
WHERE object_type = 'CONTACT'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY systemmodstamp DESC) = 1
