WITH exported AS (
    SELECT *, strftime(load_timestamp, '%Y-%m') AS month FROM ({{scanner_elements}})
    WHERE feed = 'findings' AND element_key IS NOT NULL
),
months AS (
    SELECT month AS report_month, row_number() OVER (ORDER BY month) AS nbr
    FROM (SELECT DISTINCT month FROM exported)
),
severities AS (
    SELECT unnest(['critical', 'high', 'medium', 'low', 'informational', 'unknown']) AS severity
),
states AS (
    SELECT nbr, element_key, element FROM months JOIN exported ON month <= report_month
    QUALIFY row_number() OVER (
        PARTITION BY nbr, element_key
        ORDER BY load_timestamp DESC, file_path DESC, element_index DESC) = 1
),
active AS (
    SELECT nbr, element_key, element ->> 'host_id' AS host_id,
        coalesce(severity, 'unknown') AS severity
    FROM states
    LEFT JOIN severities ON severity = lower(trim(element ->> 'severity', E' \t\r\n'))
    WHERE lower(trim(element ->> 'status', E' \t\r\n')) = 'active'
),
earlier AS (SELECT nbr + 1 AS nbr, element_key, severity FROM active),
counts AS (
    SELECT nbr, severity, count(a.element_key) AS findings, count(DISTINCT host_id) AS hosts,
        count(*) - count(e.element_key) AS entered, count(*) - count(a.element_key) AS gone
    FROM active a FULL JOIN earlier e USING (nbr, element_key, severity)
    GROUP BY ALL
)
SELECT report_month, severity, coalesce(findings, 0) AS active_findings,
    coalesce(hosts, 0) AS exposed_hosts, coalesce(entered, 0) AS entered_findings,
    coalesce(gone, 0) AS left_findings
FROM (FROM months, severities) LEFT JOIN counts USING (nbr, severity)
