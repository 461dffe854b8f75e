SELECT date_trunc('hour', row_cre_dt) AS hour_start, count(*) AS responses,
    count(*) FILTER (response_status BETWEEN 200 AND 299) AS ok_count,
    count(*) FILTER (response_status = 401) AS unauthorized_count,
    count(*) FILTER (response_status = 429) AS throttled_count,
    count(*) FILTER (response_status BETWEEN 500 AND 599) AS server_error_count,
    count(*) FILTER (response_status IS NULL) AS exception_count
FROM response_log
GROUP BY hour_start
