CASE WHEN contactid IS NOT NULL AND contains(mkt_email, '@') THEN 200 ELSE 400 END
