FROM stored_alerts
WHERE store = 'snapshot'
    AND coalesce(snap_cre_dt >= DATE '2025-12-25' AND snap_cre_dt <> DATE '2026-01-01', true)
