WITH newest AS (
    FROM freight_parcels
    QUALIFY row_number() OVER (PARTITION BY parcel_id ORDER BY recorded_at DESC) = 1
),
zoned AS (
    SELECT p.*, r.zone_nbr
    FROM newest p
    LEFT JOIN freight_routes r
        ON r.depot_id = p.depot_id AND r.dest_area = p.dest_area AND r.valid_from <= p.ship_date
    QUALIFY row_number() OVER (PARTITION BY parcel_id ORDER BY valid_from DESC, route_id DESC) = 1
),
priced AS (
    SELECT z.*, CASE WHEN own_shipper THEN 0 ELSE t.price END AS cost,
        CASE doc_type WHEN 'SALE' THEN 1 WHEN 'CREDIT' THEN -1 END AS sign
    FROM zoned z
    LEFT JOIN freight_tariffs t
        ON t.service = z.service AND t.zone_nbr = z.zone_nbr AND t.max_grams >= z.weight_grams
    QUALIFY row_number() OVER (PARTITION BY parcel_id ORDER BY max_grams, tariff_id DESC) = 1
)
SELECT parcel_id, ship_date, depot_id, zone_nbr,
    CASE WHEN sign IS NULL THEN 'unknown_document' WHEN own_shipper THEN 'own_shipper'
         WHEN zone_nbr IS NULL THEN 'no_route' WHEN cost IS NULL THEN 'no_price'
         ELSE 'priced' END AS outcome,
    (sign * cost)::DECIMAL(13, 2) AS freight_cost,
    (sign * (cost - coalesce(customer_charge, 0)))::DECIMAL(13, 2) AS net_cost
FROM priced
