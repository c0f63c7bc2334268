-- Revenue, occupancy and rating per property and week, with one row per occupied night.
WITH listing AS (
    SELECT DISTINCT record_id, city, property_id, property_name, rooms FROM dashboard_feed WHERE record_kind = 'listing'
), booking AS (
    SELECT DISTINCT b.record_id, l.city, l.property_id, l.property_name, b.check_in, b.check_out, b.booking_status, b.rating, b.revenue_cents
    FROM dashboard_feed b JOIN listing l ON b.listing_id = l.record_id
    WHERE b.record_kind = 'booking' AND b.check_in IS NOT NULL
), arrival AS (
    SELECT city, property_id, property_name, CAST(date_trunc('week', check_in) AS DATE) AS week_start, revenue_cents, rating, 0 AS night
    FROM booking
), night AS (
    SELECT city, property_id, property_name, CAST(date_trunc('week', check_in + CAST(i AS INT)) AS DATE) AS week_start, NULL AS revenue_cents, NULL AS rating, 1 AS night
    FROM (SELECT *, unnest(range(0, check_out - check_in)) AS i FROM booking WHERE booking_status = 'Checked Out' AND check_out > check_in)
), weekly AS (
    SELECT city, property_id, property_name, week_start, SUM(revenue_cents) AS cents, AVG(rating) AS avg_rating, SUM(night) AS nights
    FROM (SELECT * FROM arrival UNION ALL SELECT * FROM night) GROUP BY ALL
), property AS (
    SELECT city, property_id, property_name, COALESCE(SUM(rooms), 0) AS rooms FROM listing GROUP BY ALL
)
SELECT w.city, w.property_id, w.property_name, w.week_start,
       CAST(CAST(COALESCE(w.cents, 0) AS DECIMAL(36, 0)) * 0.01 AS DECIMAL(38, 2)) AS revenue,
       CASE WHEN p.rooms <> 0 THEN 100.0::DOUBLE * w.nights / (7 * p.rooms) END AS occupancy_pct, w.avg_rating
FROM weekly w JOIN property p
  ON w.city IS NOT DISTINCT FROM p.city AND w.property_id IS NOT DISTINCT FROM p.property_id
 AND w.property_name IS NOT DISTINCT FROM p.property_name
