-- Listings, mean price and revenue per room by postcode and room type.
WITH listing AS (
    SELECT DISTINCT record_id, postcode, room_type, rooms, nightly_price FROM dashboard_feed WHERE record_kind = 'listing'
), booking AS (
    SELECT DISTINCT record_id, listing_id, revenue_cents FROM dashboard_feed WHERE record_kind = 'booking'
), own AS (
    SELECT l.*, (SELECT COALESCE(SUM(revenue_cents), 0) FROM booking b WHERE b.listing_id = l.record_id) AS cents FROM listing l
)
SELECT postcode, room_type, COUNT(*) AS listings, AVG(nightly_price) AS avg_price,
       CASE WHEN SUM(rooms) <> 0 THEN CAST(SUM(cents) AS DOUBLE) / 100 / SUM(rooms) END AS revenue_per_room
FROM own GROUP BY postcode, room_type
