-- The whole mapping sheet as stored.
SELECT * FROM fulfillment_map
