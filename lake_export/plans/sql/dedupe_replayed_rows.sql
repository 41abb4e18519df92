-- Each distinct delivery item row once.
SELECT DISTINCT * FROM delivery_items
