-- Unapproved transactions on the shop's accounts.
-- Uses: shop
SELECT * FROM shop WHERE NOT approved
