-- Replayed orders in consecutive batches of 100 by purchase rank.
WITH r AS (SELECT order_id, row_number() OVER (ORDER BY order_purchase_timestamp ASC NULLS LAST, order_id) AS rk FROM shop_orders),
     c AS (SELECT count(*) * 70 // 100 AS cut FROM shop_orders)
SELECT order_id, CAST((rk - cut - 1) // 100 + 1 AS INTEGER) AS batch_id FROM r, c WHERE rk > cut
