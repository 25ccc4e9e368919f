-- Orders whose payments differ from their lines' price plus freight (NULL counts as different).
WITH i AS (SELECT order_id, CAST(sum(price + freight_value) AS DECIMAL(12,2)) AS items_total FROM order_lines GROUP BY 1),
     p AS (SELECT order_id, CAST(sum(payment_value) AS DECIMAL(12,2)) AS payments_total FROM payments GROUP BY 1)
SELECT coalesce(i.order_id, p.order_id) AS order_id, items_total, payments_total
FROM i FULL OUTER JOIN p ON i.order_id = p.order_id
WHERE items_total IS DISTINCT FROM payments_total
