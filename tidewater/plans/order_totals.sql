-- Per order, the sum of price plus freight over its lines.
SELECT order_id, CAST(sum(price + freight_value) AS DECIMAL(12,2)) AS payment_value
FROM order_lines
GROUP BY order_id
