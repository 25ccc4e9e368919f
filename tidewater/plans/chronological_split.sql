-- Purchase-time rank (NULLs last, ties by id); the first 70 percent are initial.
SELECT order_id, purchase_rank, purchase_rank <= (SELECT count(*) * 70 // 100 FROM shop_orders) AS is_initial
FROM (SELECT order_id, row_number() OVER (ORDER BY order_purchase_timestamp ASC NULLS LAST, order_id) AS purchase_rank
      FROM shop_orders)
