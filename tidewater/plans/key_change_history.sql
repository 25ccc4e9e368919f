-- Per table and key: change counts by operation and first/last times.
WITH pos AS (
  SELECT DISTINCT * FROM landed_changes WHERE file_path LIKE 'raw/ecommerce/%'
),
ch AS (
  SELECT regexp_extract(file_path, '^raw/[^/]+/([^/]+)/', 1) AS src_table, *
  FROM pos
),
keyed AS (
  SELECT src_table,
         CASE src_table
           WHEN 'customers' THEN json_extract_string(row_image, '$.customer_id')
           WHEN 'sellers' THEN json_extract_string(row_image, '$.seller_id')
           WHEN 'products' THEN json_extract_string(row_image, '$.product_id')
           WHEN 'product_category_name_translation' THEN json_extract_string(row_image, '$.product_category_name')
           WHEN 'orders' THEN json_extract_string(row_image, '$.order_id')
           WHEN 'order_items' THEN json_extract_string(row_image, '$.order_id') || '|' || json_extract_string(row_image, '$.order_item_id')
           WHEN 'order_payments' THEN json_extract_string(row_image, '$.order_id') || '|' || json_extract_string(row_image, '$.payment_sequential')
         END AS row_key,
         coalesce(Op, 'I') AS op,
         CASE WHEN regexp_full_match(dms_commit_ts, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(\+00:00)?')
              THEN try_cast(regexp_replace(replace(dms_commit_ts, 'T', ' '), '\+00:00$', '') AS TIMESTAMP) END AS commit_ts,
         landed_at
  FROM ch
  WHERE src_table IN ('customers', 'sellers', 'products', 'product_category_name_translation', 'orders', 'order_items', 'order_payments')
)
SELECT src_table, row_key,
       count(*) AS events,
       count(*) FILTER (WHERE op = 'I') AS inserts,
       count(*) FILTER (WHERE op = 'U') AS updates,
       count(*) FILTER (WHERE op = 'D') AS deletes,
       min(commit_ts) AS first_commit_ts, max(commit_ts) AS last_commit_ts,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM keyed
GROUP BY ALL
