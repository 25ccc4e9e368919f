-- The orders mirror after every landed change, as one closed-form query:
-- per 10-minute landing window the newest event of each order wins; the last
-- non-delete winner supplies the values (else the snapshot), the last winner
-- decides the tombstone flag and the last window is the sync time.
WITH landed AS (
  SELECT DISTINCT * FROM landed_changes WHERE file_path LIKE 'raw/ecommerce/orders/%'
),
ev AS (
  SELECT
    json_extract_string(row_image, '$.order_id') AS order_id,
    json_extract_string(row_image, '$.customer_id') AS customer_id,
    json_extract_string(row_image, '$.order_status') AS order_status,
    try_cast(json_extract_string(row_image, '$.order_purchase_timestamp') AS TIMESTAMP) AS order_purchase_timestamp,
    try_cast(json_extract_string(row_image, '$.order_approved_at') AS TIMESTAMP) AS order_approved_at,
    try_cast(json_extract_string(row_image, '$.order_delivered_carrier_date') AS TIMESTAMP) AS order_delivered_carrier_date,
    try_cast(json_extract_string(row_image, '$.order_delivered_customer_date') AS TIMESTAMP) AS order_delivered_customer_date,
    try_cast(json_extract_string(row_image, '$.order_estimated_delivery_date') AS TIMESTAMP) AS order_estimated_delivery_date,
    coalesce(Op, 'I') AS op,
    CASE WHEN regexp_full_match(dms_commit_ts, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(\+00:00)?')
         THEN try_cast(regexp_replace(replace(dms_commit_ts, 'T', ' '), '\+00:00$', '') AS TIMESTAMP) END AS commit_ts,
    file_path, row_index,
    time_bucket(INTERVAL 10 MINUTE, landed_at, TIMESTAMP '2000-01-01') + INTERVAL 10 MINUTE AS batch
  FROM landed
),
w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, batch
      ORDER BY commit_ts DESC NULLS FIRST, file_path DESC, row_index DESC) AS rn
    FROM ev) WHERE rn = 1
),
per_key AS (
  SELECT order_id, max(batch) AS last_batch, max(batch) FILTER (WHERE op <> 'D') AS last_upsert
  FROM w WHERE order_id IS NOT NULL GROUP BY order_id
),
keys AS (
  SELECT order_id FROM shop_orders UNION SELECT order_id FROM per_key WHERE last_upsert IS NOT NULL
)
SELECT
  k.order_id,
  CASE WHEN p.last_upsert IS NOT NULL THEN u.customer_id ELSE s.customer_id END AS customer_id,
  CASE WHEN p.last_upsert IS NOT NULL THEN u.order_status ELSE s.order_status END AS order_status,
  CASE WHEN p.last_upsert IS NOT NULL THEN u.order_purchase_timestamp ELSE s.order_purchase_timestamp END AS order_purchase_timestamp,
  CASE WHEN p.last_upsert IS NOT NULL THEN u.order_approved_at ELSE s.order_approved_at END AS order_approved_at,
  CASE WHEN p.last_upsert IS NOT NULL THEN u.order_delivered_carrier_date ELSE s.order_delivered_carrier_date END AS order_delivered_carrier_date,
  CASE WHEN p.last_upsert IS NOT NULL THEN u.order_delivered_customer_date ELSE s.order_delivered_customer_date END AS order_delivered_customer_date,
  CASE WHEN p.last_upsert IS NOT NULL THEN u.order_estimated_delivery_date ELSE s.order_estimated_delivery_date END AS order_estimated_delivery_date,
  coalesce(p.last_batch, TIMESTAMP '2025-05-01 00:00:00') AS _synced_at,
  coalesce(l.op = 'D', false) AS _deleted
FROM keys k
LEFT JOIN shop_orders s ON s.order_id = k.order_id
LEFT JOIN per_key p ON p.order_id = k.order_id
LEFT JOIN w u ON u.order_id = k.order_id AND u.batch = p.last_upsert
LEFT JOIN w l ON l.order_id = k.order_id AND l.batch = p.last_batch
UNION ALL
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
       batch AS _synced_at, false AS _deleted
FROM w WHERE order_id IS NULL AND op <> 'D'
