"""The SQL statements beside the queries, for checking results with another engine.

Each ``.sql`` file in this package states a query's result over the dataset's
tables registered as views under their names.
"""

from __future__ import annotations

from importlib.resources import files


def sql(name: str) -> str:
    return files("tidewater.plans").joinpath(f"{name}.sql").read_text()


def _json_col(name: str, dtype: str) -> str:
    text = f"json_extract_string(row_image, '$.{name}')"
    if dtype == "timestamp_ntz":
        return f"try_cast({text} AS TIMESTAMP)"
    if dtype == "int":
        return f"CAST({text} AS INTEGER)"
    if dtype.startswith("decimal"):
        return f"CAST({text} AS {dtype.upper()})"
    return text


COMMIT_TS_SQL = (
    "CASE WHEN regexp_full_match(dms_commit_ts, '\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?(\\+00:00)?') "
    "THEN try_cast(regexp_replace(replace(dms_commit_ts, 'T', ' '), '\\+00:00$', '') AS TIMESTAMP) END"
)


def _on(key: list[str], a: str, b: str) -> str:
    return " AND ".join(f"{a}.{k} = {b}.{k}" for k in key)


def mirror_sql(table: str, upto: str | None = None) -> str:
    """The mirror of one table after every landed change, in closed form.

    Per 10-minute landing window the newest event of each key wins; the last
    non-delete winner supplies the values (else the snapshot row), the last
    winner decides the tombstone and its window is the sync time.  A key with
    a NULL part never matches, so each such non-delete winner is its own row.
    """
    from tidewater.sources.shop import SNAPSHOT_FILES
    from tidewater.specs import SHOP_SPECS

    spec = SHOP_SPECS[table]
    snap = SNAPSHOT_FILES[table]
    key = list(spec.key)
    vals = spec.value_columns
    not_null = " AND ".join(f"{k} IS NOT NULL" for k in key)
    any_null = " OR ".join(f"{k} IS NULL" for k in key)
    ev_cols = ",\n    ".join(f"{_json_col(c, t)} AS {c}" for c, t in spec.columns)
    pick = ",\n  ".join(f"CASE WHEN p.last_upsert IS NOT NULL THEN u.{c} ELSE s.{c} END AS {c}" for c in vals)
    kl = ", ".join(key)
    return f"""
WITH landed AS (SELECT DISTINCT * FROM landed_changes WHERE file_path LIKE 'raw/ecommerce/{table}/%'),
ev0 AS (
  SELECT {ev_cols},
    coalesce(Op, 'I') AS op, {COMMIT_TS_SQL} AS commit_ts, file_path, row_index,
    time_bucket(INTERVAL 10 MINUTE, landed_at, TIMESTAMP '2000-01-01') + INTERVAL 10 MINUTE AS batch
  FROM landed
),
ev AS (SELECT * FROM ev0 {"WHERE batch <= TIMESTAMP '" + upto + "'" if upto else ""}),
w AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {kl}, batch
    ORDER BY commit_ts DESC NULLS FIRST, file_path DESC, row_index DESC) AS rn FROM ev) WHERE rn = 1
),
per_key AS (
  SELECT {kl}, max(batch) AS last_batch, max(batch) FILTER (WHERE op <> 'D') AS last_upsert
  FROM w WHERE {not_null} GROUP BY {kl}
),
keys AS (SELECT {kl} FROM {snap} UNION SELECT {kl} FROM per_key WHERE last_upsert IS NOT NULL)
SELECT {", ".join(f"k.{c}" for c in key)},
  {pick},
  coalesce(p.last_batch, TIMESTAMP '2025-05-01 00:00:00') AS _synced_at,
  coalesce(l.op = 'D', false) AS _deleted
FROM keys k
LEFT JOIN {snap} s ON {_on(key, 's', 'k')}
LEFT JOIN per_key p ON {_on(key, 'p', 'k')}
LEFT JOIN w u ON {_on(key, 'u', 'k')} AND u.batch = p.last_upsert
LEFT JOIN w l ON {_on(key, 'l', 'k')} AND l.batch = p.last_batch
UNION ALL
SELECT {", ".join(spec.column_names)}, batch AS _synced_at, false AS _deleted
FROM w WHERE ({any_null}) AND op <> 'D'
"""


def over_orders_mirror(select: str) -> str:
    """A statement over the orders mirror, given as the view ``m``."""
    return f"WITH m AS ({sql('mirror_orders')})\n{select}"


MIRROR_QUERY = {
    "customers": "mirror_customers",
    "sellers": "mirror_sellers",
    "products": "mirror_products",
    "product_category_name_translation": "mirror_categories",
    "orders": "mirror_orders",
    "order_items": "mirror_order_items",
    "order_payments": "mirror_order_payments",
}


def over_mirrors(select: str) -> str:
    """A statement over all seven mirrors, as views m_<table>."""
    views = ",\n".join(f"m_{t} AS ({mirror_sql(t) if t != 'orders' else sql('mirror_orders')})" for t in MIRROR_QUERY)
    return f"WITH {views}\n{select}"


SOLD = """sold AS (
  SELECT i.order_id, i.product_id, i.seller_id, i.price, i.freight_value, o.order_purchase_timestamp
  FROM m_order_items i JOIN m_orders o ON i.order_id = o.order_id
  WHERE NOT i._deleted AND NOT o._deleted AND o.order_status IS DISTINCT FROM 'canceled'
    AND o.order_status IS DISTINCT FROM 'unavailable')"""


def analytics() -> dict[str, str]:
    return {
        "daily_revenue": over_mirrors(f""", {SOLD}
SELECT CAST(order_purchase_timestamp AS DATE) AS purchase_date, count(DISTINCT order_id) AS orders, count(*) AS items,
       CAST(sum(price) AS DECIMAL(18,2)) AS revenue, CAST(sum(freight_value) AS DECIMAL(18,2)) AS freight
FROM sold GROUP BY 1"""),
        "category_revenue": over_mirrors(f""", {SOLD}
SELECT p.product_category_name, c.product_category_name_english AS category_english,
       CAST(sum(price) AS DECIMAL(18,2)) AS revenue, count(*) AS items, count(DISTINCT s.order_id) AS orders
FROM sold s
LEFT JOIN (SELECT * FROM m_products WHERE NOT _deleted) p ON s.product_id = p.product_id
LEFT JOIN (SELECT * FROM m_product_category_name_translation WHERE NOT _deleted) c
  ON p.product_category_name = c.product_category_name
GROUP BY 1, 2"""),
        "seller_revenue_rank": over_mirrors(f""", {SOLD},
per AS (SELECT seller_id, CAST(sum(price) AS DECIMAL(18,2)) AS revenue, count(*) AS items, count(DISTINCT order_id) AS orders
        FROM sold WHERE seller_id IS NOT NULL GROUP BY 1),
ranked AS (SELECT *, CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS rnk FROM per)
SELECT r.seller_id, s.seller_state, r.revenue, r.items, r.orders, r.rnk
FROM ranked r LEFT JOIN (SELECT * FROM m_sellers WHERE NOT _deleted AND seller_id IS NOT NULL) s ON r.seller_id = s.seller_id
WHERE rnk <= 100"""),
        "repeat_customers": over_mirrors("""
SELECT c.customer_unique_id, count(DISTINCT o.customer_id) AS customer_ids, count(*) AS orders,
       min(o.order_purchase_timestamp) AS first_purchase, max(o.order_purchase_timestamp) AS last_purchase
FROM (SELECT * FROM m_orders WHERE NOT _deleted) o
JOIN (SELECT * FROM m_customers WHERE NOT _deleted) c ON o.customer_id = c.customer_id
GROUP BY 1 HAVING count(*) >= 2"""),
        "orphan_children": over_mirrors("""
, st AS (SELECT order_id, max(CASE WHEN _deleted THEN 0 ELSE 1 END) AS live FROM m_orders WHERE order_id IS NOT NULL GROUP BY 1)
SELECT 'order_items' AS table_name, i.order_id || '|' || CAST(i.order_item_id AS VARCHAR) AS row_key,
       CASE WHEN st.live = 0 THEN 'order_deleted' ELSE 'order_missing' END AS reason
FROM m_order_items i LEFT JOIN st ON i.order_id = st.order_id
WHERE NOT i._deleted AND (st.live IS NULL OR st.live = 0)
UNION ALL
SELECT 'order_payments', p.order_id || '|' || CAST(p.payment_sequential AS VARCHAR),
       CASE WHEN st.live = 0 THEN 'order_deleted' ELSE 'order_missing' END
FROM m_order_payments p LEFT JOIN st ON p.order_id = st.order_id
WHERE NOT p._deleted AND (st.live IS NULL OR st.live = 0)""".replace("\n, st AS", ", st AS", 1)),
        "order_lifecycle_durations": over_mirrors("""
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS purchase_month, count(*) AS orders,
       avg(epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp)) / 3600e6 AS avg_approval_hours,
       avg(epoch_us(order_delivered_carrier_date) - epoch_us(order_approved_at)) / 86400e6 AS avg_carrier_days,
       avg(epoch_us(order_delivered_customer_date) - epoch_us(order_delivered_carrier_date)) / 86400e6 AS avg_delivery_days,
       count(*) FILTER (WHERE order_delivered_customer_date <= order_estimated_delivery_date)
         / count(order_delivered_customer_date) AS on_time_share
FROM m_orders WHERE NOT _deleted AND order_status = 'delivered'
GROUP BY 1"""),
        "tombstone_age_report": over_mirrors("\n" + "\nUNION ALL\n".join(
            f"SELECT '{t}' AS src_table, count(*) AS tombstones, min(_synced_at) AS oldest_synced_at, "
            f"max(_synced_at) AS newest_synced_at, count(*) FILTER (WHERE _synced_at < TIMESTAMP '2025-06-24 00:00:00') AS older_than_7d "
            f"FROM m_{t} WHERE _deleted HAVING count(*) > 0"
            for t in MIRROR_QUERY
        )),
    }


KEYED = """pos AS (SELECT DISTINCT * FROM landed_changes WHERE file_path LIKE 'raw/ecommerce/%'),
ch AS (
  SELECT regexp_extract(file_path, '^raw/[^/]+/([^/]+)/', 1) AS src_table, * FROM pos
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
         coalesce(Op, 'I') AS op, COMMIT_TS AS commit_ts, file_path AS src_file, row_index AS src_row, landed_at,
         time_bucket(INTERVAL 10 MINUTE, landed_at, TIMESTAMP '2000-01-01') + INTERVAL 10 MINUTE AS batch_time
  FROM ch
  WHERE src_table IN ('customers', 'sellers', 'products', 'product_category_name_translation', 'orders', 'order_items', 'order_payments')
)"""


def _keyed() -> str:
    return KEYED.replace("COMMIT_TS", COMMIT_TS_SQL)


SNAP_KEYS = """snap AS (
  SELECT 'customers' AS src_table, customer_id AS row_key FROM shop_customers UNION
  SELECT 'sellers', seller_id FROM shop_sellers UNION
  SELECT 'products', product_id FROM shop_products UNION
  SELECT 'product_category_name_translation', product_category_name FROM category_names UNION
  SELECT 'orders', order_id FROM shop_orders UNION
  SELECT 'order_items', order_id || '|' || CAST(order_item_id AS VARCHAR) FROM order_lines UNION
  SELECT 'order_payments', order_id || '|' || CAST(payment_sequential AS VARCHAR) FROM payments
)"""

HISTORY = """w AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY src_table, row_key, batch_time
    ORDER BY commit_ts DESC NULLS FIRST, src_file DESC, src_row DESC) AS rn FROM keyed) WHERE rn = 1
),
h AS (
  SELECT w.*,
    w.row_key IS NOT NULL AND (s.row_key IS NOT NULL OR coalesce(max(CASE WHEN op <> 'D' THEN 1 ELSE 0 END) OVER (
      PARTITION BY w.src_table, w.row_key ORDER BY batch_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) = 1) AS present,
    lag(op) OVER (PARTITION BY w.src_table, w.row_key ORDER BY batch_time) AS prev_op
  FROM w LEFT JOIN snap s ON w.src_table = s.src_table AND w.row_key = s.row_key
),
hh AS (SELECT *, present AND coalesce(prev_op = 'D', false) AS deleted_before, present OR op <> 'D' AS applied FROM h)"""


def history() -> dict[str, str]:
    base = f"WITH {_keyed()},\n{SNAP_KEYS},\n{HISTORY}\n"
    return {
        "merge_batch_stats": f"""WITH {_keyed()},
{SNAP_KEYS},
{HISTORY},
ev AS (SELECT batch_time, src_table, count(*) AS events FROM keyed GROUP BY ALL),
st AS (
  SELECT batch_time, src_table, count(*) AS winners,
    count(*) FILTER (WHERE op <> 'D' AND NOT present) AS inserted,
    count(*) FILTER (WHERE op <> 'D' AND present) AS updated,
    count(*) FILTER (WHERE op = 'D' AND present) AS tombstoned,
    count(*) FILTER (WHERE op = 'D' AND NOT present) AS ignored_deletes,
    count(*) FILTER (WHERE op <> 'D' AND present AND deleted_before) AS revived
  FROM hh GROUP BY ALL)
SELECT ev.batch_time, ev.src_table, events, winners, inserted, updated, tombstoned, ignored_deletes, revived
FROM ev JOIN st USING (batch_time, src_table)""",
        "revived_keys": base + """
SELECT src_table, row_key,
  count(*) FILTER (WHERE op = 'D' AND present) AS times_deleted,
  count(*) FILTER (WHERE op <> 'D' AND present AND deleted_before) AS times_revived,
  max(batch_time) FILTER (WHERE op <> 'D' AND present AND deleted_before) AS last_revived_at,
  coalesce(arg_max(op, batch_time) FILTER (WHERE applied) = 'D', false) AS final_deleted
FROM hh WHERE row_key IS NOT NULL GROUP BY ALL
HAVING count(*) FILTER (WHERE op <> 'D' AND present AND deleted_before) > 0""",
        "late_event_report": f"""WITH {_keyed()},
c AS (SELECT * FROM keyed WHERE row_key IS NOT NULL AND commit_ts IS NOT NULL),
pb AS (SELECT src_table, row_key, batch_time, max(commit_ts) AS bmax FROM c GROUP BY ALL),
pr AS (SELECT src_table, row_key, batch_time, max(bmax) OVER (PARTITION BY src_table, row_key ORDER BY batch_time
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newer_commit_ts FROM pb)
SELECT c.src_table, c.row_key, src_file, src_row, c.batch_time, commit_ts, newer_commit_ts
FROM c JOIN pr USING (src_table, row_key, batch_time) WHERE newer_commit_ts > commit_ts""",
        "hot_keys_topk": f"""WITH {_keyed()},
n AS (SELECT src_table, row_key, count(*) AS events FROM keyed GROUP BY ALL)
SELECT * FROM (SELECT *, CAST(rank() OVER (ORDER BY events DESC) AS INTEGER) AS rnk FROM n) WHERE rnk <= 10""",
    }


def landing() -> dict[str, str]:
    pos = "(SELECT DISTINCT * FROM landed_changes WHERE file_path LIKE 'raw/ecommerce/%')"
    tbl = "regexp_extract(file_path, '^raw/[^/]+/([^/]+)/', 1)"
    return {
        "change_volume_anomalies": f"""WITH hourly AS (
  SELECT {tbl} AS src_table, date_trunc('hour', landed_at) AS hour_start, count(*) AS events FROM {pos} GROUP BY ALL),
span AS (SELECT src_table, min(hour_start) AS lo, max(hour_start) AS hi FROM hourly GROUP BY 1),
grid AS (SELECT src_table, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour_start FROM span),
full_ AS (SELECT g.src_table, g.hour_start, coalesce(h.events, 0) AS events FROM grid g LEFT JOIN hourly h USING (src_table, hour_start)),
stats AS (SELECT src_table, avg(events) AS mean, stddev_pop(events) AS stddev FROM full_ GROUP BY 1)
SELECT src_table, hour_start, events, mean, stddev FROM full_ JOIN stats USING (src_table) WHERE events > mean + 3 * stddev""",
        "schema_drift_report": f"""WITH k AS (
  SELECT {tbl} AS src_table, unnest(json_keys(row_image)) AS column_name, landed_at FROM {pos}),
known AS (SELECT * FROM (VALUES {", ".join(f"('{t}', '{c}')" for t, spec in _specs().items() for c in spec.column_names)}) AS v(src_table, column_name))
SELECT src_table, column_name, count(*) AS rows, min(landed_at) AS first_landed_at
FROM k ANTI JOIN known USING (src_table, column_name) GROUP BY ALL""",
        "connector_redelivery_dedupe": "SELECT DISTINCT * FROM connector_messages",
        "select_tables": "SELECT * FROM landed_changes WHERE regexp_extract(file_path, '^raw/([^/]+)/', 1) = 'ecommerce' AND " + tbl + " LIKE '%'",
    }


def _specs():
    from tidewater.specs import SHOP_SPECS

    return SHOP_SPECS


def source() -> dict[str, str]:
    rank = "row_number() OVER (ORDER BY order_purchase_timestamp ASC NULLS LAST, order_id)"
    cut = "(SELECT count(*) * 70 // 100 FROM shop_orders)"
    return {
        "full_load_events": "SELECT 'I' AS Op, '2025-05-01 00:00:00.000000' AS dms_commit_ts, * FROM shop_orders",
        "initial_state": f"""SELECT order_id, customer_id, 'processing' AS order_status, order_purchase_timestamp, order_approved_at,
       CAST(NULL AS TIMESTAMP) AS order_delivered_carrier_date, CAST(NULL AS TIMESTAMP) AS order_delivered_customer_date,
       order_estimated_delivery_date
FROM (SELECT *, {rank} AS rk FROM shop_orders) WHERE rk > {cut}""",
        "cascade_delete": """WITH gone AS (SELECT order_id FROM shop_orders ORDER BY order_purchase_timestamp DESC NULLS LAST, order_id LIMIT 100)
SELECT 'shop_orders' AS table_name, order_id AS row_key FROM shop_orders WHERE order_id IN (SELECT order_id FROM gone)
UNION ALL SELECT 'order_lines', order_id || '|' || CAST(order_item_id AS VARCHAR) FROM order_lines WHERE order_id IN (SELECT order_id FROM gone)
UNION ALL SELECT 'payments', order_id || '|' || CAST(payment_sequential AS VARCHAR) FROM payments WHERE order_id IN (SELECT order_id FROM gone)""",
        "referential_subset": """WITH o AS (SELECT * FROM shop_orders WHERE starts_with(order_id, '0')),
l AS (SELECT * FROM order_lines WHERE order_id IN (SELECT order_id FROM o)),
p AS (SELECT * FROM payments WHERE order_id IN (SELECT order_id FROM o))
SELECT 'shop_orders' AS table_name, order_id AS row_key FROM o
UNION ALL SELECT 'order_lines', order_id || '|' || CAST(order_item_id AS VARCHAR) FROM l
UNION ALL SELECT 'payments', order_id || '|' || CAST(payment_sequential AS VARCHAR) FROM p
UNION ALL SELECT 'shop_customers', customer_id FROM shop_customers WHERE customer_id IN (SELECT customer_id FROM o)
UNION ALL SELECT 'shop_products', product_id FROM shop_products WHERE product_id IN (SELECT product_id FROM l)
UNION ALL SELECT 'shop_sellers', seller_id FROM shop_sellers WHERE seller_id IN (SELECT seller_id FROM l)
UNION ALL SELECT 'category_names', product_category_name FROM category_names""",
    }


def statements() -> dict[str, str]:
    names = [
        "mirror_orders", "event_counts", "change_file_listing", "change_volume_by_hour", "key_change_history",
        "order_totals", "payment_mismatch", "chronological_split", "assign_batches", "duplicate_change_report",
        "commit_time_quarantine", "run_history", "task_failure_summary", "orders_as_of_commit_time",
    ]
    out = {n: sql(n) for n in names}
    for t in ("customers", "sellers", "products", "product_category_name_translation", "order_items", "order_payments"):
        out[MIRROR_QUERY[t]] = mirror_sql(t)
    out.update(analytics())
    out.update(history())
    out.update(landing())
    out.update(source())
    out["mirror_point_in_time"] = mirror_sql("orders", upto="2025-06-01 00:00:00")
    out["live_status_counts"] = over_orders_mirror(
        "SELECT order_status, count(*) AS cnt FROM m WHERE NOT _deleted GROUP BY 1 ORDER BY cnt DESC, order_status"
    )
    out["live_order_count"] = over_orders_mirror("SELECT count(*) AS live_orders FROM m WHERE NOT _deleted")
    out["demo_orders_synced"] = over_orders_mirror(
        "SELECT order_id, order_status, _deleted, _synced_at FROM m WHERE starts_with(order_id, 'demo') "
        "ORDER BY _synced_at DESC, order_id"
    )
    return out
