"""Reference SQL for the jobs whose results plain SQL can state.

Each constant computes, over views named after the source tables, the rows
the job of the same name returns. Tests run them with DuckDB and compare.
The clock is the default logical clock, 2025-01-01 00:00:00.
"""

FIRST_MATCH_SQL = """
SELECT customer_id, _id, name, tier FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY _id) AS rn
  FROM customer_docs WHERE customer_id IS NOT NULL
) WHERE rn = 1
"""

DUPLICATE_ORDER_IDS_SQL = """
SELECT order_id, count(*) AS documents, min(_id) AS first_id, max(_id) AS last_id
FROM order_docs WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) >= 2
"""

DUPLICATE_CUSTOMER_IDS_SQL = """
SELECT customer_id, count(*) AS documents, min(_id) AS first_id, max(_id) AS last_id
FROM customer_docs WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) >= 2
"""

NEXT_ORDER_NUMBER_SQL = """
SELECT COALESCE(max(TRY_CAST(regexp_extract(order_id, '^[^-]*-([0-9]+)(-|$)', 1) AS BIGINT)) + 1,
                100000) AS next_number
FROM order_docs
"""

ASSIGN_ORDER_IDS_SQL = f"""
WITH start AS ({NEXT_ORDER_NUMBER_SQL}),
     intake AS (SELECT DISTINCT * FROM order_intake)
SELECT intake_id,
       'ORDER-' || CAST((SELECT next_number FROM start)
                        + row_number() OVER (ORDER BY created_at, intake_id) - 1 AS VARCHAR) AS order_id
FROM intake
"""

ADVANCE_STATUS_SQL = """
SELECT _id, order_id, customer_id, amount,
       CASE status WHEN 'pending' THEN 'processing' WHEN 'processing' THEN 'shipped'
                   WHEN 'shipped' THEN 'delivered' ELSE status END AS status,
       created_at,
       CASE WHEN status IN ('pending', 'processing', 'shipped')
            THEN TIMESTAMP '2025-01-01 00:00:00' ELSE updated_at END AS updated_at,
       notes
FROM order_docs
"""

ADVANCE_STATUS_ROUNDS_SQL = """
SELECT _id, order_id, customer_id, amount,
       CASE status WHEN 'pending' THEN 'shipped' WHEN 'processing' THEN 'delivered'
                   WHEN 'shipped' THEN 'delivered' ELSE status END AS status,
       created_at,
       CASE WHEN status IN ('pending', 'processing', 'shipped')
            THEN TIMESTAMP '2025-01-01 00:00:00' ELSE updated_at END AS updated_at,
       notes
FROM order_docs
"""

UPDATE_TIERS_SQL = """
WITH req AS (
  SELECT r.*, c.tier AS old_tier FROM tier_changes r JOIN customer_docs c ON c._id = r.customer_doc_id
),
last AS (
  SELECT customer_doc_id, new_tier FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_doc_id
                                 ORDER BY requested_at DESC, change_id DESC) AS rn FROM req
  ) WHERE rn = 1
),
chg AS (
  SELECT customer_doc_id, bool_or(new_tier IS DISTINCT FROM old_tier) AS changed
  FROM req GROUP BY customer_doc_id
)
SELECT c._id, c.customer_id, c.name,
       CASE WHEN l.customer_doc_id IS NOT NULL THEN l.new_tier ELSE c.tier END AS tier,
       c.created_at,
       CASE WHEN chg.changed THEN TIMESTAMP '2025-01-01 00:00:00' ELSE c.updated_at END AS updated_at
FROM customer_docs c
LEFT JOIN last l ON l.customer_doc_id = c._id
LEFT JOIN chg ON chg.customer_doc_id = c._id
"""

READ_COLLECTION_SQL = """
SELECT _id, customer_id, name, tier, created_at, updated_at FROM customer_docs
"""

SEED_COLLECTIONS_SQL = """
SELECT 'customers' AS collection, count(*) AS documents FROM customer_docs
UNION ALL
SELECT 'orders' AS collection, count(*) AS documents FROM order_docs
"""

_VISIBLE = (
    "order_id, customer_id, customer_name, customer_tier, amount, status, "
    "order_created_at, order_updated_at, processed_at, cdc_operation"
)

CREATE_WAREHOUSE_SQL = f"SELECT {_VISIBLE} FROM warehouse_orders"

RECENTLY_PROCESSED_ORDERS_SQL = f"""
SELECT {_VISIBLE} FROM warehouse_orders WHERE processed_at >= TIMESTAMP '2024-08-01 00:00:00'
"""

CUSTOMER_ORDER_SUMMARY_SQL = """
SELECT customer_id, count(*) AS orders, CAST(sum(amount) AS DECIMAL(20, 2)) AS total_amount,
       max(processed_at) AS last_processed_at
FROM warehouse_orders GROUP BY customer_id
"""

STALE_TIER_ORDERS_SQL = f"""
WITH fm AS ({FIRST_MATCH_SQL})
SELECT w.order_id, w.customer_id, w.customer_tier, fm.tier AS current_tier
FROM warehouse_orders w JOIN fm ON fm.customer_id = w.customer_id
WHERE w.customer_tier IS DISTINCT FROM fm.tier
"""

# A double amount rounded to cents from its shortest decimal text, half away
# from zero; null for null, NaN, infinite or 10^8 and above.
_CENTS = """
CASE WHEN {x} IS NULL OR isnan({x}) OR isinf({x}) THEN NULL
     WHEN abs(ROUND(TRY_CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 20)), 2)) >= 100000000 THEN NULL
     ELSE ROUND(TRY_CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 20)), 2) END
"""

RECONCILE_WAREHOUSE_SQL = f"""
WITH docs AS (
  SELECT order_id, count(*) AS n, any_value(status) AS ds, any_value(amount) AS da
  FROM order_docs WHERE order_id IS NOT NULL GROUP BY order_id
),
j AS (
  SELECT COALESCE(d.order_id, w.order_id) AS order_id, d.n, d.ds, d.da,
         w.status AS ws, w.amount AS wa,
         d.order_id IS NOT NULL AS in_d, w.order_id IS NOT NULL AS in_w
  FROM docs d FULL OUTER JOIN warehouse_orders w ON d.order_id = w.order_id
)
SELECT order_id, 'missing_in_warehouse' AS issue FROM j WHERE in_d AND NOT in_w
UNION ALL SELECT order_id, 'missing_in_source' FROM j WHERE in_w AND NOT in_d
UNION ALL SELECT order_id, 'duplicate_in_source' FROM j WHERE in_d AND in_w AND n >= 2
UNION ALL SELECT order_id, 'status_differs' FROM j
  WHERE in_d AND in_w AND n = 1 AND ds IS DISTINCT FROM ws
UNION ALL SELECT order_id, 'amount_differs' FROM j
  WHERE in_d AND in_w AND n = 1
    AND ({_CENTS.format(x="da")} IS NULL OR {_CENTS.format(x="da")} <> wa)
"""

DEDUPE_CHANGE_EVENTS_SQL = "SELECT DISTINCT * FROM change_events"

READ_CHANGE_FEED_SQL = "SELECT * FROM change_events"

ROUTE_CHANGES_SQL = """
SELECT DISTINCT seq,
       CASE ns.coll WHEN 'orders' THEN 'orders-cdc' WHEN 'customers' THEN 'customers-cdc' END AS topic
FROM change_events
"""

ENVELOPE_HEADER_SQL = """
SELECT DISTINCT seq, operationType AS operation, '2025-01-01T00:00:00' AS timestamp,
       COALESCE(documentKey._id, '') AS document_id, COALESCE(ns.coll, '') AS collection
FROM change_events
"""

LOOKUP_POST_IMAGES_SQL = """
SELECT e.seq, o._id IS NOT NULL AS found, o.order_id, o.customer_id, o.amount, o.status,
       o.created_at, o.updated_at
FROM (SELECT DISTINCT seq, documentKey._id AS k FROM change_events
      WHERE operationType = 'update' AND ns.coll = 'orders') e
LEFT JOIN order_docs o ON o._id = e.k
"""

READ_TOPIC_SQL = """
SELECT seq, topic, key, value, ts FROM topic_messages WHERE topic = 'orders-cdc'
"""

BOUNDED_READ_SQL = """
SELECT seq, topic, key, value FROM topic_messages WHERE topic = 'orders-cdc' ORDER BY seq LIMIT 20
"""

DEDUPE_REDELIVERIES_SQL = """
SELECT seq, topic, first_seq FROM (
  SELECT seq, topic, min(seq) OVER (PARTITION BY topic, value) AS first_seq
  FROM topic_messages WHERE value IS NOT NULL AND octet_length(value) > 0
) WHERE seq > first_seq
"""

GENERATE_ORDERS_SQL = f"""
WITH start AS ({NEXT_ORDER_NUMBER_SQL}),
     intake AS (SELECT DISTINCT * FROM order_intake)
SELECT intake_id,
       'ORDER-' || CAST((SELECT next_number FROM start)
                        + row_number() OVER (ORDER BY created_at, intake_id) - 1 AS VARCHAR) AS order_id,
       customer_id, amount, status, created_at
FROM intake
"""

# A text cut to its VARCHAR limit when only spaces lie beyond it.
_FIT = "CASE WHEN length({x}) > {n} AND rtrim(substr({x}, {n} + 1), ' ') = '' THEN substr({x}, 1, {n}) ELSE {x} END"


def _fit(column: str, limit: int) -> str:
    return _FIT.format(x=column, n=limit)


SNAPSHOT_BOOTSTRAP_SQL = f"""
WITH fm AS ({FIRST_MATCH_SQL}),
docs AS (
  SELECT o._id, o.order_id, o.customer_id, o.status, o.created_at, o.updated_at,
         CASE WHEN fm._id IS NOT NULL THEN fm.name ELSE 'Unknown' END AS cname,
         CASE WHEN fm._id IS NOT NULL THEN fm.tier ELSE 'Bronze' END AS ctier,
         {_CENTS.format(x="o.amount")} AS cents
  FROM order_docs o LEFT JOIN fm ON fm.customer_id = o.customer_id
),
fitted AS (
  SELECT _id, created_at, updated_at, cents,
         {_fit("order_id", 50)} AS oid, {_fit("customer_id", 50)} AS cid,
         {_fit("cname", 255)} AS nm, {_fit("ctier", 20)} AS tr, {_fit("status", 20)} AS st
  FROM docs
),
valid AS (
  SELECT * FROM fitted
  WHERE oid IS NOT NULL AND cid IS NOT NULL AND st IS NOT NULL AND cents IS NOT NULL
    AND length(oid) <= 50 AND length(cid) <= 50 AND length(st) <= 20
    AND (nm IS NULL OR length(nm) <= 255) AND (tr IS NULL OR length(tr) <= 20)
),
ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY oid ORDER BY created_at ASC NULLS FIRST, _id ASC) AS first_rank,
         row_number() OVER (PARTITION BY oid ORDER BY created_at DESC NULLS LAST, _id DESC) AS last_rank
  FROM valid
)
SELECT f.oid AS order_id, f.cid AS customer_id, l.nm AS customer_name, l.tr AS customer_tier,
       CAST(l.cents AS DECIMAL(10, 2)) AS amount, l.st AS status,
       f.created_at AS order_created_at, l.updated_at AS order_updated_at,
       TIMESTAMP '2025-01-01 00:00:00' AS processed_at, 'insert' AS cdc_operation
FROM ranked f JOIN ranked l ON f.oid = l.oid AND f.first_rank = 1 AND l.last_rank = 1
"""

BY_QUERY = {
    "first_match": FIRST_MATCH_SQL,
    "duplicate_order_ids": DUPLICATE_ORDER_IDS_SQL,
    "duplicate_customer_ids": DUPLICATE_CUSTOMER_IDS_SQL,
    "next_order_number": NEXT_ORDER_NUMBER_SQL,
    "assign_order_ids": ASSIGN_ORDER_IDS_SQL,
    "advance_status": ADVANCE_STATUS_SQL,
    "advance_status_rounds": ADVANCE_STATUS_ROUNDS_SQL,
    "update_tiers": UPDATE_TIERS_SQL,
    "read_collection": READ_COLLECTION_SQL,
    "seed_collections": SEED_COLLECTIONS_SQL,
    "create_warehouse": CREATE_WAREHOUSE_SQL,
    "recently_processed_orders": RECENTLY_PROCESSED_ORDERS_SQL,
    "customer_order_summary": CUSTOMER_ORDER_SUMMARY_SQL,
    "stale_tier_orders": STALE_TIER_ORDERS_SQL,
    "reconcile_warehouse": RECONCILE_WAREHOUSE_SQL,
    "dedupe_change_events": DEDUPE_CHANGE_EVENTS_SQL,
    "read_change_feed": READ_CHANGE_FEED_SQL,
    "route_changes": ROUTE_CHANGES_SQL,
    "envelope_header": ENVELOPE_HEADER_SQL,
    "lookup_post_images": LOOKUP_POST_IMAGES_SQL,
    "read_topic": READ_TOPIC_SQL,
    "bounded_read": BOUNDED_READ_SQL,
    "dedupe_redeliveries": DEDUPE_REDELIVERIES_SQL,
    "generate_orders": GENERATE_ORDERS_SQL,
    "snapshot_bootstrap": SNAPSHOT_BOOTSTRAP_SQL,
}
