"""Reference SQL (DuckDB dialect) for the validation tables and report metrics.

These statements restate what the Spark jobs compute, in plain SQL over
views named after the raw exports, so tests can compare the two engines
result for result.  They are test references, not part of the jobs.
"""

# Texts that mean "missing" (pandas' default NA strings plus the empty field).
NA_LIST = (
    "'', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', "
    "'<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'"
)
WS_CLASS = r"[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]"


def _val(c: str) -> str:
    return f"(CASE WHEN {c} IN ({NA_LIST}) THEN NULL ELSE {c} END)"


def _uuid(c: str) -> str:
    hexed = (
        f"replace(regexp_replace(replace(replace({_val(c)}, 'urn:', ''), 'uuid:', ''), "
        r"'\A[{}]+|[{}]+\z', '', 'g'), '-', '')"
    )
    return f"coalesce(regexp_matches({hexed}, '\\A[0-9a-fA-F]{{32}}\\z'), false)"


def _num(c: str) -> str:
    t = f"regexp_replace({_val(c)}, '\\A{WS_CLASS}+|{WS_CLASS}+\\z', '', 'g')"
    v = f"(CASE WHEN regexp_matches({t}, '\\A[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\z') THEN TRY_CAST({t} AS DOUBLE) END)"
    return f"(CASE WHEN isfinite({v}) THEN {v} END)"


def _date(c: str) -> str:
    raw = f"regexp_extract({c}, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1)"
    d = f"CAST(try_strptime(NULLIF({raw}, ''), '%Y-%m-%d') AS DATE)"
    return f"(CASE WHEN {d} BETWEEN DATE '1677-09-22' AND DATE '2262-04-11' THEN {d} END)"


def _not_blank(c: str) -> str:
    return f"({_val(c)} IS NULL OR regexp_matches({c}, '[^\\t-\\r\\x{{1c}}-\\x{{20}}\\x{{85}}\\p{{Z}}]'))"


def _first(select: str, source: str, where: str) -> str:
    return (
        f"SELECT * EXCLUDE (_rn) FROM (SELECT {select}, row_number() OVER (PARTITION BY id ORDER BY rec_no) AS _rn "
        f"FROM {source} WHERE {where}) WHERE _rn = 1"
    )


VALID_CUSTOMERS_SQL = _first(
    f"rec_no, {_val('id')} AS id, {_val('name')} AS name, {_val('email')} AS email, {_val('phone')} AS phone, "
    "src_file, loaded_at",
    "customers",
    f"{_uuid('id')} AND {_not_blank('name')} AND (coalesce(regexp_matches({_val('email')}, '\\A[^@]+@[^@]+\\.[^@]'), false) "
    f"OR coalesce(regexp_matches({_val('phone')}, '\\A\\p{{Nd}}{{10}}\\n?\\z'), false))",
)

VALID_PRODUCTS_SQL = _first(
    f"rec_no, {_val('id')} AS id, "
    f"CASE WHEN {_val('name')} IS NULL THEN NULL ELSE regexp_replace(regexp_replace(name, "
    f"'[^a-zA-Z0-9\\t-\\r\\x{{1c}}-\\x{{20}}\\x{{85}}\\p{{Z}}]', '', 'g'), '\\A{WS_CLASS}+|{WS_CLASS}+\\z', '', 'g') END AS name, "
    f"{_val('category')} AS category, {_num('price')} AS price, {_num('stock')} AS stock, src_file, loaded_at",
    "products",
    f"{_uuid('id')} AND {_not_blank('name')} AND coalesce({_val('category')} IN ('Electronics', 'Furniture', 'Clothing', "
    f"'Beauty', 'Sports'), false) AND coalesce({_num('price')} > 0, false) AND coalesce({_num('stock')} >= 0, false)",
)

VALID_ORDERS_SQL = _first(
    f"rec_no, {_val('id')} AS id, {_val('customer_id')} AS customer_id, {_val('product_id')} AS product_id, "
    f"{_num('quantity')} AS quantity, {_date('date')} AS date, src_file, loaded_at",
    "shop_orders",
    f"{_uuid('id')} AND {_uuid('customer_id')} AND {_uuid('product_id')} AND coalesce({_num('quantity')} >= 0, false) "
    f"AND {_date('date')} IS NOT NULL",
)

VALID_SHIPMENTS_SQL = _first(
    f"rec_no, {_val('id')} AS id, {_val('order_id')} AS order_id, {_val('carrier')} AS carrier, "
    f"{_val('status')} AS status, {_val('shipment_date')} AS shipment_date, {_val('delivery_date')} AS delivery_date, "
    "src_file, loaded_at",
    "shipments",
    f"{_uuid('id')} AND {_uuid('order_id')} AND coalesce({_val('carrier')} IN ('FedEx', 'UPS', 'DHL', 'USPS'), false) "
    f"AND coalesce({_val('status')} IN ('Shipped', 'Delivered', 'Delayed', 'Unknown'), false)",
)

VALID_REFUNDS_SQL = _first(
    f"rec_no, {_val('id')} AS id, {_val('order_id')} AS order_id, {_val('product_id')} AS product_id, "
    f"{_val('reason')} AS reason, {_num('refund_amount')} AS refund_amount, src_file, loaded_at",
    "refunds",
    f"{_uuid('id')} AND {_uuid('order_id')} AND {_uuid('product_id')} AND coalesce({_num('refund_amount')} > 0, false)",
)

_WITH_VALID = (
    f"WITH valid_customers AS ({VALID_CUSTOMERS_SQL}), valid_products AS ({VALID_PRODUCTS_SQL}), "
    f"valid_orders AS ({VALID_ORDERS_SQL}), valid_shipments AS ({VALID_SHIPMENTS_SQL}), "
    f"valid_refunds AS ({VALID_REFUNDS_SQL}) "
)

CUSTOMER_SPEND_SQL = (
    _WITH_VALID + "SELECT o.customer_id, c.name, sum(o.quantity) AS total_spent FROM valid_orders o "
    "JOIN valid_customers c ON o.customer_id = c.id WHERE c.name IS NOT NULL GROUP BY o.customer_id, c.name"
)

PRODUCT_REVENUE_SQL = (
    _WITH_VALID + "SELECT o.product_id, p.name, sum(o.quantity * p.price) AS total_revenue FROM valid_orders o "
    "JOIN valid_products p ON o.product_id = p.id WHERE p.name IS NOT NULL GROUP BY o.product_id, p.name"
)

TOP_CUSTOMERS_SQL = (
    f"SELECT CAST(row_number() OVER (ORDER BY total_spent DESC, customer_id) AS INTEGER) AS rank, * "
    f"FROM ({CUSTOMER_SPEND_SQL}) ORDER BY total_spent DESC, customer_id LIMIT 5"
)

TOP_PRODUCTS_SQL = (
    f"SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, product_id) AS INTEGER) AS rank, * "
    f"FROM ({PRODUCT_REVENUE_SQL}) ORDER BY total_revenue DESC, product_id LIMIT 5"
)

SHIPPING_PERFORMANCE_SQL = (
    _WITH_VALID + "SELECT carrier, CAST(count(*) AS BIGINT) AS total_shipments, "
    "CAST(count_if(status = 'Delivered') AS BIGINT) AS on_time_deliveries, "
    "CAST(count_if(status = 'Delayed') AS BIGINT) AS delayed_shipments, "
    "CAST(count_if(status = 'Unknown') AS BIGINT) AS undelivered_shipments FROM valid_shipments GROUP BY carrier"
)

REFUND_REASON_ANALYSIS_SQL = (
    _WITH_VALID + "SELECT reason, CAST(count(*) AS BIGINT) AS total_returns, sum(refund_amount) AS total_refund_amount "
    "FROM valid_refunds WHERE reason IS NOT NULL GROUP BY reason"
)

DATA_QUALITY_METRICS_SQL = (
    _WITH_VALID + "SELECT "
    "CAST((SELECT count(*) FROM customers) - (SELECT count(*) FROM valid_customers) AS BIGINT) AS invalid_customers_records, "
    "CAST((SELECT count(*) FROM products) - (SELECT count(*) FROM valid_products) AS BIGINT) AS invalid_products_records, "
    "CAST((SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM valid_orders) AS BIGINT) AS invalid_orders_records, "
    "CAST((SELECT count(*) FROM shipments) - (SELECT count(*) FROM valid_shipments) AS BIGINT) AS invalid_shipments_records, "
    "CAST((SELECT count(*) FROM refunds) - (SELECT count(*) FROM valid_refunds) AS BIGINT) AS invalid_returns_records"
)

VALID_NAMES_SQL = _WITH_VALID + "SELECT id AS uuid, name FROM valid_customers"

CUSTOMERS_WITHOUT_ORDERS_SQL = (
    _WITH_VALID + "SELECT id, name FROM valid_customers c WHERE NOT EXISTS "
    "(SELECT 1 FROM valid_orders o WHERE o.customer_id = c.id)"
)

UNSHIPPED_ORDERS_SQL = (
    _WITH_VALID + "SELECT id, customer_id, date FROM valid_orders o WHERE NOT EXISTS "
    "(SELECT 1 FROM valid_shipments s WHERE s.order_id = o.id)"
)

CATEGORY_REVENUE_SQL = (
    _WITH_VALID + "SELECT p.category, CAST(count(*) AS BIGINT) AS orders, sum(o.quantity) AS total_quantity, "
    "sum(o.quantity * p.price) AS revenue FROM valid_orders o JOIN valid_products p ON o.product_id = p.id "
    "GROUP BY p.category"
)

SHIPMENTS_PER_ORDER_SQL = (
    _WITH_VALID + "SELECT CAST(coalesce(n, 0) AS BIGINT) AS shipment_count, CAST(count(*) AS BIGINT) AS orders "
    "FROM valid_orders o LEFT JOIN (SELECT order_id, count(*) AS n FROM valid_shipments GROUP BY order_id) s "
    "ON s.order_id = o.id GROUP BY 1"
)

FOREIGN_KEY_VIOLATIONS_SQL = (
    _WITH_VALID
    + " UNION ALL ".join(
        f"SELECT '{rel}' AS relation, CAST(count(*) AS BIGINT) AS child_rows, "
        f"CAST(count_if(NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.id = c.{key})) AS BIGINT) AS orphan_rows "
        f"FROM {child} c"
        for rel, child, key, parent in [
            ("shop_orders.customer_id -> customers.id", "valid_orders", "customer_id", "valid_customers"),
            ("shop_orders.product_id -> products.id", "valid_orders", "product_id", "valid_products"),
            ("shipments.order_id -> shop_orders.id", "valid_shipments", "order_id", "valid_orders"),
            ("refunds.order_id -> shop_orders.id", "valid_refunds", "order_id", "valid_orders"),
            ("refunds.product_id -> products.id", "valid_refunds", "product_id", "valid_products"),
        ]
    )
)
