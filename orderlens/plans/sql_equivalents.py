"""The exact queries restated in DuckDB SQL, as independent checks of the Spark jobs.

Each statement reads the tables as views under their own names
(``topic_messages``, ``order_lines``, ``order_headers``, ``catalog``,
``shoppers``) and returns the same columns as its job. Money is summed as
decimals, as in the jobs, so both engines round the same way. Queries whose
results are approximate (HyperLogLog counts), time-dependent
(``processing_time``) or open (sample choice, JSON byte layout, ties) have no
statement here.
"""

from __future__ import annotations

from orderlens.schemas import EVENT_FIELDS, WIRE_FIELDS

_STRING_JSON_TYPES = "('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')"
_NUMBER_JSON_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def _decoded_field(name: str, type_name: str) -> str:
    path = f"'$.{name}'"
    kind = f"json_type(j, {path})"
    text = f"json_extract_string(j, {path})"
    if type_name == "string":
        return (
            f"CASE WHEN {kind} IN {_STRING_JSON_TYPES} "
            f"AND NOT ({kind} = 'DOUBLE' AND NOT isfinite(TRY_CAST({text} AS DOUBLE))) "
            f"THEN {text} END AS {name}"
        )
    if type_name == "int":
        return (
            f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT') "
            f"AND TRY_CAST({text} AS HUGEINT) BETWEEN -2147483648 AND 2147483647 "
            f"THEN CAST({text} AS INTEGER) END AS {name}"
        )
    return (
        f"CASE WHEN {kind} IN {_NUMBER_JSON_TYPES} AND isfinite(TRY_CAST({text} AS DOUBLE)) "
        f"THEN TRY_CAST({text} AS DOUBLE) END AS {name}"
    )


_EVENT_NAMES = ", ".join(name for name, _ in EVENT_FIELDS)
_DECODED_FIELDS = ",\n    ".join(_decoded_field(name, type_name) for name, type_name in EVENT_FIELDS)

# Order messages decoded into the 16 event columns, with their partition, offset and value.
_DECODED_CTE = f"""
msg AS (
  SELECT kafka_partition, kafka_offset, publish_ts, value, TRY(decode(value)) AS t
  FROM topic_messages WHERE topic = 'ecommerce-orders'
),
obj AS (
  SELECT *, CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j FROM msg
),
decoded AS (
  SELECT kafka_partition, kafka_offset, publish_ts, value,
    {_DECODED_FIELDS}
  FROM obj
)"""

# Line total, strict event day and the validation outcome of every decoded message.
_CHECKED_CTE = f"""{_DECODED_CTE},
timed AS (
  SELECT *, CAST(quantity AS DOUBLE) * unit_price AS line_total,
    CASE WHEN regexp_full_match(order_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN try_strptime(order_date, '%Y-%m-%d') END AS event_timestamp
  FROM decoded
),
checked AS (
  SELECT *,
    CASE WHEN {' AND '.join(f'{name} IS NULL' for name, _ in EVENT_FIELDS)} THEN 'undecodable'
         WHEN event_timestamp IS NULL THEN 'bad_event_time'
         WHEN line_total IS NULL OR isnan(line_total) OR line_total <= 0 THEN 'bad_line_total'
         ELSE 'accepted' END AS outcome
  FROM timed
),
valid AS (SELECT * FROM checked WHERE outcome = 'accepted')"""

# Order lines joined with header, product and customer into the 16-column events.
_ORDER_EVENTS_CTE = """
events AS (
  SELECT l.order_item_id, l.order_id, l.product_id, l.quantity, l.unit_price,
         h.customer_id, h.order_date, h.total_amount, h.payment_method, h.shipping_country,
         p.product_name, p.category, p.price AS product_price, p.brand,
         s.name AS customer_name, s.country
  FROM order_lines l
  LEFT JOIN order_headers h ON l.order_id = h.order_id
  LEFT JOIN catalog p ON l.product_id = p.product_id
  LEFT JOIN shoppers s ON h.customer_id = s.customer_id
  WHERE l.order_id IS NOT NULL AND l.order_item_id IS NOT NULL AND h.order_date IS NOT NULL
)"""


def _daily(source: str) -> str:
    return f"""
daily_lines AS (
  SELECT event_timestamp AS window_start, event_timestamp + INTERVAL 1 DAY AS window_end, *,
         CAST(quantity AS DECIMAL(10, 0)) * CAST(unit_price AS DECIMAL(24, 10)) AS line_amount,
         CAST(total_amount AS DECIMAL(28, 10)) AS order_amount
  FROM {source}
)"""


_CATEGORY_SELECT = """
SELECT window_start, window_end, category,
       CAST(round(sum(line_amount), 2) AS DOUBLE) AS total_revenue,
       count(DISTINCT order_id) AS total_orders,
       CAST((CAST(sum(line_amount) * 10000000000 AS HUGEINT) // 50000000 + count(line_amount)) // (2 * count(line_amount)) AS DOUBLE) / 100 AS avg_line_value,
       CAST(sum(quantity) AS BIGINT) AS total_units_sold
FROM daily_lines GROUP BY window_start, window_end, category"""

_COUNTRY_SELECT = """
SELECT window_start, window_end, shipping_country,
       count(DISTINCT order_id) AS order_count,
       CAST(round(sum(line_amount), 2) AS DOUBLE) AS total_revenue
FROM daily_lines GROUP BY window_start, window_end, shipping_country"""

_PAYMENT_SELECT = """
SELECT window_start, window_end, payment_method,
       count(order_item_id) AS transaction_count,
       CAST(round(sum(order_amount), 2) AS DOUBLE) AS total_amount
FROM daily_lines GROUP BY window_start, window_end, payment_method"""

_PAYMENT_ORDER_GRAIN_SELECT = """
, per_order AS (
  SELECT window_start, window_end, payment_method, order_id, sum(DISTINCT order_amount) AS order_amount
  FROM daily_lines GROUP BY window_start, window_end, payment_method, order_id
)
SELECT window_start, window_end, payment_method,
       count(order_id) AS transaction_count,
       CAST(round(sum(CASE WHEN order_id IS NOT NULL THEN order_amount END), 2) AS DOUBLE) AS total_amount
FROM per_order GROUP BY window_start, window_end, payment_method"""

DECODE_ORDER_MESSAGES_SQL = f"WITH {_DECODED_CTE}\nSELECT {_EVENT_NAMES} FROM decoded"

MESSAGE_NULL_PROFILE_SQL = (
    f"WITH {_DECODED_CTE}\nSELECT "
    + ", ".join(f"count(*) FILTER (WHERE {name} IS NULL) AS {name}" for name, _ in EVENT_FIELDS)
    + " FROM decoded"
)

MESSAGE_REJECTION_SUMMARY_SQL = f"WITH {_CHECKED_CTE}\nSELECT outcome, count(*) AS messages FROM checked GROUP BY outcome"

QUARANTINE_REJECTED_MESSAGES_SQL = (
    f"WITH {_CHECKED_CTE}\nSELECT kafka_partition, kafka_offset, value, outcome AS reason "
    "FROM checked WHERE outcome <> 'accepted'"
)

EVENT_ARCHIVE_SQL = f"WITH {_CHECKED_CTE}\nSELECT {_EVENT_NAMES}, line_total, event_timestamp FROM valid"

STORED_EVENT_COUNT_SQL = f"WITH {_CHECKED_CTE}\nSELECT count(*) AS event_count FROM valid"

DAILY_CATEGORY_REVENUE_EXACT_SQL = f"WITH {_CHECKED_CTE},{_daily('valid')}{_CATEGORY_SELECT}"
DAILY_COUNTRY_ORDERS_EXACT_SQL = f"WITH {_CHECKED_CTE},{_daily('valid')}{_COUNTRY_SELECT}"
DAILY_PAYMENT_STATS_SQL = f"WITH {_CHECKED_CTE},{_daily('valid')}{_PAYMENT_SELECT}"
DAILY_PAYMENT_STATS_ORDER_GRAIN_SQL = f"WITH {_CHECKED_CTE},{_daily('valid')}{_PAYMENT_ORDER_GRAIN_SELECT}"

TOP_CATEGORIES_EXACT_SQL = f"""WITH {_CHECKED_CTE},{_daily('valid')},
daily AS ({_CATEGORY_SELECT})
SELECT category, CAST(sum(CAST(round(total_revenue * 100) AS BIGINT)) AS DOUBLE) / 100 AS total_revenue,
       CAST(sum(total_orders) AS BIGINT) AS total_orders
FROM daily GROUP BY category
ORDER BY total_revenue DESC, category ASC NULLS LAST LIMIT 10"""

TOP_COUNTRIES_REVENUE_SQL = f"""WITH {_CHECKED_CTE},{_daily('valid')},
daily AS ({_COUNTRY_SELECT})
SELECT shipping_country, CAST(sum(order_count) AS BIGINT) AS order_count,
       CAST(sum(CAST(round(total_revenue * 100) AS BIGINT)) AS DOUBLE) / 100 AS total_revenue
FROM daily GROUP BY shipping_country
ORDER BY order_count DESC, shipping_country ASC NULLS LAST LIMIT 5"""

TOP_COUNTRIES_SQL = f"""WITH ranked AS ({TOP_COUNTRIES_REVENUE_SQL})
SELECT shipping_country, order_count AS total_orders FROM ranked ORDER BY total_orders DESC, shipping_country ASC NULLS LAST"""


PAYMENT_DISTRIBUTION_AMOUNT_SQL = f"""WITH {_CHECKED_CTE},{_daily('valid')},
daily AS ({_PAYMENT_SELECT})
SELECT payment_method, CAST(sum(transaction_count) AS BIGINT) AS total_transactions,
       CAST(sum(CAST(round(total_amount * 100) AS BIGINT)) AS DOUBLE) / 100 AS total_amount
FROM daily GROUP BY payment_method
ORDER BY total_transactions DESC, payment_method ASC NULLS LAST"""

PAYMENT_DISTRIBUTION_SQL = f"""WITH ranked AS ({PAYMENT_DISTRIBUTION_AMOUNT_SQL})
SELECT payment_method, total_transactions FROM ranked ORDER BY total_transactions DESC, payment_method ASC NULLS LAST"""

PAYMENT_DISTRIBUTION_ORDER_GRAIN_SQL = f"""WITH daily AS ({DAILY_PAYMENT_STATS_ORDER_GRAIN_SQL})
SELECT payment_method, CAST(sum(transaction_count) AS BIGINT) AS total_transactions,
       CAST(sum(CAST(round(total_amount * 100) AS BIGINT)) AS DOUBLE) / 100 AS total_amount
FROM daily GROUP BY payment_method
ORDER BY total_transactions DESC, payment_method ASC NULLS LAST"""

ORDER_EVENTS_SQL = f"WITH {_ORDER_EVENTS_CTE}\nSELECT * FROM events"

EVENT_NULL_PROFILE_SQL = (
    f"WITH {_ORDER_EVENTS_CTE}\nSELECT "
    + ", ".join(f"count(*) FILTER (WHERE {name} IS NULL) AS {name}" for name, _ in EVENT_FIELDS)
    + " FROM events"
)

# The backfill's daily category table: events from the source tables, validated, grouped by day.
BACKFILL_DAILY_CATEGORY_REVENUE_SQL = f"""WITH {_ORDER_EVENTS_CTE},
timed AS (
  SELECT *, CAST(quantity AS DOUBLE) * unit_price AS line_total,
    CASE WHEN regexp_full_match(order_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN try_strptime(order_date, '%Y-%m-%d') END AS event_timestamp
  FROM events
),
valid AS (SELECT * FROM timed WHERE event_timestamp IS NOT NULL AND line_total > 0 AND NOT isnan(line_total)),
{_daily('valid')}{_CATEGORY_SELECT}"""

# Accepted events per UTC publish day and lateness bucket (publish day minus event day).
EVENT_LATENESS_PROFILE_SQL = f"""WITH {_CHECKED_CTE},
late AS (
  SELECT CAST(publish_ts AS DATE) AS publish_day,
         datediff('day', CAST(event_timestamp AS DATE), CAST(publish_ts AS DATE)) AS d
  FROM valid
)
SELECT publish_day,
       CASE WHEN d < 0 THEN 'ahead' WHEN d = 0 THEN 'same_day' WHEN d <= 7 THEN '1_to_7_days'
            WHEN d <= 30 THEN '8_to_30_days' WHEN d <= 365 THEN '31_to_365_days' ELSE 'over_365_days' END AS lateness,
       count(*) AS events, CAST(max(d) AS INTEGER) AS max_lateness_days
FROM late GROUP BY ALL"""

# Order messages per UTC publish day, and those whose bytes were published earlier.
RESENT_MESSAGE_SUMMARY_SQL = """
WITH m AS (SELECT * FROM topic_messages WHERE topic = 'ecommerce-orders'),
per_day AS (SELECT CAST(publish_ts AS DATE) AS publish_day, count(*) AS messages FROM m GROUP BY 1),
firsts AS (SELECT CAST(min(publish_ts) AS DATE) AS publish_day FROM m GROUP BY value),
originals AS (SELECT publish_day, count(*) AS n FROM firsts GROUP BY 1)
SELECT publish_day, messages, messages - coalesce(n, 0) AS resent_messages
FROM per_day LEFT JOIN originals USING (publish_day)"""

# Per day and category: units sold, the day's units and the category's share of them.
DAILY_CATEGORY_UNITS_MIX_SQL = f"""WITH {_CHECKED_CTE},{_daily('valid')},
per AS (
  SELECT window_start, window_end, category, CAST(sum(quantity) AS BIGINT) AS units_sold
  FROM daily_lines GROUP BY window_start, window_end, category
),
with_day AS (
  SELECT *, CAST(sum(units_sold) OVER (PARTITION BY window_start) AS BIGINT) AS day_units FROM per
)
SELECT window_start, window_end, category, units_sold, day_units,
       CASE WHEN day_units <> 0 THEN CAST(units_sold AS DOUBLE) / CAST(day_units AS DOUBLE) END AS units_share
FROM with_day"""

# Per day and shipping country, over lines with a known buyer country: orders, orders with a line
# shipped outside the buyer's country, and the revenue of such lines.
DAILY_CROSS_BORDER_ORDERS_SQL = f"""WITH {_CHECKED_CTE},{_daily('valid')},
lines AS (
  SELECT *, country <> shipping_country AS crossing FROM daily_lines WHERE country IS NOT NULL
),
per_order AS (
  SELECT window_start, window_end, shipping_country, order_id, bool_or(crossing) AS crossing,
         sum(CASE WHEN crossing THEN line_amount END) AS crossing_amount
  FROM lines GROUP BY window_start, window_end, shipping_country, order_id
)
SELECT window_start, window_end, shipping_country, count(order_id) AS orders,
       count(*) FILTER (WHERE crossing AND order_id IS NOT NULL) AS cross_border_orders,
       coalesce(CAST(round(sum(crossing_amount), 2) AS DOUBLE), 0.0) AS cross_border_revenue
FROM per_order GROUP BY window_start, window_end, shipping_country"""

# Order messages decoded against the published field list (the event fields plus the discount code).
DECODE_TYPED_RECORDS_SQL = (
    "WITH msg AS (SELECT kafka_partition, kafka_offset, TRY(decode(value)) AS t FROM topic_messages "
    "WHERE topic = 'ecommerce-orders'),\n"
    "obj AS (SELECT *, CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j FROM msg)\n"
    "SELECT kafka_partition, kafka_offset, "
    + ", ".join(_decoded_field(name, type_name) for name, type_name in WIRE_FIELDS)
    + " FROM obj"
)

# Per day and brand: revenue, exact distinct orders and units sold.
DAILY_BRAND_REVENUE_SQL = f"""WITH {_CHECKED_CTE},{_daily('valid')}
SELECT window_start, window_end, brand,
       CAST(round(sum(line_amount), 2) AS DOUBLE) AS total_revenue,
       count(DISTINCT order_id) AS total_orders,
       CAST(sum(quantity) AS BIGINT) AS total_units_sold
FROM daily_lines GROUP BY window_start, window_end, brand"""

# Per day and discount code: order lines, distinct orders and revenue.
DAILY_DISCOUNT_USAGE_SQL = f"""WITH {_CHECKED_CTE.replace(_DECODED_FIELDS, _DECODED_FIELDS + "," + _decoded_field("discount_code", "string"))},
{_daily('valid')}
SELECT window_start, window_end, discount_code, count(*) AS order_lines, count(DISTINCT order_id) AS total_orders,
       CAST(round(sum(line_amount), 2) AS DOUBLE) AS total_revenue
FROM daily_lines GROUP BY window_start, window_end, discount_code"""

# The latest valid message of every order line.
LATEST_ORDER_LINES_SQL = f"""WITH {_CHECKED_CTE}
SELECT {_EVENT_NAMES}, line_total, event_timestamp FROM valid WHERE order_item_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY publish_ts DESC, kafka_partition DESC, kafka_offset DESC) = 1"""

# Each order's billed total beside the sum of its lines.
ORDER_TOTAL_AUDIT_SQL = """
WITH lines AS (
  SELECT order_id, count(*) AS line_count,
         coalesce(sum(CAST(quantity AS DECIMAL(10, 0)) * CAST(unit_price AS DECIMAL(24, 10))), 0) AS lines_total
  FROM (SELECT DISTINCT * FROM order_lines WHERE order_id IS NOT NULL) GROUP BY order_id
),
billed AS (
  SELECT DISTINCT order_id, CASE WHEN isfinite(total_amount) THEN total_amount END AS total_amount, true AS has_header
  FROM order_headers WHERE order_id IS NOT NULL
)
SELECT order_id, total_amount, coalesce(has_header, false) AS has_header, coalesce(line_count, 0) AS line_count,
       CAST(round(coalesce(lines_total, 0), 2) AS DOUBLE) AS lines_total,
       CAST(round(CAST(total_amount AS DECIMAL(28, 10)) - coalesce(lines_total, 0), 2) AS DOUBLE) AS difference
FROM billed FULL JOIN lines USING (order_id)"""


def _join_audit(table: str, key: str, partners: str) -> str:
    cleaned = "lower(trim({0}, ' '))"
    return f"""
SELECT '{table}.{key}' AS relation, count(*) AS total_rows, count(*) FILTER (WHERE t.{key} IS NULL) AS null_keys,
       count(*) FILTER (WHERE t.{key} IS NOT NULL AND n IS NULL) AS unmatched_rows,
       count(*) FILTER (WHERE n IS NULL AND {cleaned.format(f't.{key}')} IN (SELECT {cleaned.format(key)} FROM {partners} WHERE {key} IS NOT NULL)) AS repairable_rows,
       CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS added_rows
FROM {table} t LEFT JOIN (SELECT {key}, count(*) AS n FROM {partners} GROUP BY {key}) p ON t.{key} = p.{key}"""


# How the joins that build the events turn out.
SOURCE_JOIN_AUDIT_SQL = " UNION ALL ".join(
    [
        _join_audit("order_lines", "order_id", "order_headers"),
        _join_audit("order_lines", "product_id", "catalog"),
        _join_audit("order_headers", "customer_id", "shoppers"),
    ]
)

# For each product, the ten products with the largest share of common orders.
FREQUENTLY_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
sizes AS (SELECT product_id, count(*) AS orders FROM held GROUP BY product_id),
pairs AS (
  SELECT a.product_id, b.product_id AS partner_id, count(*) AS orders_together
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL
),
strengths AS (
  SELECT p.product_id, partner_id, orders_together,
         CAST(orders_together AS DOUBLE) / (s.orders + t.orders - orders_together) AS strength
  FROM pairs p JOIN sizes s ON p.product_id = s.product_id JOIN sizes t ON p.partner_id = t.product_id
)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY strength DESC, orders_together DESC, partner_id) AS INTEGER)
         AS partner_rank, partner_id, orders_together, strength
FROM strengths QUALIFY partner_rank <= 10"""

# Customers who order again, by month of their first order.
CUSTOMER_RETENTION_SQL = """
WITH dated AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', try_strptime(order_date, '%Y-%m-%d')) AS DATE) AS month
  FROM order_headers WHERE customer_id IS NOT NULL AND regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
),
first AS (SELECT customer_id, min(month) AS cohort_month FROM dated GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM first WHERE cohort_month IS NOT NULL GROUP BY cohort_month)
SELECT cohort_month, CAST(datediff('month', cohort_month, month) AS INTEGER) AS months_since,
       count(*) AS active_customers, any_value(cohort_customers) AS cohort_customers
FROM dated JOIN first USING (customer_id) JOIN sizes USING (cohort_month)
WHERE month IS NOT NULL GROUP BY cohort_month, month"""

# Events of the source tables whose order line is in no decodable message.
UNSENT_EVENTS_SQL = f"""WITH {_ORDER_EVENTS_CTE},{_DECODED_CTE}
SELECT * FROM events WHERE order_item_id NOT IN (SELECT order_item_id FROM decoded WHERE order_item_id IS NOT NULL)"""

# Rows and total amount of each stored table.
STORED_TOTALS_SQL = f"""WITH {_CHECKED_CTE},{_daily('valid')},
categories AS ({_CATEGORY_SELECT}), countries AS ({_COUNTRY_SELECT}), payments AS ({_PAYMENT_SELECT}),
amounts AS (
  SELECT 'orders_raw' AS collection, line_total AS amount FROM valid
  UNION ALL SELECT 'revenue_by_category', total_revenue FROM categories
  UNION ALL SELECT 'orders_by_country', total_revenue FROM countries
  UNION ALL SELECT 'payment_method_stats', total_amount FROM payments
)
SELECT collection, count(*) AS documents, CAST(round(sum(CAST(amount AS DECIMAL(28, 10))), 2) AS DOUBLE) AS amount
FROM amounts GROUP BY collection"""
