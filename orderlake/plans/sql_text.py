"""DuckDB SQL text that restates the cleaning rules for cross-checking.

The reports in this package carry reference SQL (``*_SQL`` constants) that
computes the same result over the landing feeds registered as views named
``order_records``, ``seller_records``, ``product_records`` and
``customer_records``. The fragments below spell out the text-parsing rules
once so every cross-check query applies them identically.
"""

from __future__ import annotations

from orderlake.functions.parsing import DATE_PATTERN, NUMBER_PATTERN

_WS = "(' ' || chr(9) || chr(13) || chr(10))"


def trim_ws(x: str) -> str:
    return f"trim({x}, {_WS})"


def parse_date(x: str) -> str:
    head = f"regexp_extract({x}, '^[^T ]*')"

    def part(i: int) -> str:
        return f"regexp_extract({head}, '{DATE_PATTERN}', {i})"

    iso = f"{part(1)} || '-' || lpad({part(2)}, 2, '0') || '-' || lpad({part(3)}, 2, '0')"
    return f"(CASE WHEN regexp_matches({head}, '{DATE_PATTERN}') THEN try_cast({iso} AS DATE) END)"


def parse_number(x: str) -> str:
    t = trim_ws(x)
    return f"(CASE WHEN regexp_matches({t}, '{NUMBER_PATTERN}') THEN try_cast({t} AS DECIMAL(38,10)) END)"


def parse_quantity(x: str) -> str:
    return f"try_cast(trunc({parse_number(x)}) AS INTEGER)"


def to_cents(num: str) -> str:
    return f"try_cast(round({num}, 2) AS DECIMAL(12,2))"


def latest_per_key(source: str, key: str) -> str:
    return (
        f"SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key} "
        f"ORDER BY drop_date DESC, landing_seq) AS _rn FROM {source}) WHERE _rn = 1"
    )


def silver_ctes(order_filter: str = "TRUE", dim_filter: str = "TRUE", exclude_after_drop: bool = True) -> str:
    """CTEs ``silver_sellers``, ``silver_products``, ``silver_customers``,
    ``orders_typed`` (with ``reason``), ``orders_valid``, ``orders_winner`` and ``silver_orders``."""
    valid = "reason IS NULL" if exclude_after_drop else "(reason IS NULL OR reason = 'after_drop')"
    return f"""
sellers_q AS (
  SELECT landing_seq, drop_date, seller_id, {trim_ws('name')} AS name, {trim_ws('country')} AS country,
         {parse_date('joined_date')} AS joined_date
  FROM seller_records WHERE {dim_filter} AND seller_id IS NOT NULL AND {trim_ws('name')} <> ''),
silver_sellers AS (SELECT seller_id, name, country, joined_date FROM ({latest_per_key('sellers_q', 'seller_id')})),
products_q AS (
  SELECT landing_seq, drop_date, product_id, {trim_ws('name')} AS name, {trim_ws('category')} AS category,
         {to_cents(parse_number('base_price'))} AS base_price, {parse_number('base_price')} AS _price
  FROM product_records WHERE {dim_filter} AND product_id IS NOT NULL AND {trim_ws('name')} <> ''),
silver_products AS (SELECT product_id, name, category, base_price
  FROM ({latest_per_key('(SELECT * FROM products_q WHERE _price IS NULL OR _price >= 0)', 'product_id')})),
customers_q AS (
  SELECT landing_seq, drop_date, customer_id, {trim_ws('email')} AS email, {trim_ws('city')} AS city,
         {parse_date('signup_date')} AS signup_date
  FROM customer_records WHERE {dim_filter} AND customer_id IS NOT NULL),
silver_customers AS (SELECT customer_id, email, city, signup_date FROM ({latest_per_key('customers_q', 'customer_id')})),
orders_parsed AS (
  SELECT landing_seq, drop_date, order_id, seller_id, customer_id, product_id,
         {parse_date('dt')} AS order_date, {parse_quantity('quantity')} AS quantity,
         {parse_number('total_amount')} AS _amount, {to_cents(parse_number('total_amount'))} AS total_amount, status
  FROM order_records WHERE {order_filter}),
orders_typed AS (
  SELECT * EXCLUDE (_amount), CASE
    WHEN order_id IS NULL OR seller_id IS NULL OR customer_id IS NULL OR product_id IS NULL THEN 'missing_id'
    WHEN order_date IS NULL THEN 'bad_date'
    WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity'
    WHEN total_amount IS NULL OR _amount < 0 THEN 'bad_amount'
    WHEN order_date > CAST(drop_date AS DATE) THEN 'after_drop' END AS reason
  FROM orders_parsed),
orders_valid AS (SELECT * EXCLUDE (reason) FROM orders_typed WHERE {valid}),
orders_winner AS ({latest_per_key('orders_valid', 'order_id')}),
silver_orders AS (
  SELECT order_id, seller_id, customer_id, product_id, order_date, quantity, total_amount, status
  FROM orders_winner
  WHERE seller_id IN (SELECT seller_id FROM silver_sellers)
    AND product_id IN (SELECT product_id FROM silver_products)
    AND customer_id IN (SELECT customer_id FROM silver_customers))
"""


SILVER = silver_ctes()


def with_silver(select: str, ctes: str = "") -> str:
    """A full query: the Silver CTEs, optional extra CTEs, then ``select``."""
    extra = f",\n{ctes}" if ctes else ""
    return f"WITH {SILVER}{extra}\n{select}"
