"""SQL statements (DuckDB dialect) of what jobs return, used to check them.

Statements read the tables as views named after them.  The decode rule is one
statement (``decode_rule.sql``) applied to a relation ``src``; the pieces here
compose it into the decoded messages, the decoded export lines and the keyed
activity table that many reports start from.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """Text of ``<name>.sql`` in this package."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def decoded(src_sql: str) -> str:
    """The decode rule applied to ``src_sql`` (columns rid, t and carried ones)."""
    return f"WITH src AS ({src_sql}),\n{load('decode_rule')}"


MESSAGES_SRC = """
SELECT row_number() OVER () AS rid, topic, "partition", "offset", "timestamp" AS broker_time, key, value,
       coalesce(try(decode(value)), CAST(value AS VARCHAR)) AS t
FROM activity_messages"""

LINES_SRC = """
SELECT row_number() OVER () AS rid, file_path, line, line AS t FROM activity_lines"""

DECODED_MESSAGES = decoded(MESSAGES_SRC)
DECODED_LINES = decoded(LINES_SRC)

STORE_MAPPING = """
"timeStamp" AS time_stamp, CAST("productId" AS BIGINT) AS product_id, CAST("userId" AS BIGINT) AS user_id,
referrer, CAST("retailPrice" AS BIGINT) AS retail_price,
CAST("productDiscountPct" AS BIGINT) AS product_discount_pct,
CAST("cartDiscountPct" AS BIGINT) AS cart_discount_pct, CAST("actionCode" AS BIGINT) AS action_code,
CAST("marginPct" AS BIGINT) AS margin_pct"""

STORE_COLUMNS = ("time_stamp, product_id, user_id, referrer, retail_price, product_discount_pct, "
                 "cart_discount_pct, action_code, margin_pct")

# decoded: every envelope decoded; accepted_main: accepted messages of the main
# topic in store columns with their position; activity: one row per key, the
# highest offset then partition winning.
ACTIVITY_CTES = f"""
WITH decoded AS ({DECODED_MESSAGES}),
accepted_main AS (
    SELECT "partition", "offset", broker_time, {STORE_MAPPING}
    FROM decoded WHERE reason IS NULL AND topic = 'retail.activity'
),
activity AS (
    SELECT {STORE_COLUMNS} FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id, time_stamp
                                     ORDER BY "offset" DESC, "partition" DESC) AS rn
        FROM accepted_main) WHERE rn = 1
)
"""


def with_activity(select: str) -> str:
    """``select`` over the CTEs decoded, accepted_main and activity."""
    return ACTIVITY_CTES + select


def activity_json(prefix: str = "") -> str:
    """JSON text of an activity from store-named columns (``prefix`` qualifies them)."""
    pairs = [("timeStamp", "time_stamp"), ("productId", "product_id"), ("userId", "user_id"),
             ("referrer", "referrer"), ("retailPrice", "retail_price"),
             ("productDiscountPct", "product_discount_pct"), ("cartDiscountPct", "cart_discount_pct"),
             ("actionCode", "action_code"), ("marginPct", "margin_pct")]
    args = ", ".join(f"'{w}', {prefix}{c}" for w, c in pairs)
    return f"CAST(json_object({args}) AS VARCHAR)"
