"""Declared schemas of the raw extracts.

Reading with a declared schema skips footer inference across thousands of
files and pins the types every plan relies on: money stays ``decimal(19,4)``
and times stay zone-free ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
TS = T.TimestampNTZType()
LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
BOOL = T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ORDER_HEADER = _struct(
    ("order_id", LONG),
    ("revision_number", INT),
    ("order_ts", TS),
    ("due_ts", TS),
    ("ship_ts", TS),
    ("status", INT),
    ("online_order", BOOL),
    ("sales_order_number", STR),
    ("purchase_order_number", STR),
    ("account_number", STR),
    ("customer_id", LONG),
    ("contact_id", LONG),
    ("salesperson_id", LONG),
    ("territory_id", LONG),
    ("ship_method_id", INT),
    ("credit_card_id", LONG),
    ("credit_card_approval_code", STR),
    ("subtotal", MONEY),
    ("tax_amt", MONEY),
    ("freight", MONEY),
    ("total_due", MONEY),
    ("comment", STR),
    ("modified_ts", TS),
)

ORDER_DETAIL = _struct(
    ("detail_id", LONG),
    ("order_id", LONG),
    ("carrier_tracking_number", STR),
    ("order_qty", INT),
    ("product_id", LONG),
    ("special_offer_id", LONG),
    ("unit_price", MONEY),
    ("unit_price_discount", MONEY),
    ("modified_ts", TS),
)

PRODUCT = _struct(
    ("product_id", LONG),
    ("product_name", STR),
    ("product_number", STR),
    ("make_flag", BOOL),
    ("finished_goods_flag", BOOL),
    ("color", STR),
    ("safety_stock_level", INT),
    ("reorder_point", INT),
    ("standard_cost", MONEY),
    ("list_price", MONEY),
    ("size", STR),
    ("size_unit", STR),
    ("weight", T.DoubleType()),
    ("days_to_manufacture", INT),
    ("product_line", STR),
    ("subcategory_id", LONG),
    ("sell_start_ts", TS),
    ("sell_end_ts", TS),
    ("discontinued_ts", TS),
    ("modified_ts", TS),
)

PRODUCT_SUBCATEGORY = _struct(
    ("subcategory_id", LONG),
    ("category_id", LONG),
    ("subcategory_name", STR),
    ("category_name", STR),
    ("modified_ts", TS),
)

COST_HISTORY = _struct(
    ("product_id", LONG),
    ("start_ts", TS),
    ("end_ts", TS),
    ("standard_cost", MONEY),
    ("modified_ts", TS),
)

STOCK_LEVEL = _struct(
    ("product_id", LONG),
    ("location_id", INT),
    ("shelf", STR),
    ("bin", INT),
    ("quantity", INT),
    ("modified_ts", TS),
)

TERRITORY = _struct(
    ("territory_id", LONG),
    ("territory_name", STR),
    ("country_code", STR),
    ("territory_group", STR),
    ("modified_ts", TS),
)

SPECIAL_OFFER = _struct(
    ("offer_id", LONG),
    ("description", STR),
    ("discount_pct", T.DecimalType(10, 4)),
    ("offer_type", STR),
    ("offer_category", STR),
    ("start_ts", TS),
    ("end_ts", TS),
    ("min_qty", INT),
    ("max_qty", INT),
    ("product_ids", T.ArrayType(LONG, True)),
)

VENDOR = _struct(
    ("vendor_id", LONG),
    ("account_number", STR),
    ("vendor_name", STR),
    ("credit_rating", INT),
    ("preferred", BOOL),
    ("active", BOOL),
    ("purchasing_url", STR),
    ("modified_ts", TS),
    ("contact_ids", T.ArrayType(LONG, True)),
)

INDIVIDUAL = _struct(
    ("customer_id", LONG),
    ("contact_id", LONG),
    ("demographics", STR),
    ("modified_ts", TS),
)

STORE_CONTACT = _struct(
    ("customer_id", LONG),
    ("contact_id", LONG),
    ("contact_type", STR),
    ("modified_ts", TS),
)

CONTACT = _struct(
    ("contact_id", LONG),
    ("name_style", BOOL),
    ("title", STR),
    ("first_name", STR),
    ("middle_name", STR),
    ("last_name", STR),
    ("suffix", STR),
    ("email_address", STR),
    ("email_promotion", INT),
    ("phone", STR),
    ("modified_ts", TS),
)

SALES_TARGET = _struct(
    ("target_id", LONG),
    ("start_ts", TS),
    ("territory_id", LONG),
    ("category_id", LONG),
    ("salesperson_id", LONG),
    ("revenue_target", MONEY),
    ("margin_target", MONEY),
    ("modified_ts", TS),
)

CURRENCY_RATE = _struct(
    ("rate_ts", TS),
    ("from_currency", STR),
    ("to_currency", STR),
    ("average_rate", T.DecimalType(19, 6)),
    ("end_of_day_rate", T.DecimalType(19, 6)),
    ("modified_ts", TS),
)

ORDER_SETTLEMENT = _struct(
    ("settlement_id", LONG),
    ("order_id", LONG),
    ("settled_ts", TS),
    ("amount", MONEY),
    ("method", STR),
    ("detail_id", LONG),
    ("return_qty", INT),
    ("reason", STR),
    ("modified_ts", TS),
)

PURCHASE_ORDER = _struct(
    ("purchase_detail_id", LONG),
    ("purchase_order_id", LONG),
    ("vendor_id", LONG),
    ("status", INT),
    ("order_ts", TS),
    ("product_id", LONG),
    ("order_qty", INT),
    ("unit_price", MONEY),
    ("due_ts", TS),
    ("received_ts", TS),
    ("received_qty", INT),
    ("rejected_qty", INT),
    ("modified_ts", TS),
)

EVENTS = _struct(
    ("event_id", LONG),
    ("ts", TS),
    ("user_id", LONG),
    ("event_type", STR),
    ("value", T.DoubleType()),
    ("props", STR),
)

SCHEMAS: dict[str, T.StructType] = {
    "order_header": ORDER_HEADER,
    "order_detail": ORDER_DETAIL,
    "product": PRODUCT,
    "product_subcategory": PRODUCT_SUBCATEGORY,
    "cost_history": COST_HISTORY,
    "stock_level": STOCK_LEVEL,
    "territory": TERRITORY,
    "special_offer": SPECIAL_OFFER,
    "vendor": VENDOR,
    "individual": INDIVIDUAL,
    "store_contact": STORE_CONTACT,
    "contact": CONTACT,
    "sales_target": SALES_TARGET,
    "currency_rate": CURRENCY_RATE,
    "order_settlement": ORDER_SETTLEMENT,
    "purchase_order": PURCHASE_ORDER,
    "events": EVENTS,
}
