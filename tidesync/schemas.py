"""Declared schemas of the source tables and the CRM targets."""

from __future__ import annotations

from pyspark.sql import types as T

L, S, B = T.LongType(), T.StringType(), T.BooleanType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(16, 2)
PRICE = T.DecimalType(19, 4)


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "wc_customer_lookup": _struct(
        ("customer_id", L), ("user_id", L), ("username", S), ("first_name", S), ("last_name", S),
        ("email", S), ("date_last_active", TS), ("date_registered", TS), ("country", S),
        ("postcode", S), ("city", S), ("state", S)),
    "usermeta": _struct(("umeta_id", L), ("user_id", L), ("meta_key", S), ("meta_value", S)),
    "posts": _struct(
        ("ID", L), ("post_author", L), ("post_date", TS), ("post_title", S), ("post_excerpt", S),
        ("post_status", S), ("post_type", S), ("post_parent", L), ("guid", S)),
    "postmeta": _struct(("meta_id", L), ("post_id", L), ("meta_key", S), ("meta_value", S)),
    "woocommerce_order_items": _struct(
        ("order_item_id", L), ("order_item_name", S), ("order_item_type", S), ("order_id", L)),
    "woocommerce_order_itemmeta": _struct(
        ("meta_id", L), ("order_item_id", L), ("meta_key", S), ("meta_value", S)),
    "wc_product_meta_lookup": _struct(
        ("product_id", L), ("sku", S), ("min_price", PRICE), ("max_price", PRICE), ("onsale", B),
        ("stock_quantity", T.DoubleType()), ("stock_status", S), ("total_sales", L)),
    "terms": _struct(("term_id", L), ("name", S), ("slug", S), ("term_group", L)),
    "term_taxonomy": _struct(
        ("term_taxonomy_id", L), ("term_id", L), ("taxonomy", S), ("description", S),
        ("parent", L), ("count", L)),
    "term_relationships": _struct(
        ("object_id", L), ("term_taxonomy_id", L), ("term_order", T.IntegerType())),
    "trigger_table": _struct(
        ("trigger_id", L), ("id", L), ("created_at", T.DateType()), ("operation", S),
        ("table_name", S), ("is_processed", B)),
    "crm_order_items": _struct(
        ("Order_Item_ID__c", L), ("Parent_Order_Number__c", L), ("Item_Quantity__c", MONEY),
        ("Refund_Amount__c", MONEY), ("Order_Item_Status__c", S), ("Original_Product_ID__c", S),
        ("LastModifiedDate", TS)),
}

# What the CRM holds, as exported: members and orders under the target's own column names.
EXPORT_SCHEMAS: dict[str, T.StructType] = {
    "crm_members": _struct(
        ("Member_ID__c", L), ("First_Name__c", S), ("Last_Name__c", S), ("Email__c", S), ("City__c", S),
        ("Zipcode__c", S), ("State__c", S), ("Primary_Phone__c", S), ("Street__c", S), ("Landmark__c", S),
        ("Plan__c", S), ("Membership_Expiration__c", S), ("Member_Since__c", S), ("Member_Status__c", S),
        ("LastModifiedDate", TS)),
    "crm_orders": _struct(
        ("Order_Number__c", L), ("Member_ID__c", L), ("Order_Date__c", S), ("Completed_Date__c", S),
        ("Order_Status__c", S), ("Customer_Note__c", S), ("Transaction_ID__c", S), ("Source__c", S),
        ("Payment_Method__c", S), ("Order_Total_Value__c", MONEY), ("LastModifiedDate", TS)),
}

# Key columns checked for NULLs and repeats; the relationship bridge is keyed by its pair.
SOURCE_KEYS: dict[str, list[str]] = {
    name: [schema.fields[0].name] for name, schema in SOURCE_SCHEMAS.items()
}
SOURCE_KEYS["term_relationships"] = ["object_id", "term_taxonomy_id"]

LOG_SCHEMA = SOURCE_SCHEMAS["trigger_table"]
LOG_COLUMNS = LOG_SCHEMA.fieldNames()

MEMBER_SCHEMA = _struct(
    ("Member_ID", L), ("First_Name", S), ("Last_Name", S), ("Email", S), ("City", S),
    ("Zipcode", S), ("State", S), ("Primary_Phone", S), ("Street", S), ("Landmark", S),
    ("Plan", S), ("Membership_Expiration", S), ("Member_Since", S), ("Member_Status", S),
    ("Source", S))

ORDER_SCHEMA = _struct(
    ("Order_Number", L), ("Member_ID", L), ("Order_Date", S), ("Completed_Date", S),
    ("Order_Status", S), ("Customer_Note", S), ("Transaction_ID", S), ("Source", S),
    ("Payment_Method", S), ("Order_Total_Value", MONEY))

ORDER_ITEM_SCHEMA = _struct(
    ("Order_Item_ID", L), ("Parent_Order_Number", L), ("Order_Item_Status", S),
    ("Item_Quantity", MONEY), ("Cost", MONEY), ("Item_Cost", MONEY), ("Revenue", MONEY),
    ("Original_Product_ID", S), ("Source", S), ("Legacy_Flag", B))

# The item target also holds the refund amount patched in by the refund sync.
ORDER_ITEM_TARGET_SCHEMA = T.StructType(
    ORDER_ITEM_SCHEMA.fields + [T.StructField("Refund_Amount", MONEY, True)])

PRODUCT_SCHEMA = _struct(
    ("Product_Identifier", L), ("Name", S), ("Product_Page_URL", S), ("Regular_Price", PRICE),
    ("Post_Parent", L), ("Product_Type", S), ("Id", L), ("Tags", S), ("Did_Not_Run", B),
    ("Post_Date", S), ("Time", S), ("Source", S), ("Category", S), ("Day_of_Week", S),
    ("Trimester", S), ("Year", S), ("Available_Stock", T.DoubleType()))

TEACHER_SCHEMA = _struct(("Id", L), ("Name", S), ("Also_a_Member", B))

# Target name -> (schema, upsert key).
TARGETS: dict[str, tuple[T.StructType, str]] = {
    "members": (MEMBER_SCHEMA, "Member_ID"),
    "orders": (ORDER_SCHEMA, "Order_Number"),
    "order_items": (ORDER_ITEM_TARGET_SCHEMA, "Order_Item_ID"),
    "products": (PRODUCT_SCHEMA, "Product_Identifier"),
    "teachers": (TEACHER_SCHEMA, "Id"),
}

# Target name -> what one of its records is.
OBJECT_NAMES = {"members": "member", "orders": "order", "order_items": "order_item", "products": "product",
                "teachers": "teacher"}
