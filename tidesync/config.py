"""Site configuration: code tables, routes and run settings.

The code tables are site data of the shop being synced. They are small and fixed,
so they are applied as literal map expressions (no join, no broadcast).
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

# Order post status -> order status label in the CRM. Other statuses are not synced.
ORDER_STATUS_LABELS: dict[str, str] = {
    "wc-processing": "Processing",
    "wc-on-hold": "On Hold",
    "wc-completed": "Completed",
    "wc-refunded": "Refunded",
    "wc-cancelled": "Cancelled",
}

# Membership plan id (post_parent of a membership post) -> plan label.
PLAN_LABELS: dict[int, str] = {
    411: "Active Member",
    6510: "Active Member - Emeritus",
    6511: "Active Member - Out of Town",
    6514: "Active Member - Senior",
    7478: "Active Member - Staff",
    413: "Guest",
    412: "Guests with Provisional Status (GPS)",
    7472: "Leave of Absence (LOA)",
    7384: "Resigned - Good",
    7385: "Resigned - Bad",
    7386: "Deceased",
}

# Plan label of a member without an active membership.
NO_PLAN_LABEL = "Guest"

# USPS two-letter codes of the 50 states and the District of Columbia -> state name.
US_STATE_NAMES: dict[str, str] = {
    "AL": "Alabama", "AK": "Alaska", "AZ": "Arizona", "AR": "Arkansas",
    "CA": "California", "CO": "Colorado", "CT": "Connecticut", "DE": "Delaware",
    "DC": "District of Columbia", "FL": "Florida", "GA": "Georgia", "HI": "Hawaii",
    "ID": "Idaho", "IL": "Illinois", "IN": "Indiana", "IA": "Iowa",
    "KS": "Kansas", "KY": "Kentucky", "LA": "Louisiana", "ME": "Maine",
    "MD": "Maryland", "MA": "Massachusetts", "MI": "Michigan", "MN": "Minnesota",
    "MS": "Mississippi", "MO": "Missouri", "MT": "Montana", "NE": "Nebraska",
    "NV": "Nevada", "NH": "New Hampshire", "NJ": "New Jersey", "NM": "New Mexico",
    "NY": "New York", "NC": "North Carolina", "ND": "North Dakota", "OH": "Ohio",
    "OK": "Oklahoma", "OR": "Oregon", "PA": "Pennsylvania", "RI": "Rhode Island",
    "SC": "South Carolina", "SD": "South Dakota", "TN": "Tennessee", "TX": "Texas",
    "UT": "Utah", "VT": "Vermont", "VA": "Virginia", "WA": "Washington",
    "WV": "West Virginia", "WI": "Wisconsin", "WY": "Wyoming",
}

# Product facets: term_taxonomy_id -> label, one table per facet column.
CATEGORY_FACET: dict[int, str] = {
    23: "Classes", 192: "Clubhouse Only", 256: "Event", 27: "Membership",
    111: "Open Studios", 42: "Transportation", 64: "Workshops",
}
WEEKDAY_FACET: dict[int, str] = {
    31: "Monday", 32: "Tuesday", 37: "Wednesday", 34: "Thursday",
    40: "Friday", 48: "Saturday", 309: "Sunday",
}
TRIMESTER_FACET: dict[int, str] = {275: "Winter", 273: "Spring", 274: "Fall"}
# Year terms 277..284 stand for the years 2023..2030.
YEAR_FACET: dict[int, str] = {277 + i: str(2023 + i) for i in range(8)}

PRODUCT_FACETS: dict[str, dict[int, str]] = {
    "Category": CATEGORY_FACET,
    "Day_of_Week": WEEKDAY_FACET,
    "Trimester": TRIMESTER_FACET,
    "Year": YEAR_FACET,
}

# Teachers are taxonomy terms whose parent term is this one.
TEACHERS_TERM_ID = 248

# Source table -> entity handlers that must process its changes, in run order.
ROUTES: dict[str, list[str]] = {
    "wc_customer_lookup": ["members"],
    "posts": ["orders", "members_from_posts", "new_products", "updated_products"],
    "woocommerce_order_items": ["order_items", "refunds"],
    "term_taxonomy": ["teachers"],
}

# Tables whose handlers must run one after another in route order: refund patches are
# applied on top of the item records, so they follow the item sync. Other handlers run at once.
ORDERED_ROUTES = frozenset({"woocommerce_order_items", "woocommerce_order_itemmeta"})

# Wider routing that also re-syncs items when their attributes change.
ROUTES_WITH_ITEM_META: dict[str, list[str]] = {
    **ROUTES,
    "woocommerce_order_itemmeta": ["order_items_from_meta", "refunds"],
}

SYNCED_ORDER_STATUSES = tuple(ORDER_STATUS_LABELS)
PRODUCT_POST_TYPES = ("product", "product_variation")
ORDER_POST_TYPE = "shop_order"
MEMBERSHIP_POST_TYPE = "wc_user_membership"
ACTIVE_MEMBERSHIP_STATUS = "wcm-active"

DEFAULT_TAG = "shop-sync"
DEFAULT_CHUNK_SIZE = 500


@dataclass(frozen=True)
class SyncSettings:
    """Run parameters shared by every entity build.

    ``tag`` and ``run_date`` form the provenance text ``"<tag> - <yyyy-MM-dd>"``
    stamped on members, items and products.
    """

    tag: str = DEFAULT_TAG
    run_date: _dt.date = field(default_factory=lambda: _dt.datetime.now(_dt.timezone.utc).date())
    routes: dict[str, list[str]] = field(default_factory=lambda: dict(ROUTES))
    teachers_term_id: int = TEACHERS_TERM_ID
    chunk_size: int = DEFAULT_CHUNK_SIZE

    @property
    def source_text(self) -> str:
        return f"{self.tag} - {self.run_date.isoformat()}"

    @property
    def routed_tables(self) -> list[str]:
        return list(self.routes)
