"""Table schemas and constraints of the inventory service.

The data files do not enforce these constraints. Readers take their column types from here, and the
integrity jobs use the constraints to drive audits, validated loads and cascading deletes.
"""

from dataclasses import dataclass
from enum import Enum

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LEDGER = "inventory_transactions"
# Partition column of a date-partitioned ledger, derived from ``created_at``.
MOVEMENT_DATE = "movement_date"

ID = LongType()
INT = IntegerType()
TEXT = StringType()
FLAG = BooleanType()
MONEY = DecimalType(12, 2)
TIME = TimestampNTZType()

# Sentinel for columns that default to the load timestamp.
NOW = object()


class OnDelete(Enum):
    """Referential action applied to a row when its parent is deleted."""

    CASCADE = "cascade"
    SET_NULL = "set null"
    NO_ACTION = "no action"


@dataclass(frozen=True)
class Field:
    name: str
    type: DataType
    required: bool = False
    default: object = None
    max_length: int | None = None
    minimum: int | None = None
    parent: str | None = None
    on_delete: OnDelete | None = None


@dataclass(frozen=True)
class Table:
    name: str
    fields: tuple[Field, ...]
    unique_key: tuple[str, ...] = ()
    # Multi-column check constraints, as (name, SQL condition).
    checks: tuple[tuple[str, str], ...] = ()

    @property
    def struct(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def foreign_keys(self, on_delete: OnDelete | None = None) -> list[Field]:
        """Return the foreign keys, optionally filtered by delete action."""
        return [f for f in self.fields if f.parent and on_delete in (None, f.on_delete)]


def _table(name: str, *fields: Field, **constraints) -> Table:
    return Table(name, (Field("id", ID, required=True), *fields), **constraints)


def _cascade_foreign_key(name: str, parent: str) -> Field:
    return Field(name, ID, required=True, parent=parent, on_delete=OnDelete.CASCADE)


def _no_action_foreign_key(name: str, parent: str) -> Field:
    return Field(name, ID, required=True, parent=parent, on_delete=OnDelete.NO_ACTION)


_NAME = Field("name", TEXT, required=True, max_length=255)
_IS_ACTIVE = Field("is_active", FLAG, default=True)
_CREATED_AT = Field("created_at", TIME, default=NOW)
_UPDATED_AT = Field("updated_at", TIME, default=NOW)

# The service's columns, limits, defaults and keys. Parent tables come before their children.
_TABLE_DEFINITIONS = (
    _table(
        "companies",
        _NAME,
        Field("email", TEXT, max_length=255),
        Field("phone", TEXT, max_length=50),
        Field("address", TEXT),
        _CREATED_AT,
        _UPDATED_AT,
    ),
    _table(
        "warehouses",
        _cascade_foreign_key("company_id", "companies"),
        _NAME,
        Field("location", TEXT),
        _IS_ACTIVE,
        _CREATED_AT,
        _UPDATED_AT,
    ),
    _table(
        "product_categories",
        _cascade_foreign_key("company_id", "companies"),
        _NAME,
        Field("description", TEXT),
    ),
    _table(
        "products",
        _cascade_foreign_key("company_id", "companies"),
        Field(
            "category_id", ID, parent="product_categories", on_delete=OnDelete.SET_NULL
        ),
        _NAME,
        Field("sku", TEXT, required=True, max_length=100),
        Field("description", TEXT),
        Field("price", MONEY, required=True, minimum=0),
        Field("cost_price", MONEY, minimum=0),
        Field("product_type", TEXT, max_length=50, default="standard"),
        Field("low_stock_threshold", INT, default=10, minimum=0),
        Field("unit", TEXT, max_length=50, default="pieces"),
        _IS_ACTIVE,
        _CREATED_AT,
        _UPDATED_AT,
        unique_key=("company_id", "sku"),
    ),
    _table(
        "product_bundles",
        _cascade_foreign_key("bundle_id", "products"),
        _cascade_foreign_key("component_id", "products"),
        Field("quantity", INT, required=True, minimum=1),
        unique_key=("bundle_id", "component_id"),
        checks=(("self_bundle", "bundle_id <> component_id"),),
    ),
    _table(
        "suppliers",
        _cascade_foreign_key("company_id", "companies"),
        _NAME,
        Field("contact_email", TEXT, max_length=255),
        Field("contact_phone", TEXT, max_length=50),
        Field("address", TEXT),
        Field("lead_time_days", INT, default=7),
        _IS_ACTIVE,
        _CREATED_AT,
        _UPDATED_AT,
    ),
    _table(
        "product_suppliers",
        _cascade_foreign_key("product_id", "products"),
        _cascade_foreign_key("supplier_id", "suppliers"),
        Field("supply_price", MONEY),
        Field("lead_time_days", INT),
        Field("is_preferred", FLAG, default=False),
        unique_key=("product_id", "supplier_id"),
    ),
    _table(
        "inventory",
        _cascade_foreign_key("product_id", "products"),
        _cascade_foreign_key("warehouse_id", "warehouses"),
        Field("quantity", INT, required=True, default=0, minimum=0),
        Field("reserved_qty", INT, required=True, default=0, minimum=0),
        Field("last_counted_at", TIME),
        _UPDATED_AT,
        unique_key=("product_id", "warehouse_id"),
    ),
    _table(
        LEDGER,
        _cascade_foreign_key("inventory_id", "inventory"),
        _no_action_foreign_key("product_id", "products"),
        _no_action_foreign_key("warehouse_id", "warehouses"),
        Field("transaction_type", TEXT, required=True, max_length=50),
        Field("quantity_change", INT, required=True),
        Field("reference_id", TEXT, max_length=100),
        Field("notes", TEXT),
        Field("performed_by", TEXT, max_length=255),
        _CREATED_AT,
    ),
    _table(
        "purchase_orders",
        _no_action_foreign_key("company_id", "companies"),
        _no_action_foreign_key("supplier_id", "suppliers"),
        _no_action_foreign_key("warehouse_id", "warehouses"),
        Field("status", TEXT, max_length=50, default="draft"),
        Field("total_amount", MONEY),
        Field("order_date", TIME, default=NOW),
        Field("expected_date", TIME),
        Field("received_date", TIME),
        _CREATED_AT,
        _UPDATED_AT,
    ),
    _table(
        "purchase_order_items",
        _cascade_foreign_key("po_id", "purchase_orders"),
        _no_action_foreign_key("product_id", "products"),
        Field("quantity", INT, required=True, minimum=1),
        Field("unit_price", MONEY, required=True),
    ),
)

TABLES = {table.name: table for table in _TABLE_DEFINITIONS}

# The service's request log. POST requests create a product; GET requests fetch alerts.
REQUEST_LOG = Table(
    "api_requests",
    (
        Field("request_id", ID),
        Field("received_at", TIME),
        Field("http_method", TEXT),
        Field("company_id", ID),
        Field("warehouse_arg", TEXT),
        Field("days_arg", TEXT),
        Field("page_arg", TEXT),
        Field("per_page_arg", TEXT),
        Field("body", TEXT),
    ),
)

# Movement types that the service uses by convention; no constraint enforces them.
MOVEMENT_TYPES = (
    "purchase",
    "sale",
    "adjustment",
    "transfer_in",
    "transfer_out",
    "return",
)

DEFAULT_LEAD_DAYS = TABLES["suppliers"].field("lead_time_days").default

# Name of the category that tenants use for products that fit no other category.
CATCH_ALL_CATEGORY = "misc"
