"""Schemas, length limits and key constraints for the input and warehouse tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()
SMALLINT = ShortType()
INT = IntegerType()
BIGINT = LongType()
MONEY = DecimalType(19, 4)
MONEY_TOTAL = DecimalType(29, 4)


@dataclass(frozen=True)
class Field:
    """A column definition. ``max_length`` counts Unicode code points."""

    name: str
    type: DataType = TEXT
    max_length: int | None = None
    required: bool = False


@dataclass(frozen=True)
class Table:
    """A table schema and its constraints.

    Each table in ``parents`` is referenced by a foreign key column with the same name as that
    parent's primary key. ``generated_key`` marks a primary key generated by the warehouse, and
    ``first_key`` is its starting value if it is a sequence. ``partitioned_by`` lists the
    partition columns, which determine the directory layout but are not part of ``columns``.
    """

    name: str
    fields: tuple[Field, ...]
    primary_key: str | None = None
    generated_key: bool = False
    first_key: int | None = None
    parents: tuple[Table, ...] = ()
    partitioned_by: tuple[Field, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def attributes(self) -> list[str]:
        """All column names except the primary key."""
        return [name for name in self.columns if name != self.primary_key]

    @property
    def partition_columns(self) -> list[str]:
        return [field.name for field in self.partitioned_by]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(f.name, f.type, not f.required) for f in self.fields]
        )

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


# Staging tables for the four spreadsheet extracts, with columns in file order.

STG_ORDERS = Table(
    "stg_orders",
    (
        Field("row_id", BIGINT),
        Field("order_id", max_length=20),
        Field("order_date", DATE),
        Field("ship_date", DATE),
        Field("ship_mode", max_length=25),
        Field("customer_id", max_length=20),
        Field("customer_name", max_length=50),
        Field("segment", max_length=20),
        Field("country", max_length=20),
        Field("city", max_length=20),
        Field("state", max_length=20),
        Field("postal_code", INT),
        Field("region", max_length=15),
        Field("product_id", max_length=50),
        Field("category", max_length=20),
        Field("subcategory", max_length=20),
        Field("product_name", max_length=255),
        Field("sales", MONEY),
        Field("quantity", SMALLINT),
        Field("discount", MONEY),
        Field("profit", MONEY),
    ),
)
STG_RETURNS = Table(
    "stg_returns", (Field("returned", max_length=10), Field("order_id", max_length=20))
)
STG_PEOPLE = Table(
    "stg_people",
    (Field("regional_manager", max_length=25), Field("region", max_length=15)),
)
STG_CUSTOMER_LABELS = Table(
    "stg_customer_labels",
    (
        Field("customer_id", max_length=20),
        Field("first_name", max_length=25),
        Field("last_name", max_length=25),
        Field("gender_label", max_length=25),
    ),
)
SHEETS = {
    "orders": STG_ORDERS,
    "returns": STG_RETURNS,
    "people": STG_PEOPLE,
    "labels": STG_CUSTOMER_LABELS,
}

# Return flag values recognized by the warehouse.
RETURNED = "Yes"
NOT_RETURNED = "No"

# Incremental deliveries and corrections received after the initial load.

NAME_CORRECTIONS = Table(
    "name_corrections",
    (
        Field("correction_id", BIGINT),
        Field("customer_id"),
        Field("first_name"),
        Field("last_name"),
    ),
)
EXPORT_LINES = Table(
    "export_lines",
    (
        Field("file_name"),
        Field("line_no", BIGINT),
        Field("sheet"),
        Field("delivered_at", TIME),
        Field("line_text"),
    ),
)
ORDER_CHANGES = Table(
    "order_changes",
    (
        Field("change_id", BIGINT),
        Field("change_type"),
        Field("changed_at", TIME),
        Field("received_at", TIME),
        *STG_ORDERS.fields,
    ),
)
PRODUCT_EDITS = Table(
    "product_edits",
    (
        Field("edit_id", BIGINT),
        Field("edited_at", TIME),
        Field("user_name"),
        Field("product_id"),
        Field("product_name"),
    ),
)

# Access control and audit log tables.

CATALOG_TABLES = Table("catalog_tables", (Field("table_name"),))
ROLE_MEMBERS = Table("role_members", (Field("role_name"), Field("member_name")))
ACCESS_GRANTS = Table(
    "access_grants", (Field("grantee"), Field("object_name"), Field("privilege"))
)
ACCESS_LOG = Table(
    "access_log",
    (
        Field("event_id", BIGINT),
        Field("event_time", TIME),
        Field("received_at", TIME),
        Field("user_name"),
        Field("table_name"),
        Field("privilege"),
    ),
)

# Warehouse tables. A length limit is declared only where a column is narrower than in the
# extract, because the loader has already enforced the others.

PRODUCT_ID = Field("product_id", max_length=25)
REGION_ID = Field("region_id", BIGINT)
ORDER_YEAR = Field("order_year", INT)

DIM_PEOPLE = Table(
    "dim_people",
    (REGION_ID, Field("region"), Field("regional_manager")),
    primary_key="region_id",
    generated_key=True,
    first_key=101,
)
DIM_PRODUCTS = Table(
    "dim_products",
    (PRODUCT_ID, Field("category"), Field("subcategory"), Field("product_name")),
    primary_key="product_id",
)
DIM_CUSTOMERS = Table(
    "dim_customers",
    (
        Field("customer_id"),
        Field("first_name", max_length=25),
        Field("last_name", max_length=25),
        Field("gender"),
        Field("segment"),
    ),
    primary_key="customer_id",
)
DIM_CUSTOMER_DETAILS = Table(
    "dim_customer_details",
    (
        Field("customer_details_id", BIGINT),
        Field("customer_id"),
        Field("country"),
        Field("city"),
        Field("state"),
        Field("postal_code", INT),
        REGION_ID,
    ),
    primary_key="customer_details_id",
    generated_key=True,
    first_key=2000,
    parents=(DIM_CUSTOMERS, DIM_PEOPLE),
)
DIM_ORDERS = Table(
    "dim_orders",
    (
        Field("order_id", required=True),
        Field("order_date", DATE),
        Field("ship_date", DATE),
        Field("ship_mode"),
        Field("customer_id"),
        PRODUCT_ID,
        Field("customer_details_id", BIGINT),
        REGION_ID,
        Field("is_returned"),
    ),
    primary_key="order_id",
    generated_key=True,
    parents=(DIM_CUSTOMERS, DIM_PRODUCTS, DIM_CUSTOMER_DETAILS, DIM_PEOPLE),
    partitioned_by=(ORDER_YEAR,),
)
FACT_ORDER_SALES = Table(
    "fact_order_sales",
    (
        Field("order_sales_id", BIGINT),
        Field("order_id"),
        PRODUCT_ID,
        Field("sales", MONEY),
        Field("quantity", SMALLINT),
        Field("discount_rate_pct", INT),
        Field("profit", MONEY),
        REGION_ID,
    ),
    primary_key="order_sales_id",
    generated_key=True,
    first_key=4_000_001,
    parents=(DIM_ORDERS, DIM_PRODUCTS, DIM_PEOPLE),
    partitioned_by=(ORDER_YEAR,),
)

# Dependency order: parent tables come before their children.
WAREHOUSE = (
    DIM_PEOPLE,
    DIM_PRODUCTS,
    DIM_CUSTOMERS,
    DIM_CUSTOMER_DETAILS,
    DIM_ORDERS,
    FACT_ORDER_SALES,
)

# Not published: its return flags are merged into the order dimension.
ORDER_RETURNS = Table(
    "order_returns",
    (Field("return_id", BIGINT), Field("order_id"), Field("returned")),
    primary_key="return_id",
    generated_key=True,
    first_key=30_001,
    parents=(DIM_ORDERS,),
)
