"""The retail star schema: its tables, keys, declared types and validation rules."""

from dataclasses import dataclass

RECORD_ID = "record_id"
BATCH_TS = "batch_ts"
BRONZE_TS = "bronze_ingestion_ts"
SILVER_TS = "silver_ingestion_ts"
GOLD_TS = "gold_update_ts"

# Ordering for deduplication: among records with the same key, the one that sorts highest is the latest.
DELIVERY_ORDER = (BATCH_TS, RECORD_ID)

AMOUNT_TYPE = "decimal(7,2)"
TOTAL_TYPE = "decimal(17,2)"


@dataclass(frozen=True)
class Source:
    """A source table definition. `types` maps business columns to SQL types; `key` is the main key column."""

    name: str
    key: str
    types: dict[str, str]
    stamp: str = BATCH_TS

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def attributes(self) -> list[str]:
        return [name for name in self.types if name != self.key]

    @property
    def ddl(self) -> str:
        fields = {RECORD_ID: "bigint", self.stamp: "timestamp_ntz", **self.types}
        return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())


SALES = Source(
    "store_sales",
    key="ss_item_sk",
    types={
        "ss_sold_date_sk": "bigint",
        "ss_item_sk": "bigint",
        "ss_customer_sk": "bigint",
        "ss_store_sk": "bigint",
        "ss_promo_sk": "bigint",
        "ss_ticket_number": "bigint",
        "ss_quantity": "int",
        "ss_wholesale_cost": AMOUNT_TYPE,
        "ss_list_price": AMOUNT_TYPE,
        "ss_sales_price": AMOUNT_TYPE,
        "ss_coupon_amt": AMOUNT_TYPE,
        "ss_net_paid": AMOUNT_TYPE,
    },
)

CUSTOMERS = Source(
    "store_customer",
    key="c_customer_sk",
    types={
        "c_customer_sk": "bigint",
        "c_customer_id": "string",
        "c_first_name": "string",
        "c_last_name": "string",
        "c_email_address": "string",
        "c_current_addr_sk": "bigint",
        "c_preferred_cust_flag": "string",
        "c_birth_year": "int",
    },
)

ITEMS = Source(
    "store_item",
    key="i_item_sk",
    types={
        "i_item_sk": "bigint",
        "i_item_id": "string",
        "i_product_name": "string",
        "i_item_desc": "string",
        "i_brand": "string",
        "i_category": "string",
        "i_current_price": AMOUNT_TYPE,
    },
)

CALENDAR = Source(
    "date_dim",
    key="d_date_sk",
    types={
        "d_date_sk": "bigint",
        "d_date": "date",
        "d_year": "int",
        "d_moy": "int",
        "d_dom": "int",
        "d_qoy": "int",
        "d_dow": "int",
        "d_holiday": "string",
    },
)

DIMENSIONS = (CUSTOMERS, ITEMS, CALENDAR)
DAILY_SOURCES = (SALES, *DIMENSIONS)

# Partition column for dimension history tables: the month of `valid_to`, null while a version is active.
CLOSED_MONTH = "closed_month"

# A sales line is one item on one ticket. The ticket comes first because it is far more selective, which lets
# Spark resolve most sort comparisons on the first column.
LINE_KEY = ("ss_ticket_number", "ss_item_sk")
SALE_DATE_KEY = "ss_sold_date_sk"

# Sales line columns common to every feed.
CORE_LINE_COLUMNS = (
    "ss_sold_date_sk",
    "ss_item_sk",
    "ss_customer_sk",
    "ss_ticket_number",
    "ss_quantity",
    "ss_sales_price",
    "ss_net_paid",
)

# Source system of a fact row. For duplicate keys, the origin listed later takes precedence.
ORIGIN = "origin"
ORIGINS = FROM_RECEIPT, FROM_STORE, FROM_FEED = "receipt", "store", "feed"

# Violation name -> predicate that a valid sales row must satisfy. Ticket number and net paid are nullable.
SALES_RULES = {
    "null_date": "ss_sold_date_sk IS NOT NULL",
    "null_item": "ss_item_sk IS NOT NULL",
    "null_customer": "ss_customer_sk IS NOT NULL",
    "bad_quantity": "ss_quantity > 0",
    "null_price": "ss_sales_price IS NOT NULL",
}

SALES_FEED = Source(
    "sales_feed",
    key="ss_item_sk",
    types=dict.fromkeys((*CORE_LINE_COLUMNS, "clerk_note"), "string"),
)

RECEIPTS = Source(
    "receipt_payloads", key=RECORD_ID, types={"payload": "string"}, stamp="received_ts"
)
