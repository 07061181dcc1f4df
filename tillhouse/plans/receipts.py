"""Point-of-sale receipts: parse raw JSON payloads against a declared schema and flatten them into sale lines."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import variants
from tillhouse.operators.changes import with_sign
from tillhouse.operators.dedup import latest_per_key
from tillhouse.operators.joins import semi_join, key_range_predicate
from tillhouse.schema import BRONZE_TS, RECEIPTS, RECORD_ID, SALES
from tillhouse.sources.lakehouse import SILVER, Lakehouse
from tillhouse.sources.ledger import Ledger
from tillhouse.sources.scratch import materialize
from tillhouse.sources.table import Table

# The declared payload schema. In addition to these fields, a payload has `lines`, an array of LINE_FIELDS.
RECEIPT_FIELDS = {
    "ss_ticket_number": "bigint",
    "ss_store_sk": "bigint",
    "ss_customer_sk": "bigint",
    "sold_at": "string",
}
LINE_FIELDS = {
    name: SALES.types[name]
    for name in ("ss_item_sk", "ss_quantity", "ss_sales_price", "ss_net_paid")
}

TICKET = "ss_ticket_number"
ARRIVAL_ORDER = (RECEIPTS.stamp, RECORD_ID)

_SOLD_AT_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_receipts(payloads: DataFrame) -> DataFrame:
    """Parse each payload's declared fields and add a `reject_reason`, which is null for valid payloads."""
    variants.allow_duplicate_json_keys(payloads.sparkSession)
    document = variants.parse_json_strict(
        variants.preserve_number_precision(F.col("payload"))
    )
    raw = F.col("_raw")
    receipt = F.col("_receipt")
    lines = F.col("lines")
    raw_lines = F.transform(
        variants.elements(raw["lines"]),
        lambda line: variants.members(line, LINE_FIELDS),
    )

    parsed = _with_column_evaluated_once(
        payloads, "_raw", variants.members(document, [*RECEIPT_FIELDS, "lines"])
    )
    parsed = _with_column_evaluated_once(parsed, "_raw_lines", raw_lines)
    parsed = _with_column_evaluated_once(
        parsed, "_receipt", _cast_fields(raw, RECEIPT_FIELDS)
    )
    parsed = _with_column_evaluated_once(
        parsed,
        "lines",
        F.transform("_raw_lines", lambda line: _cast_fields(line, LINE_FIELDS)),
    )

    sold_at = F.when(
        receipt["sold_at"].rlike(_SOLD_AT_PATTERN),
        receipt["sold_at"].try_cast("timestamp_ntz"),
    )
    line_type_mismatches = F.zip_with(
        "_raw_lines",
        lines,
        lambda raw_line, line: _has_type_mismatch(raw_line, line, LINE_FIELDS),
    )
    reason = (
        F.when(F.col("payload").isNull(), "null_payload")
        .when(raw.isNull(), "not_a_json_object")
        .when(_has_type_mismatch(raw, receipt, RECEIPT_FIELDS), "wrong_field_type")
        .when(variants.is_present(raw["lines"]) & lines.isNull(), "lines_not_an_array")
        .when(F.exists("_raw_lines", lambda line: line.isNull()), "line_not_an_object")
        .when(F.array_contains(line_type_mismatches, True), "wrong_line_field_type")
        .when(receipt[TICKET].isNull(), "no_ticket")
        .when(sold_at.isNull(), "no_valid_sold_at")
        .when(lines.isNull() | (F.size(lines) == 0), "no_lines")
    )
    fields = {name: receipt[name] for name in RECEIPT_FIELDS} | {
        "sold_at": sold_at,
        "reject_reason": reason,
    }
    return parsed.withColumns(fields).drop("_raw", "_raw_lines", "_receipt")


def latest_receipts(parsed: DataFrame) -> DataFrame:
    """Return the latest valid receipt per ticket, so retries are deduplicated and amendments take precedence."""
    valid = parsed.filter(F.col("reject_reason").isNull()).drop(
        "reject_reason", "payload"
    )
    return latest_per_key(valid, [TICKET], ARRIVAL_ORDER)


def flatten_receipts(receipts: DataFrame) -> DataFrame:
    lines = receipts.select("*", F.posexplode("lines").alias("position", "line"))
    line_no = (F.col("position") + 1).alias("line_no")
    return lines.select(
        TICKET,
        line_no,
        *ARRIVAL_ORDER,
        "sold_at",
        "ss_store_sk",
        "ss_customer_sk",
        "line.*",
    )


def receipt_lines(lake: Lakehouse) -> Table:
    return lake.table(SILVER, "receipt_lines", ["sold_date"])


def receipt_quarantine(lake: Lakehouse) -> Ledger:
    return lake.named_ledger(SILVER, "receipt_quarantine", RECEIPTS.stamp)


def load_receipts(lake: Lakehouse, payloads: DataFrame) -> bool:
    """Append new payloads to the ledger, quarantine invalid ones and write the lines of valid ones.

    An amended receipt replaces all existing lines for its ticket. Returns whether anything was new.
    """
    ledger = lake.ledger(RECEIPTS)
    table = receipt_lines(lake)
    ledger.ingest(payloads)
    increment = ledger.extract(table.progress)
    if table.has_made(increment.progress):
        return False
    parsed = parse_receipts(increment.rows.drop(BRONZE_TS))
    # Materialize to parse once for both tables. Only the quarantine needs the raw payload.
    parsed = materialize(
        parsed.withColumn(
            "payload", F.when(F.col("reject_reason").isNotNull(), F.col("payload"))
        )
    )
    rejected = parsed.filter(F.col("reject_reason").isNotNull())
    receipt_quarantine(lake).ingest(rejected.select(*payloads.columns, "reject_reason"))

    receipts = latest_receipts(parsed)
    changes = with_sign(
        flatten_receipts(receipts).withColumn(
            "sold_date", F.col("sold_at").cast("date")
        ),
        1,
    )
    if table.exists:
        superseded_lines = semi_join(
            table.read().filter(key_range_predicate(parsed, TICKET)), receipts, TICKET
        )
        changes = changes.unionByName(with_sign(superseded_lines, -1))
    table.apply(changes, [TICKET, "line_no"], increment.progress)
    return True


def observed_fields(payloads: DataFrame) -> DataFrame:
    """Return each observed field path and JSON type with its payload count and first/last seen timestamps."""
    variants.allow_duplicate_json_keys(payloads.sparkSession)

    def extract_fields(value: Column, prefix: str) -> Column:
        def describe_field(field: Column) -> Column:
            path = F.concat(F.lit(prefix), field["key"])
            json_type = variants.json_type(field["value"])
            return F.struct(path.alias("field_path"), json_type.alias("json_type"))

        return F.transform(variants.object_entries(value), describe_field)

    document = F.col("_document")
    lines = variants.elements(variants.members(document, ["lines"])["lines"])
    line_fields = F.flatten(
        F.array_compact(F.transform(lines, lambda line: extract_fields(line, "lines.")))
    )
    all_fields = F.array_union(
        extract_fields(document, ""), F.coalesce(line_fields, F.array())
    )
    declared_paths = [
        *RECEIPT_FIELDS,
        "lines",
        *(f"lines.{name}" for name in LINE_FIELDS),
    ]
    return (
        _with_column_evaluated_once(
            payloads, "_document", variants.parse_json_strict(F.col("payload"))
        )
        .select(RECEIPTS.stamp, F.inline(all_fields))
        .groupBy("field_path", "json_type")
        .agg(
            F.count("*").alias("payload_count"),
            F.min(RECEIPTS.stamp).alias("first_seen_ts"),
            F.max(RECEIPTS.stamp).alias("last_seen_ts"),
        )
        .withColumn("declared", F.col("field_path").isin(declared_paths))
    )


def _with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column via a generator so that Spark does not inline it into every downstream filter."""
    return df.withColumn(name, F.explode(F.array(expr)))


def _cast_fields(raw: Column, fields: Mapping[str, str]) -> Column:
    return F.struct(
        *[
            variants.typed(raw[name], data_type).alias(name)
            for name, data_type in fields.items()
        ]
    )


def _has_type_mismatch(raw: Column, typed: Column, fields: Mapping[str, str]) -> Column:
    return F.greatest(
        *[variants.is_present(raw[name]) & typed[name].isNull() for name in fields]
    )
