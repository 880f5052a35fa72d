"""Declared schemas of the stored tables and of the landed inputs.

Every read goes through one of these, so a job never depends on schema
inference and a table that does not exist yet still has a known shape.
"""

from pyspark.sql import types as T

QTY = T.DecimalType(30, 15)
MONEY = T.DecimalType(20, 2)
RAW_NUMBER = T.DecimalType(38, 18)

LEDGER = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("portfolio_id", T.LongType()),
        T.StructField("asset_id", T.LongType()),
        T.StructField("qty", QTY),
        T.StructField("total_cost", MONEY),
        T.StructField("purchased_at", T.TimestampNTZType()),
    ]
)

QUOTES = T.StructType(
    [
        T.StructField("asset_id", T.LongType()),
        T.StructField("price", MONEY),
        T.StructField("logo", T.StringType()),
        T.StructField("updated_on", T.DateType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("pct_24h", MONEY),
        T.StructField("pct_7d", MONEY),
        T.StructField("trend_24h", T.StringType()),
        T.StructField("trend_7d", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("name", T.StringType()),
    ]
)

HISTORY = T.StructType(
    [
        T.StructField("portfolio_id", T.LongType()),
        T.StructField("day", T.DateType()),
        T.StructField("total_value", MONEY),
        T.StructField("total_profit", MONEY),
    ]
)

VALUATION_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("portfolio_id", T.LongType()),
        T.StructField("run_at", T.TimestampNTZType()),
        T.StructField("total_value", MONEY),
        T.StructField("total_profit", MONEY),
    ]
)

PAYLOADS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("observed_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

PURCHASE_FORMS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("submitted_at", T.TimestampNTZType()),
        T.StructField("portfolio_id", T.LongType()),
        T.StructField("asset_label", T.StringType()),
        T.StructField("qty", T.StringType()),
        T.StructField("total_cost", T.StringType()),
    ]
)

LEDGER_EDITS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("action", T.StringType()),
        T.StructField("txn_id", T.LongType()),
        T.StructField("qty", T.StringType()),
        T.StructField("total_cost", T.StringType()),
    ]
)

# Stored tables and landed inputs by the name they are kept under.
TABLES = {
    "ledger": LEDGER,
    "quotes": QUOTES,
    "history": HISTORY,
    "valuation_runs": VALUATION_RUNS,
    "quote_payloads": PAYLOADS,
    "info_payloads": PAYLOADS,
    "catalog_payloads": PAYLOADS,
    "purchase_forms": PURCHASE_FORMS,
    "ledger_edits": LEDGER_EDITS,
}


def column_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]


def conform(df, kind: str):
    """Coerce rows to the stored types of table ``kind``: every column cast
    to its declared type, decimals rounded half away from zero to their scale
    (quantities to 15 places; costs, prices and percentages to 2) and missing
    columns added as NULL, in the declared order."""
    from pyspark.sql import functions as F

    schema = TABLES[kind]
    present = set(df.columns)
    columns = []
    for field in schema.fields:
        value = F.col(field.name) if field.name in present else F.lit(None)
        if isinstance(field.dataType, T.DecimalType):
            source = df.schema[field.name].dataType if field.name in present else None
            if not isinstance(source, T.DecimalType):
                value = value.cast("decimal(38,18)")
            value = F.round(value, field.dataType.scale)
        columns.append(value.cast(field.dataType).alias(field.name))
    return df.select(*columns)
