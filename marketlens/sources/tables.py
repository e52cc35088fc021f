"""Typed readers for the raw tables of the four analysis domains.

Every raw table has a declared schema. Readers pass it to Spark so no schema
is inferred, and ``validate_schema`` checks a file's own footer schema against
it before any job reads the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
DT, TS = T.DateType(), T.TimestampNTZType()

SCHEMAS: dict[str, T.StructType] = {
    "localities": _schema(
        ("locality_id", I), ("locality_name", S), ("settlement_type", S), ("region_name", S)
    ),
    "flats": _schema(
        ("flat_id", L), ("locality_id", I), ("total_area", D), ("rooms", I),
        ("ceiling_height", D), ("floor", I), ("floors_total", I), ("living_area", D),
        ("kitchen_area", D), ("is_apartment", B), ("open_plan", B), ("balcony", I),
        ("airports_nearest", D), ("parks_around3000", I), ("ponds_around3000", I),
    ),
    "flat_ads": _schema(
        ("ad_id", L), ("flat_id", L), ("first_day_exposition", DT),
        ("days_exposition", D), ("last_price", D),
    ),
    "companies": _schema(
        ("company_id", L), ("name", S), ("category_code", S), ("status", S),
        ("founded_at", S), ("closed_at", DT), ("country_code", S), ("funding_total", S),
        ("description", S), ("updated_at", TS),
    ),
    "company_closures": _schema(("company_id", L), ("closed_on", DT), ("reason", S), ("reported_at", TS)),
    "funding_rounds": _schema(
        ("funding_round_id", L), ("company_id", L), ("funded_at", DT),
        ("funding_round_type", S), ("raised_amount", D), ("currency_code", S),
        ("participants", I), ("pre_money_valuation", D), ("updated_at", TS),
    ),
    "acquisitions": _schema(
        ("acquisition_id", L), ("acquiring_company_id", L), ("acquired_company_id", L),
        ("term_code", S), ("price_amount", D), ("acquired_at", DT),
    ),
    "books": _schema(
        ("content_id", L), ("title", S), ("author_name", S), ("content_type", S),
        ("duration_hours", D), ("topics", S), ("adult_content", B),
    ),
    "book_usage": _schema(
        ("usage_id", L), ("user_id", L), ("usage_date", DT), ("city", S), ("platform", S),
        ("content_id", L), ("format", S), ("hours", D), ("sessions", I), ("app_version", S),
    ),
    "show_events": _schema(
        ("event_id", L), ("event_name_code", S), ("event_type_main", S), ("organizer", S),
        ("region_name", S), ("city_name", S), ("venue_id", L), ("venue_name", S),
        ("venue_address", S), ("age_limit", I),
    ),
    "ticket_orders": _schema(
        ("order_id", L), ("user_id", S), ("created_ts", TS), ("loaded_at", TS),
        ("event_id", L), ("device_type", S), ("currency_code", S), ("revenue", D),
        ("tickets_count", I), ("total", D), ("service_name", S),
    ),
    "fx_rates": _schema(
        ("rate_date", DT), ("currency_code", S), ("nominal", I), ("rate_rub", D)
    ),
}


class SchemaMismatch(ValueError):
    """A stored table does not carry the columns or types a job expects."""


def validate_schema(actual: T.StructType, expected: T.StructType, name: str = "table") -> None:
    """Raise ``SchemaMismatch`` unless every expected column exists with its type.

    Extra stored columns are allowed; they are pruned by the typed read.
    Timestamps with and without zone are treated as distinct types.
    """
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in expected.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"{field.name}: expected {field.dataType.simpleString()}, "
                f"found {have[field.name].simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    schema: T.StructType | None = None,
    validate: bool = False,
    options: dict[str, str] | None = None,
    corrupt_column: str = "_corrupt_record",
) -> DataFrame:
    """Scan Parquet, ORC, CSV or JSON with an explicit schema.

    For the text formats a malformed record is kept: its raw text lands in
    ``corrupt_column`` (added to the schema) instead of failing the scan.
    With ``validate`` the stored schema of a self-describing format is checked
    against ``schema`` before the rows are read.
    """
    opts = dict(options or {})
    reader = spark.read.format(fmt)
    if schema is not None and fmt in ("csv", "json"):
        if corrupt_column not in schema.fieldNames():
            schema = T.StructType(schema.fields + [T.StructField(corrupt_column, S, True)])
        opts.setdefault("mode", "PERMISSIVE")
        opts.setdefault("columnNameOfCorruptRecord", corrupt_column)
    if validate and schema is not None and fmt in ("parquet", "orc"):
        stored = spark.read.format(fmt).options(**opts).load(path).schema
        validate_schema(stored, schema, path)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.options(**opts).load(path)


def load(spark: SparkSession, base: str, name: str, validate: bool = False) -> DataFrame:
    """Read one raw domain table from folder ``base`` with its declared schema."""
    return read_table(spark, table_path(base, name), schema=SCHEMAS.get(name), validate=validate)
