"""File ingestion jobs: crime reports, ZIP codes, phone logs, page views and the raw flight tables.

Production readers declare their schemas, which skips the inference pass and
fixes the types. JSON lines are parsed one by one against the declared schema,
so corrupt lines are set aside with their text instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tarmac.operators.relational import max_struct, rename_camel_case
from tarmac.plans.flights import RAW_TABLES
from tarmac.plans.reports import CRIME_TIME_FORMAT, PAGE_VIEW_COLUMNS, type_page_views
from tarmac.sources.json import (
    CORRUPT,
    good_and_bad,
    json_fields_as_text,
    parse_lines,
    read_json,
    split_corrupt_records,
)
from tarmac.sources.tables import (
    create_database,
    data_files,
    files_for_bytes,
    overwrite_table,
    read_table,
    register_table,
    write_repartitioned,
)
from tarmac.sources.text import read_delimited, read_lines


def _fields(spec: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in spec])


# Crime report files: header names in upper case with spaces, 12-hour timestamps.
CRIME_FILE_SCHEMA = _fields(
    [
        ("ID", LongType()), ("CASE NUMBER", StringType()), ("DATE", TimestampType()), ("BLOCK", StringType()),
        ("IUCR", StringType()), ("PRIMARY TYPE", StringType()), ("DESCRIPTION", StringType()),
        ("LOCATION DESCRIPTION", StringType()), ("ARREST", BooleanType()), ("DOMESTIC", BooleanType()),
        ("BEAT", IntegerType()), ("DISTRICT", IntegerType()), ("WARD", IntegerType()),
        ("COMMUNITY AREA", IntegerType()), ("FBI CODE", StringType()), ("X COORDINATE", IntegerType()),
        ("Y COORDINATE", IntegerType()), ("YEAR", IntegerType()), ("UPDATED ON", TimestampType()),
        ("LATITUDE", DoubleType()), ("LONGITUDE", DoubleType()), ("LOCATION", StringType()),
    ]
)

# ZIP-code records: only city, location and population are declared.
ZIP_SCHEMA = _fields([("city", StringType()), ("loc", ArrayType(FloatType())), ("pop", IntegerType())])

# Phone activity records: one top-level object per category.
PHONE_CATEGORIES = ["Application", "Bluetooth", "Call", "Location", "SMS", "WiFi"]
PHONE_TEXT_SCHEMA = json_fields_as_text(PHONE_CATEGORIES)
_CONTACT = _fields([("name", StringType())])
LOCATION_STRUCT = _fields(
    [("Accuracy", IntegerType()), ("Latitude", DoubleType()), ("Longitude", DoubleType()),
     ("Provider", StringType()), ("Time", LongType())]
)
PHONE_STRUCT_SCHEMA = _fields(
    [
        ("Application", _fields([("Action", StringType()), ("ActivityTime", LongType()),
                                 ("ApplicationName", StringType()), ("PackageName", StringType())])),
        ("Bluetooth", _fields([("Address", StringType()), ("Connected", BooleanType()),
                               ("DeviceName", StringType()), ("Time", LongType())])),
        ("Call", _fields([("Duration", IntegerType()), ("Number", StringType()), ("Type", IntegerType()),
                          ("date", LongType()), ("metadata", _CONTACT)])),
        ("Location", LOCATION_STRUCT),
        ("SMS", _fields([("Address", StringType()), ("Type", StringType()), ("body", StringType()),
                         ("date", StringType()), ("metadata", _CONTACT), ("type", StringType())])),
        ("WiFi", _fields([("BSSID", StringType()), ("Level", IntegerType()), ("SSID", StringType()),
                          ("Time", LongType())])),
    ]
)
# Leaves of the SMS object, by JSON path; 'Type' and 'type' are distinct fields.
SMS_LEAVES = {
    "Address": "$.Address",
    "date": "$.date",
    "name": "$.metadata.name",
    "Type": "$.Type",
    "body": "$.body",
    "type": "$.type",
}


# ------------------------------------------------------------------- crimes


def read_crime_file(spark: SparkSession, path: str) -> DataFrame:
    """Crime reports from tab-separated files with a header, typed by the declared schema."""
    return read_delimited(
        spark,
        path,
        sep="\t",
        header=True,
        schema=CRIME_FILE_SCHEMA,
        timestamp_format=CRIME_TIME_FORMAT,
    )


def input_files_for(spark: SparkSession, path: str, target_bytes: int = 128 * 1024 * 1024) -> int:
    """Output files for rewriting the input at ``path``: one per ``target_bytes`` of it, at least one."""
    total = data_files(spark, path).agg(F.sum("length")).first()[0] or 0
    return files_for_bytes(total, target_bytes)


def load_crime_table(spark: SparkSession, src: str, dst: str, num_files: int | None = None) -> DataFrame:
    """Load crime files, camel-case the column names, store them at ``dst``, return the stored table.

    ``num_files`` output files, or one per 128 MiB of input. Reruns overwrite.
    """
    typed = rename_camel_case(read_crime_file(spark, src))
    write_repartitioned(typed, dst, num_files or input_files_for(spark, src))
    return read_table(spark, dst)


# -------------------------------------------------------------- JSON lines


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return read_lines(spark, path, with_file_name="file_name")


def good_zips(spark: SparkSession, path: str) -> DataFrame:
    """ZIP records that parse under the declared schema; corrupt lines excluded."""
    good, _ = split_corrupt_records(_lines(spark, path), ZIP_SCHEMA, text_fields=["city"])
    return good


def good_phone_logs(spark: SparkSession, path: str) -> DataFrame:
    """Phone records with each category kept as the JSON text of its object; corrupt lines excluded."""
    good, _ = split_corrupt_records(_lines(spark, path), PHONE_TEXT_SCHEMA)
    return good


def zip_locations(spark: SparkSession, path: str) -> DataFrame:
    """Good ZIP records with a location: city, population, both coordinates and the array's length."""
    z = good_zips(spark, path).filter(F.col("loc").isNotNull())
    return z.select(
        "city",
        "pop",
        F.col("loc")[0].alias("longitude"),
        F.col("loc")[1].alias("latitude"),
        F.size("loc").alias("n_loc"),
    )


def inferred_field_counts(spark: SparkSession, path: str, case_sensitive: bool = False) -> DataFrame:
    """Fields of the schema inferred over all lines, their types and non-null counts.

    Records that disagree on a field's type widen it (a number and a text give
    text); lines that are not one JSON object fill ``_corrupt_record``. With
    ``case_sensitive`` fields differing only by case stay apart; a session of its own
    reads the files then, so that other queries keep their setting.
    """
    session = case_sensitive_session(spark) if case_sensitive else spark
    inferred = read_json(session, path).schema
    fields = [f for f in inferred.fields if f.name != CORRUPT]
    lines = _lines(session, path).where("trim(value) <> ''")
    parsed = parse_lines(lines, StructType(fields))
    whole = ~F.col("__bad")
    counts = parsed.agg(
        F.count_if(~whole).alias("bad"),
        *[F.count_if(whole & F.col("__rec").getField(f.name).isNotNull()).alias(f"c{i}") for i, f in enumerate(fields)],
    ).first()
    rows = [(f.name, f.dataType.simpleString(), int(counts[f"c{i}"])) for i, f in enumerate(fields)]
    if counts["bad"]:
        rows.append((CORRUPT, "string", int(counts["bad"])))
    return spark.createDataFrame(sorted(rows), "field string, data_type string, non_null bigint")


def case_sensitive_session(spark: SparkSession) -> SparkSession:
    """A session beside ``spark`` in which names that differ only by case are different names."""
    session = spark.newSession()
    session.conf.set("spark.sql.caseSensitive", "true")
    return session


def phone_log_columns(spark: SparkSession, pattern: str) -> DataFrame:
    """Top-level columns of the phone logs' inferred schema and their non-null line counts."""
    fields = inferred_field_counts(spark, pattern, case_sensitive=True)
    return fields.select(F.col("field").alias("column_name"), "non_null")


def sms_raw(spark: SparkSession, path: str) -> DataFrame:
    """The SMS object of each good line that has one, as JSON text."""
    good, _ = split_corrupt_records(_lines(spark, path), json_fields_as_text(["SMS"]))
    return good.filter(F.col("SMS").isNotNull()).select("SMS")


def sms_leaves(spark: SparkSession, path: str) -> DataFrame:
    """Chosen SMS leaves as text: address, date, contact name, and the full-form fields.

    Leaves are read from the object's text with case-sensitive JSON paths, so
    ``Type`` and ``type`` stay distinct fields; the result can be stored under both names.
    """
    sms = sms_raw(case_sensitive_session(spark), path)
    return sms.select(*[F.get_json_object("SMS", p).alias(name) for name, p in SMS_LEAVES.items()])


def phone_corrupt_lines(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(corrupt lines as ``file_name, corrupt_record``, good records under the typed category schema)."""
    good, bad = split_corrupt_records(_lines(spark, path), PHONE_STRUCT_SCHEMA, keep=["file_name"])
    return bad.withColumnRenamed(CORRUPT, "corrupt_record"), good


def greatest_location(spark: SparkSession, path: str) -> DataFrame:
    """The greatest Location struct among good lines, compared field by field in name order."""
    schema = StructType([StructField("Location", LOCATION_STRUCT, True)])
    good, _ = split_corrupt_records(_lines(spark, path), schema)
    return max_struct(good.filter(F.col("Location").isNotNull()), "Location")


def apply_schemas_job(
    spark: SparkSession,
    zips_path: str,
    logs_path: str,
    out_root: str,
    db: str = "curated",
    num_files: int | None = None,
    target_bytes: int = 128 * 1024 * 1024,
) -> DataFrame:
    """Write curated ``zips`` and ``smartphone_logs`` tables from JSON lines under declared schemas.

    Corrupt lines are stored with their text beside each table
    (``<name>_corrupt``). The number of output files is ``num_files`` or one
    per ``target_bytes`` of input. Reruns replace both tables. Returns one row
    per table: input lines, good rows written, corrupt lines set aside.
    """
    out_root = out_root.rstrip("/")
    rows = []
    jobs = (("zips", zips_path, ZIP_SCHEMA, ["city"]), ("smartphone_logs", logs_path, PHONE_TEXT_SCHEMA, []))
    for name, path, schema, text in jobs:
        n = num_files or input_files_for(spark, path, target_bytes)
        # Parse once: both outputs and the line count read the parsed lines from executor
        # disk (recomputed from the files if an executor is lost), not the JSON again.
        parsed = parse_lines(_lines(spark, path), schema, keep=["file_name"], text_fields=text).persist(StorageLevel.DISK_ONLY)
        try:
            good, bad = good_and_bad(parsed, schema, keep=["file_name"])
            write_repartitioned(good.drop("file_name"), f"{out_root}/{name}", n)
            overwrite_table(bad, f"{out_root}/{name}_corrupt")
            input_lines = parsed.count()
        finally:
            parsed.unpersist()
        register_table(spark, db, name, f"{out_root}/{name}")
        rows.append(
            (
                name,
                input_lines,
                read_table(spark, f"{out_root}/{name}").count(),
                read_table(spark, f"{out_root}/{name}_corrupt").count(),
            )
        )
    return spark.createDataFrame(rows, "table_name string, input_lines bigint, good_rows bigint, corrupt_rows bigint")


# -------------------------------------------------------------- page views


def load_page_views(spark: SparkSession, path: str, expected_rows: int | None = None) -> DataFrame:
    """Typed page views from tab-separated files with a header.

    With ``expected_rows`` the load is validated: the row count must match and
    the columns must be exactly timestamp, site, requests.
    """
    raw = read_delimited(spark, path, sep="\t", header=True)
    if raw.columns != PAGE_VIEW_COLUMNS:
        raise ValueError(f"unexpected columns {raw.columns}")
    typed = type_page_views(raw)
    if expected_rows is not None:
        n = typed.count()
        if n != expected_rows:
            raise ValueError(f"expected {expected_rows} rows, read {n}")
    return typed


def read_positional(spark: SparkSession, path: str, names: list[str], sep: str = "\t") -> DataFrame:
    """Headerless delimited text named by position; a header line is just another row."""
    return read_delimited(spark, path, sep=sep, names=names)


def read_inferred_csv(spark: SparkSession, path: str) -> DataFrame:
    """Comma-separated files with a header, column types inferred from the values."""
    return read_delimited(spark, path, header=True, infer=True)


# ------------------------------------------------------ raw flight tables


def convert_text_table(spark: SparkSession, src: str, dst: str, names: list[str] | None = None, sep: str = ",") -> DataFrame:
    """Store headerless delimited text as a columnar table without typing it; columns named by position."""
    overwrite_table(read_delimited(spark, src, sep=sep, names=names), dst)
    return read_table(spark, dst)


def ingest_flight_tables(
    spark: SparkSession,
    sources: Mapping[str, str],
    root: str,
    db: str,
    db_location: str | None = None,
) -> DataFrame:
    """Store each headerless raw flight file set untyped and register it as ``db.<table>``.

    ``sources`` maps table names (airport_master, carrier_master,
    flight_history, weather_history) to their files. Each table is overwritten
    under ``root`` and re-registered, so reruns replace rather than append.
    Returns one row per table with its stored row and column counts.
    """
    root = root.rstrip("/")
    create_database(spark, db, db_location)
    rows = []
    for name, path in sources.items():
        columns = RAW_TABLES[name]
        stored = f"{root}/{name}"
        convert_text_table(spark, path, stored, columns)
        register_table(spark, db, name, stored)
        rows.append((name, spark.table(f"`{db}`.`{name}`").count(), len(columns)))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, column_count int")
