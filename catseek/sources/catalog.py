"""Reading the raw catalog extracts of many databases.

Every catalog table carries a ``db`` column: the catalogs of all databases of
one instance are searched together, so the database is data, not context.
Object ids are unique only within one database; every id join includes ``db``.
"""

from __future__ import annotations

from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


# Footers that a schema check reads at a time.
FOOTER_READERS = 16


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Declared schemas of the raw extracts, one per table.
SCHEMAS: dict[str, StructType] = {
    "cat_databases": _schema(
        ("database_id", LongType()), ("db", StringType()), ("collation_name", StringType())
    ),
    "cat_schemas": _schema(("db", StringType()), ("schema_id", IntegerType()), ("name", StringType())),
    "cat_objects": _schema(
        ("db", StringType()),
        ("object_id", LongType()),
        ("schema_id", IntegerType()),
        ("name", StringType()),
        ("type", StringType()),
        ("type_desc", StringType()),
        ("parent_object_id", LongType()),
        ("create_date", TimestampType()),
        ("modify_date", TimestampType()),
    ),
    "cat_definitions": _schema(
        ("db", StringType()), ("object_id", LongType()), ("colid", IntegerType()), ("text", StringType())
    ),
    "cat_columns": _schema(
        ("db", StringType()), ("object_id", LongType()), ("column_id", IntegerType()), ("name", StringType())
    ),
    "cat_message_types": _schema(("db", StringType()), ("name", StringType())),
    "cat_contracts": _schema(("db", StringType()), ("name", StringType())),
    "cat_services": _schema(("db", StringType()), ("name", StringType())),
    "search_requests": _schema(
        ("request_id", LongType()),
        ("submitted_at", TimestampType()),
        ("requested_by", StringType()),
        ("report", StringType()),
        ("key_word_or", StringType()),
        ("search_in_names", StringType()),
        ("include_system_tables", StringType()),
        ("dbs", StringType()),
    ),
    "search_keywords": _schema(("request_id", LongType()), ("key_word", StringType())),
    "cat_job_steps": _schema(
        ("job_id", LongType()),
        ("step_id", IntegerType()),
        ("step_name", StringType()),
        ("db", StringType()),
        ("command", StringType()),
    ),
    "documents": _schema(
        ("doc_id", LongType()),
        ("text", StringType()),
        ("lang", StringType()),
        ("source", StringType()),
        ("n_chars", LongType()),
    ),
}

# The three messaging lists and the type description each one stands for.
MESSAGING_LISTS = (
    ("cat_message_types", "SB_MESSAGE_TYPE"),
    ("cat_contracts", "SB_CONTRACT"),
    ("cat_services", "SB_SERVICE"),
)

CATALOG_TABLES = (
    "cat_databases",
    "cat_schemas",
    "cat_objects",
    "cat_definitions",
    "cat_columns",
    "cat_message_types",
    "cat_contracts",
    "cat_services",
)


def table_path(path: str, name: str) -> str:
    return f"{path.rstrip('/')}/{name}.parquet"


def check_schema(actual: StructType, declared: StructType, name: str) -> None:
    """Raise ``ValueError`` unless every declared column exists with its type."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in found:
            problems.append(f"missing column {f.name}")
        elif found[f.name] != f.dataType:
            problems.append(f"{f.name} is {found[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise ValueError(f"{name}: schema mismatch: " + "; ".join(problems))


def check_files(spark: SparkSession, location: str, declared: StructType, name: str) -> None:
    """Compare the footer of every file with the declared schema.

    Only footers are read, several at a time.
    """
    files = spark.read.schema(declared).parquet(location).inputFiles()
    if len(files) < 2:
        return check_schema(spark.read.parquet(location).schema, declared, name)
    with ThreadPoolExecutor(FOOTER_READERS) as readers:
        found = readers.map(lambda file: spark.read.option("basePath", location).parquet(file).schema, files)
        for file, schema in zip(files, found, strict=True):
            check_schema(schema, declared, f"{name} ({file.rsplit('/', 1)[-1]})")


def read_table(spark: SparkSession, path: str, name: str, *, strict: bool = False) -> DataFrame:
    """Read one extract with its declared schema.

    With ``strict`` every file is compared with the declared schema first and a
    mismatch raises, instead of Spark filling missing columns with NULL.
    """
    location = table_path(path, name)
    declared = SCHEMAS[name]
    if strict:
        check_files(spark, location, declared, name)
    return spark.read.schema(declared).parquet(location)


def trim_type(column: str = "type"):
    """Object type codes are stored in a fixed two-character field; 'P ' is 'P'."""
    return F.rtrim(F.col(column))


@dataclass
class Catalog:
    """The raw catalog tables of all databases, as DataFrames."""

    databases: DataFrame
    schemas: DataFrame
    objects: DataFrame
    definitions: DataFrame
    columns: DataFrame
    message_types: DataFrame
    contracts: DataFrame
    services: DataFrame

    @property
    def spark(self) -> SparkSession:
        return self.objects.sparkSession

    def messaging(self) -> DataFrame:
        """The three messaging name lists as one table ``(db, name, type_desc)``."""
        parts = [
            getattr(self, table.removeprefix("cat_")).select("db", "name", F.lit(desc).alias("type_desc"))
            for table, desc in MESSAGING_LISTS
        ]
        return parts[0].unionByName(parts[1]).unionByName(parts[2])


def load_catalog(spark: SparkSession, path: str, *, strict: Collection[str] = ()) -> Catalog:
    """Read the catalog extracts found in ``path`` (one parquet per table), those in ``strict`` with a schema check."""
    t = {name: read_table(spark, path, name, strict=name in strict) for name in CATALOG_TABLES}
    return Catalog(
        databases=t["cat_databases"],
        schemas=t["cat_schemas"],
        objects=t["cat_objects"],
        definitions=t["cat_definitions"],
        columns=t["cat_columns"],
        message_types=t["cat_message_types"],
        contracts=t["cat_contracts"],
        services=t["cat_services"],
    )


def database_rules(databases: DataFrame) -> DataFrame:
    """Per database: whether names and keywords compare case-sensitively.

    A collation whose name holds ``_CS`` or ``_BIN`` (any case) is
    case-sensitive; every other collation, and a NULL one, is not.
    Also flags the system databases of the instance.
    """
    from catseek.functions.patterns import SYSTEM_DATABASES_PARENTED

    upper = F.upper(F.col("collation_name"))
    return databases.select(
        "db",
        F.coalesce(upper.contains("_CS") | upper.contains("_BIN"), F.lit(False)).alias("case_sensitive"),
        F.col("db").isin(*SYSTEM_DATABASES_PARENTED).alias("is_system"),
    )


__all__ = [
    "CATALOG_TABLES",
    "Catalog",
    "MESSAGING_LISTS",
    "SCHEMAS",
    "check_files",
    "check_schema",
    "database_rules",
    "load_catalog",
    "read_table",
    "table_path",
    "trim_type",
]
