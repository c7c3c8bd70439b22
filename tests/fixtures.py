"""A small hand-made catalog; every row pins one behaviour of the searches.

All names, texts and databases here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from catseek.sources.catalog import SCHEMAS, Catalog

CI = "SQL_Latin1_General_CP1_CI_AS"
CS = "Latin1_General_CS_AS"
T0 = dt.datetime(2020, 1, 1)


def hand_catalog(spark: SparkSession) -> Catalog:
    def df(table, rows):
        return spark.createDataFrame(rows, SCHEMAS[table])

    objects = [
        ("app", 1, 1, "deadlock_log", "U ", "USER_TABLE", 0),
        ("app", 2, 1, "PK_DeadLock", "PK", "PRIMARY_KEY_CONSTRAINT", 1),  # shown without schema, mixed case
        ("app", 3, 1, "CK_deadlock", "C ", "CHECK_CONSTRAINT", 1),  # keeps its schema prefix
        ("app", 4, 2, "purge", "P ", "SQL_STORED_PROCEDURE", 0),  # keywords in different fragments
        ("app", 5, 1, "dead_letters", "V ", "VIEW", 0),  # one keyword in the name, one in the body
        ("app", 6, 1, "sync", "P", "SQL_STORED_PROCEDURE", 0),  # same name exists in dw
        ("app", 7, 1, "sysdeadlocks", "S ", "SYSTEM_TABLE", 0),
        ("app", 8, 1, "split_word", "FN", "SQL_SCALAR_FUNCTION", 0),  # keyword cut by a fragment boundary
        ("app", 9, 1, "hidden", "P ", "SQL_STORED_PROCEDURE", 0),  # NULL text
        ("dw", 4, 1, "sync", "P ", "SQL_STORED_PROCEDURE", 0),  # same id as ops.purge in app
        ("dw", 5, 1, "DEADLOCK", "U ", "USER_TABLE", 0),  # case-sensitive database: no name hit
        ("master", 1, 1, "sp_deadlock", "P ", "SQL_STORED_PROCEDURE", 0),  # excluded database
    ]
    definitions = [
        ("app", 4, 1, "find DEAD rows"),
        ("app", 4, 2, "then lock the dead ones"),
        ("app", 4, 3, "release the lock"),
        ("app", 5, 1, "select 1 from t (nolock)"),
        ("app", 6, 1, "dead"),
        ("app", 8, 1, "dead lo"),
        ("app", 8, 2, "ck"),
        ("app", 9, 1, None),
        ("dw", 4, 1, "LOCK"),
        ("master", 1, 1, "deadlock"),
    ]
    return Catalog(
        databases=df("cat_databases", [(1, "app", CI), (2, "dw", CS), (3, "master", CI)]),
        schemas=df("cat_schemas", [("app", 1, "dbo"), ("app", 2, "ops"), ("dw", 1, "dbo"), ("master", 1, "dbo")]),
        objects=df("cat_objects", [(*o, T0, T0) for o in objects]),
        definitions=df("cat_definitions", definitions),
        columns=df(
            "cat_columns",
            [("app", 1, 1, "deadlock_id"), ("app", 1, 2, "dead_at"), ("app", 1, 3, "lock_mode"), ("app", 7, 1, "deadlock_no")],
        ),
        message_types=df("cat_message_types", [("app", "//deadlock")]),
        contracts=df("cat_contracts", [("app", "//deadlock")]),
        services=df("cat_services", [("app", "lock_svc")]),
    )
