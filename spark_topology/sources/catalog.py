"""Replacing tables that the session's catalog knows by name."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _rename(spark: SparkSession, name: str, to: str) -> None:
    kind = spark.catalog.getTable(name).tableType
    if kind == "TEMPORARY":
        raise ValueError(f"{name} is a temporary view of this session and cannot be replaced")
    spark.sql(f"ALTER {'VIEW' if kind == 'VIEW' else 'TABLE'} {name} RENAME TO {to}")


def replace_tables(spark: SparkSession, paths: dict[str, str]) -> dict[str, str]:
    """Gives each name the Parquet data at its path, and returns what the earlier tables are now called.

    New tables are registered under other names first, so only renames are
    left when the first name changes hands.  If one fails, all names get their
    earlier tables back.  No earlier table is deleted: ``name`` becomes
    ``name_before_<id>``, to be dropped by whoever owns it.
    """
    mark = uuid.uuid4().hex[:12]
    made, done, earlier = [], [], {}
    try:
        for name, path in paths.items():
            spark.sql(f"CREATE TABLE {name}_next_{mark} USING parquet LOCATION '{path}'")
            made.append(f"{name}_next_{mark}")
        for name in paths:
            steps = [(f"{name}_next_{mark}", name)]
            if spark.catalog.tableExists(name):
                earlier[name] = f"{name}_before_{mark}"
                steps.insert(0, (name, earlier[name]))
            for now, then in steps:
                _rename(spark, now, then)
                done.append((now, then))
    except Exception:
        for now, then in reversed(done):
            _rename(spark, then, now)
        for name in made:  # registered above; their data stays where it is
            spark.sql(f"DROP TABLE {name}")
        raise
    return earlier
