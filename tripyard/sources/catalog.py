"""Publishing relations in named namespaces of the session catalog.

Tables are external Parquet tables at explicit paths under the warehouse
root, each version in a folder of its own; views are SQL views over them, so they follow their sources at query
time.  Namespaces are used exactly as named, with no prefix.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T

# Partitions that one statement adds or drops.
AT_ONCE = 500


def ensure_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}` LOCATION '{location}'")


def publish_table(spark: SparkSession, namespace: str, name: str, path: str, properties: dict[str, str] | None = None) -> str:
    """Point ``namespace.name`` at the Parquet data in ``path``; a table that exists moves there in one step."""
    full = f"`{namespace}`.`{name}`"
    if table_exists(spark, full):
        spark.sql(f"ALTER TABLE {full} SET LOCATION '{path}'")
    else:
        spark.sql(f"CREATE TABLE {full} USING parquet LOCATION '{path}'")
    if properties:
        spark.sql(f"ALTER TABLE {full} SET TBLPROPERTIES ({', '.join(f"'{k}' = '{v}'" for k, v in properties.items())})")
    return f"{namespace}.{name}"


def table_property(spark: SparkSession, qualified: str, name: str) -> str | None:
    """A property kept with a table, None if it has none of that name."""
    found = spark.sql(f"SHOW TBLPROPERTIES {qualified}").where(f"key = '{name}'").first()
    return found["value"] if found else None


def table_location(spark: SparkSession, qualified: str) -> str | None:
    """The folder that a table's entry names, None if there is no such table."""
    if not table_exists(spark, qualified):
        return None
    return spark.sql(f"DESCRIBE FORMATTED {qualified}").where("col_name = 'Location'").first()["data_type"]


def _same_folder(a: str, b: str) -> bool:
    plain = lambda path: path.removeprefix("file:").lstrip("/").rstrip("/")
    return plain(a) == plain(b)


def publish_partitions(spark: SparkSession, namespace: str, name: str, path: str, columns: list[T.StructField],
                       keys: dict[str, str], wanted: list[tuple]) -> None:
    """Make a partitioned table hold exactly the ``wanted`` partitions of the folder ``path``.

    ``keys`` gives the partition columns and their types; each partition is a tuple
    of their values.  Partitions that the table has already are left as they are.
    """
    full = f"`{namespace}`.`{name}`"
    location = table_location(spark, full)
    if location is None or not _same_folder(location, path):
        spark.sql(f"DROP TABLE IF EXISTS {full}")
        fields = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in columns] + [f"`{k}` {t}" for k, t in keys.items()])
        spark.sql(f"CREATE TABLE {full} ({fields}) USING parquet PARTITIONED BY ({', '.join(keys)}) LOCATION '{path}'")
    have = {tuple(part.split("=", 1)[1] for part in r[0].split("/")) for r in spark.sql(f"SHOW PARTITIONS {full}").collect()}
    want = {tuple("__HIVE_DEFAULT_PARTITION__" if v is None else str(v) for v in values) for values in wanted}
    spec = lambda values: ", ".join(f"{k} = " + ("null" if v == "__HIVE_DEFAULT_PARTITION__" else f"'{v}'") for k, v in zip(keys, values))
    for change, separator, specs in (("DROP IF EXISTS", ", ", sorted(have - want)), ("ADD IF NOT EXISTS", " ", sorted(want - have))):
        for i in range(0, len(specs), AT_ONCE):
            listed = separator.join(f"PARTITION ({spec(values)})" for values in specs[i : i + AT_ONCE])
            spark.sql(f"ALTER TABLE {full} {change} {listed}")


def publish_view(spark: SparkSession, namespace: str, name: str, select_sql: str) -> str:
    spark.sql(f"CREATE OR REPLACE VIEW `{namespace}`.`{name}` AS {select_sql}")
    return f"{namespace}.{name}"


def table_exists(spark: SparkSession, qualified: str) -> bool:
    return spark.catalog.tableExists(qualified)
