"""Register stored tables in the session catalog so they can be queried with SQL."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwatch.operators.frames import union_all


def publish_table(
    spark: SparkSession, name: str, location: str, description: str
) -> None:
    """Register the Parquet files in `location` as the external table `name`, without copying data.

    If the schema is unchanged, the table's location is updated in place, so it stays available to readers.
    """
    schema = spark.read.parquet(location).schema
    exists = spark.catalog.tableExists(name)
    if exists and spark.catalog.getTable(name).tableType == "MANAGED":
        raise ValueError(
            f"{name} is a managed table, whose files would be deleted if it were replaced"
        )
    if exists and spark.table(name).schema == schema:
        params = {"name": name, "location": location, "description": description}
        spark.sql("ALTER TABLE IDENTIFIER(:name) SET LOCATION :location", params)
        spark.sql("COMMENT ON TABLE IDENTIFIER(:name) IS :description", params)
        spark.catalog.refreshTable(name)
    else:
        spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": name})
        spark.catalog.createTable(name, location, "parquet", schema, description)


def create_schema(spark: SparkSession, schema: str, location: str) -> None:
    """Create a catalog schema if it does not exist."""
    params = {"name": schema, "location": location}
    spark.sql(
        "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:name) LOCATION :location", params
    )


def describe_tables(
    spark: SparkSession, schema: str, names: Iterable[str]
) -> DataFrame:
    """Return the row count, column names and description of each table, read through the catalog."""

    def describe_table(name: str) -> DataFrame:
        table = spark.table(f"{schema}.{name}")
        return table.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(sorted(table.columns)).alias("column_names"),
            F.lit(spark.catalog.getTable(f"{schema}.{name}").description).alias(
                "description"
            ),
        )

    return union_all(map(describe_table, names))
