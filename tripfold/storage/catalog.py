"""Day-partitioned tables registered in the Spark catalog so they can be queried by name."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Wherever a table path is expected, "table:fleet.sessions" refers to a catalog table instead.
TABLE_PREFIX = "table:"


def read_table_or_path(
    spark: SparkSession, location: str, schema: StructType
) -> DataFrame:
    """Read a catalog table, or a Parquet directory with ``schema``, regardless of partitioning."""
    if location.startswith(TABLE_PREFIX):
        return spark.table(location.removeprefix(TABLE_PREFIX))
    return spark.read.schema(schema).parquet(location)


class CatalogTable:
    """A Parquet table in the session catalog, partitioned by ``day`` and created if absent."""

    def __init__(self, spark: SparkSession, name: str, schema: StructType, day: str):
        self._spark = spark
        self._name = name
        self._day = day
        self._sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({schema.toDDL()})"
            f" USING parquet PARTITIONED BY ({day})"
        )

    def folder(self) -> str:
        details = self._sql("DESCRIBE TABLE EXTENDED IDENTIFIER(:name)")
        return details.filter("col_name = 'Location'").first().data_type

    def announce(self, days: Collection[str]) -> None:
        """Register the partitions for ``days`` in the catalog and refresh the table."""
        if days:
            partitions = " ".join(
                f"PARTITION ({self._day} = '{day}')" for day in sorted(days)
            )
            self._sql(f"ALTER TABLE IDENTIFIER(:name) ADD IF NOT EXISTS {partitions}")
        self._spark.catalog.refreshTable(self._name)

    def _sql(self, statement: str) -> DataFrame:
        return self._spark.sql(statement, {"name": self._name})
