"""Read source tables from a database and write results to it over JDBC."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fornada.sources.schemas import SCHEMAS

_FETCH_SIZE = 1_000
_INSERT_BATCH_SIZE = 5_000


@dataclass(frozen=True)
class DatabaseTable:
    """A database table, read in parallel by range-partitioning on its first column.

    `spelling` maps schema column names to database column names where they differ. Spark retries
    a failed partition and then fails the job, so a read never returns partial results.
    """

    url: str = field(repr=False)
    name: str
    connections: int = 16
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    spelling: Mapping[str, str] = field(default_factory=dict)

    shows_changes = False

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        schema = SCHEMAS[table]
        db_cols = [self.spelling.get(name, name) for name in schema.names]
        partition_col = db_cols[0]
        properties = {"fetchsize": str(_FETCH_SIZE), "preferTimestampNTZ": "true"}
        properties |= self.properties
        bounds_query = f"(SELECT MIN({partition_col}) AS low, MAX({partition_col}) AS high FROM {self.name}) extent"
        lower_bound, upper_bound = spark.read.jdbc(
            self.url, bounds_query, properties=properties
        ).first()
        df = spark.read.jdbc(
            self.url,
            self.name,
            column=partition_col,
            lowerBound=lower_bound or 0,
            upperBound=upper_bound or 0,
            numPartitions=self.connections,
            properties=properties,
        )
        return df.select(
            *(
                col(name).cast(f.dataType).alias(f.name)
                for name, f in zip(db_cols, schema)
            )
        )

    def append(self, df: DataFrame) -> None:
        """Insert rows in batches. Each task is one transaction; the overall write is not atomic."""
        properties = {
            "batchsize": str(_INSERT_BATCH_SIZE),
            "numPartitions": str(self.connections),
        }
        df.write.jdbc(self.url, self.name, "append", properties | dict(self.properties))

    def fingerprint(self, spark: SparkSession) -> list:
        """Return only the JDBC URL and table name, which do not reflect data changes."""
        return [self.url, self.name]
