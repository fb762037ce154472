"""The relational quote table: plain appends, no conflict handling.

With a JDBC URL the rows are inserted with Spark's JDBC writer in batches
(``batchsize`` rows per round trip, one transaction per partition); with a
path, a Parquet folder stands in for the database table. Appending the same
rows twice stores them twice, exactly like repeated INSERTs.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass
class RelationalTable:
    """The relational quote table: a JDBC table (url and table) or a Parquet folder (path)."""

    url: str | None = None
    table: str | None = None
    properties: Mapping[str, str] = field(default_factory=dict)
    path: str | None = None
    batch_size: int = 10_000
    max_connections: int | None = None

    def __post_init__(self):
        if (self.url is None) == (self.path is None):
            raise ValueError("give either a JDBC url and table, or a path")

    def jdbc_properties(self) -> dict[str, str]:
        """Writer properties: rows per insert batch and, if set, the cap on parallel connections."""
        props = {"batchsize": str(self.batch_size), **self.properties}
        if self.max_connections:
            props["numPartitions"] = str(self.max_connections)
        return props

    def append(self, rows: DataFrame) -> None:
        """Insert every row; nothing is merged with what the table holds."""
        if self.url is not None:
            rows.write.jdbc(self.url, self.table, mode="append", properties=self.jdbc_properties())
        else:
            rows.write.mode("append").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """The table's current rows."""
        if self.url is not None:
            return spark.read.jdbc(self.url, self.table, properties=dict(self.properties))
        return spark.read.parquet(self.path)
