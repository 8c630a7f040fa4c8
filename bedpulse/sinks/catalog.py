"""Tables registered in the Spark catalog, for dashboards that query through Spark SQL."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class CatalogDatabase:
    """A database in the session catalog whose table files are stored under `location`."""

    name: str
    location: str

    def __post_init__(self) -> None:
        if not self.name.isidentifier() or not self.location or "'" in self.location:
            raise ValueError(
                "A catalog database needs a plain name and a location without quotes"
            )

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.table(f"{self.name}.{table}")

    def upsert(
        self, rows: DataFrame, table: str, key: Sequence[str], limits: Mapping[str, int]
    ) -> None:
        """Atomically upsert `rows`, which must be unique on `key`.

        A missing table is created with the varchar lengths in `limits`, which Spark enforces on
        every insert. The merged rows are written to a new folder, and the table location is then
        switched to it in one step.
        """
        spark = rows.sparkSession
        target = f"{self.name}.{table}"
        version = uuid.uuid4().hex
        staging = f"{target}_{version}"
        folder = f"{self.location}/{table}"
        dtypes = dict(rows.dtypes) | {
            name: f"varchar({limit})" for name, limit in limits.items()
        }
        schema_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in dtypes.items()
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION '{self.location}'"
        )
        storage_clause = f"USING parquet LOCATION '{folder}/empty'"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {target} ({schema_ddl}) {storage_clause}"
        )
        existing = self.read(spark, table)
        unchanged = existing.join(
            rows, [existing[name].eqNullSafe(rows[name]) for name in key], "left_anti"
        )
        spark.sql(f"CREATE TABLE {staging} LIKE {target} LOCATION '{folder}/{version}'")
        try:
            unchanged.unionByName(rows).write.insertInto(staging)
            spark.sql(f"ALTER TABLE {target} SET LOCATION '{folder}/{version}'")
        finally:
            spark.sql(f"DROP TABLE {staging}")
