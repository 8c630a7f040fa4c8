"""Read and write relational database tables over JDBC. Requires the driver JAR on the classpath."""

import uuid
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from bedpulse.functions.limits import fits_limits
from bedpulse.session import is_single_process

TRIAL_URL_SETTING = "spark.bedpulse.trialDatabase.url"


@dataclass(frozen=True)
class Database:
    """A JDBC database with a limit on the number of concurrent connections.

    `options`, including `user` and `password`, are passed to Spark's JDBC source.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        defaults = {"fetchsize": "10000", "preferTimestampNTZ": "true"}
        return spark.read.format("jdbc").options(
            **{**defaults, **self.options}, url=self.url
        )

    def read(
        self, spark: SparkSession, table: str, partition_column: str | None = None
    ) -> DataFrame:
        """Read a table with predicate pushdown.

        If a numeric `partition_column` is given, read in parallel with one range per connection.
        """
        reader = self._reader(spark).option("dbtable", table)
        if partition_column:
            bounds_query = f'SELECT MIN("{partition_column}") AS low, MAX("{partition_column}") AS high FROM {table}'
            lower_bound, upper_bound = (
                self._reader(spark).option("query", bounds_query).load().first()
            )
            if lower_bound is not None:
                reader = reader.options(
                    partitionColumn=partition_column,
                    lowerBound=lower_bound,
                    upperBound=upper_bound,
                    numPartitions=self.connections,
                )
        return reader.load()

    def _writer(self, rows: DataFrame, table: str) -> DataFrameWriter:
        defaults = {"batchsize": "10000", "numPartitions": str(self.connections)}
        options = {**defaults, **self.options, "url": self.url, "dbtable": table}
        return rows.write.format("jdbc").options(**options)

    def append(self, rows: DataFrame, table: str) -> None:
        """Insert `rows` in one transaction per connection, creating the table if needed."""
        self._writer(rows, table).mode("append").save()

    def create_if_missing(
        self,
        template_df: DataFrame,
        table: str,
        key_columns: Sequence[str],
        max_lengths: Mapping[str, int],
    ) -> None:
        """Create a table with the schema of `template_df`, unless it already exists.

        `max_lengths` sets the VARCHAR lengths, and `key_columns` get a unique index.
        """
        column_types = ", ".join(
            f"{name} VARCHAR({length})" for name, length in max_lengths.items()
        )
        writer = self._writer(template_df.limit(0), table).option(
            "createTableColumnTypes", column_types
        )
        try:
            writer.mode("errorifexists").save()
        except AnalysisException as exc:
            if "already exists" in str(exc):
                return
            raise
        index_name = f"{table.rpartition('.')[2]}_key"
        self._execute(
            template_df.sparkSession,
            f"CREATE UNIQUE INDEX {index_name} ON {table} ({_quote_columns(key_columns)})",
        )

    def upsert(
        self,
        rows: DataFrame,
        table: str,
        key_columns: Sequence[str],
        max_lengths: Mapping[str, int],
    ) -> int:
        """Atomically upsert `rows`, which must be unique by key, and return the affected row count.

        Executors write to a staging table, which is then applied with a single MERGE. The first
        key column must be non-null; the others use null-safe equality. Every string key column
        needs an entry in `max_lengths`, and a string that exceeds its limit fails the upsert.
        """
        staging_table = f"{table}_{uuid.uuid4().hex[:12]}"
        length_check = F.assert_true(
            fits_limits(max_lengths), f"A text is too long for {table}"
        ).isNull()
        self.create_if_missing(rows, table, key_columns, max_lengths)
        self.append(rows.limit(0), staging_table)
        try:
            self.append(rows.where(length_check), staging_table)
            merge_sql = _build_merge_sql(
                staging_table, table, rows.columns, key_columns, max_lengths
            )
            return self._execute(rows.sparkSession, merge_sql)
        finally:
            self._execute(rows.sparkSession, f"DROP TABLE {staging_table}")

    def _execute(self, spark: SparkSession, statement: str) -> int:
        properties = spark._jvm.java.util.Properties()
        properties.update(self.options)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        with closing(connection):
            return connection.createStatement().executeUpdate(statement)


def _quote_columns(columns: Sequence[str]) -> str:
    return ", ".join(f'"{name}"' for name in columns)


def _build_merge_sql(
    staging_table: str,
    table: str,
    columns: Sequence[str],
    key_columns: Sequence[str],
    max_lengths: Mapping[str, int],
) -> str:
    def source_expr(name: str) -> str:
        # Spark stages strings as CLOBs, which not every database can compare. The values are known
        # to fit their declared length. Leave the target side uncast so that its index can be used.
        return (
            f'CAST(s."{name}" AS VARCHAR({max_lengths[name]}))'
            if name in max_lengths
            else f's."{name}"'
        )

    def equality_expr(name: str) -> str:
        return f't."{name}" = {source_expr(name)}'

    # Start with a plain equi-join condition so the database does not compare every pair of rows.
    join_conditions = [equality_expr(key_columns[0])]
    join_conditions += [
        f'({equality_expr(name)} OR t."{name}" IS NULL AND s."{name}" IS NULL)'
        for name in key_columns[1:]
    ]
    updates = ", ".join(
        f'"{name}" = {source_expr(name)}' for name in columns if name not in key_columns
    )
    values = ", ".join(map(source_expr, columns))
    return f"""
        MERGE INTO {table} t USING {staging_table} s ON {" AND ".join(join_conditions)}
        WHEN MATCHED THEN UPDATE SET {updates}
        WHEN NOT MATCHED THEN INSERT ({_quote_columns(columns)}) VALUES ({values})
    """


def trial_database(spark: SparkSession) -> Database:
    """Return the database for trial runs, configured by `spark.bedpulse.trialDatabase.url`.

    If the URL is unset, a local session falls back to a new in-memory database using Spark's
    bundled Derby. That database is not visible to other processes, so it cannot serve a cluster.
    """
    if url := spark.conf.get(TRIAL_URL_SETTING, None):
        return Database(url)
    if not is_single_process(spark):
        raise RuntimeError(
            f"Set {TRIAL_URL_SETTING} to a database that all executors can reach"
        )
    # Derby would otherwise leave a log file in the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    return Database(f"jdbc:derby:memory:trial{uuid.uuid4().hex};create=true")
