"""JDBC access to the relational database that serves the dashboards."""

import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INSERT_BATCH_ROWS = 1_000


@dataclass(frozen=True)
class Database:
    """Connection settings. `properties` (user, password, etc.) are passed unchanged to Spark's JDBC source."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    def replace(self, table: str, df: DataFrame) -> None:
        """Recreate the table and load it from the executors, with one transaction per partition."""
        writer = df.write.options(
            batchsize=INSERT_BATCH_ROWS, numPartitions=self.max_connections
        )
        writer.jdbc(self.url, table, mode="overwrite", properties=dict(self.properties))

    @contextmanager
    def replacing(
        self, spark: SparkSession, tables: Collection[str]
    ) -> Iterator[dict[str, str]]:
        """Yield a staging table name for each target table, and swap the staging tables in when the block exits.

        If the block fails, the target tables are unchanged. The swap is atomic on databases with transactional DDL,
        such as PostgreSQL. On others, the tables are swapped in quick succession.
        """
        staging_tables = {table: f"{table}_{uuid.uuid4().hex[:12]}" for table in tables}
        try:
            yield staging_tables
            self._drop(spark, tables, successors=staging_tables)
        except BaseException:
            self._drop(spark, staging_tables.values(), successors={})
            raise

    def _dialect(self, spark: SparkSession):
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _drop(
        self,
        spark: SparkSession,
        tables: Collection[str],
        successors: Mapping[str, str],
    ) -> None:
        """In one transaction, drop `tables` if they exist and rename their `successors` to replace them."""
        sql = spark._jvm.org.apache.spark.sql
        properties = spark._jvm.PythonUtils.toScalaMap(dict(self.properties))
        jdbc = sql.execution.datasources.jdbc
        dialect = self._dialect(spark)
        table_options = [
            jdbc.JdbcOptionsInWrite(self.url, table, properties) for table in tables
        ]
        with closing(
            dialect.createConnectionFactory(table_options[0]).apply(-1)
        ) as connection:
            # Spark leaves identifiers unquoted when creating tables but quotes them when renaming.
            normalise_case = (
                str.upper
                if connection.getMetaData().storesUpperCaseIdentifiers()
                else str
            )
            statements = [
                f"DROP TABLE {opts.table()}"
                for opts in table_options
                if jdbc.JdbcUtils.tableExists(connection, opts)
            ]
            empty_namespace = spark.sparkContext._gateway.new_array(
                spark._jvm.String, 0
            )
            for table, staging_table in successors.items():
                identifiers = [
                    sql.connector.catalog.Identifier.of(
                        empty_namespace, normalise_case(name)
                    )
                    for name in (staging_table, table)
                ]
                statements.append(dialect.renameTable(*identifiers))
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            finally:
                connection.rollback()

    def read(
        self, spark: SparkSession, table: str, predicates: Sequence[str] | None = None
    ) -> DataFrame:
        """Read a table, with one partition per SQL condition in `predicates`.

        Predicate pushdown is off by default, since a database may ignore case or trailing spaces in string comparisons.
        """
        defaults = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            "pushDownPredicate": "false",
        }
        properties = defaults | dict(self.properties)
        return spark.read.jdbc(
            self.url,
            table,
            predicates=list(predicates) if predicates else None,
            properties=properties,
        )

    def count(self, spark: SparkSession, table: str) -> int:
        """Count a table's rows in the database to avoid transferring them to Spark."""
        return int(
            self.read(
                spark, f"(SELECT COUNT(*) AS row_count FROM {table}) counted"
            ).first()[0]
        )

    def slices(self, spark: SparkSession, table: str, key: str) -> list[str]:
        """Build predicates that partition a table evenly across connections by the last two characters of a string key.

        Suffixes are grouped in the database and the last predicate is a catch-all, so each row matches exactly one
        predicate regardless of collation. Only alphanumeric suffixes are listed explicitly.
        """
        quoted_key = self._dialect(spark).quoteIdentifier(key)
        last_two_chars = (
            f"CAST(SUBSTR({quoted_key}, LENGTH({quoted_key}) - 1, 2) AS CHAR(2))"
        )
        suffix_expr = (
            f"CASE WHEN LENGTH({quoted_key}) > 1 THEN {last_two_chars} ELSE '--' END"
        )
        query = f"(SELECT ending, COUNT(*) AS n FROM (SELECT {suffix_expr} AS ending FROM {table}) e GROUP BY ending) sizes"
        suffix_counts = (
            self.read(spark, query)
            .toDF("ending", "size")
            .filter(F.col("ending").rlike(r"\A[0-9A-Za-z]{2}\z"))
        )
        partitions = [[] for _ in range(self.max_connections)]
        partition_sizes = [0] * self.max_connections
        for suffix, row_count in sorted(
            suffix_counts.collect(), key=lambda row: -row["size"]
        ):
            smallest_index = partition_sizes.index(min(partition_sizes))
            partitions[smallest_index].append(f"'{suffix}'")
            partition_sizes[smallest_index] += row_count
        in_lists = [", ".join(suffixes) for suffixes in partitions[:-1] if suffixes]
        if not in_lists:
            return []
        return [
            *[f"{suffix_expr} IN ({values})" for values in in_lists],
            f"{suffix_expr} NOT IN ({', '.join(in_lists)})",
        ]
