"""JDBC warehouse sink. The caller supplies the URL, credentials and driver class."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, ExitStack, closing, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.schemas import WarehouseColumn, WarehouseTable
from shelfline.session import is_local_mode, new_id, get_shared_dir
from shelfline.sinks.warehouse import checked_name, staged_rows
from shelfline.storage import Storage

# Connection properties that are meant for Spark's JDBC source and not for the database.
SPARK_OPTIONS = ("driver", "batchsize", "numpartitions", "isolationlevel", "fetchsize")
DEFAULT_OPTIONS = {"batchsize": "10000", "fetchsize": "10000", "numPartitions": "16"}

# Maps java.sql.Types codes to the type names used by the warehouse tables.
SQL_TYPES = {
    4: "INTEGER",
    5: "SMALLINT",
    6: "FLOAT",
    8: "FLOAT",
    12: "VARCHAR({})",
    93: "TIMESTAMP",
}

TRIAL_SETTINGS_PREFIX = "spark.shelfline.jdbc."
ROW_NUMBER_COLUMN = "load_row"
LOAD_LOG = WarehouseTable(
    "load_log",
    "log",
    (
        WarehouseColumn("table_name", "VARCHAR", 128),
        WarehouseColumn("load_id", "VARCHAR", 128),
    ),
)


def sink_jdbc_append(
    df: DataFrame, url: str, table: str, properties: Mapping[str, str]
) -> None:
    """Append rows by column name in batches, with one connection and transaction per task.

    `numPartitions` (default 16) limits the number of connections. A task retried after its
    transaction has committed inserts duplicate rows; `JdbcWarehouse` guards against this.
    """
    df.write.jdbc(url, table, "append", {**DEFAULT_OPTIONS, **properties})


class JdbcWarehouse:
    """A database schema accessed over JDBC. Appends are atomic, even if executors are lost.

    Tasks insert numbered rows into a staging table. A single transaction then deduplicates them,
    inserts them into the target table and records the load id, if any, in the `load_log` table.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        schema: str,
        properties: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.url = url
        self.schema = checked_name(schema)
        self.properties = dict(properties or {})

    def create_schema(self) -> None:
        with self._database() as database:
            if not database.has_schema(self.schema):
                database.execute(f"CREATE SCHEMA {database.quote(self.schema)}")

    def create_table(self, table: WarehouseTable, reset: bool = False) -> None:
        with self._database() as database:
            exists = database.has_table(self.schema, table.name)
            if exists and reset:
                database.execute(
                    f"DROP TABLE {database.quote(self.schema, table.name)}"
                )
            if not exists or reset:
                self._create(database, table)
                if database.has_table(self.schema, LOAD_LOG.name):
                    database.execute(
                        f"DELETE FROM {self._log_entries(database, table)}"
                    )
            if not database.has_table(self.schema, LOAD_LOG.name):
                self._create(database, LOAD_LOG)

    def table_names(self) -> list[str]:
        with self._database() as database:
            return database.tables(self.schema)

    def scratch(self) -> AbstractContextManager[str]:
        shared_dir = get_shared_dir(self.spark)
        return Storage(self.spark, shared_dir).scratch(shared_dir, "load")

    def append(
        self, table: WarehouseTable, df: DataFrame, load_id: str | None = None
    ) -> None:
        if not self._has_load(table, load_id):
            with self._written(table, df) as folder:
                self.adopt(table, folder, load_id)

    def adopt(
        self, table: WarehouseTable, folder: str, load_id: str | None = None
    ) -> None:
        if self._has_load(table, load_id):
            return
        with self._staging(
            table, folder
        ) as staging_table, self._database() as database:
            self._insert(database, table, staging_table)
            if load_id:
                log_table = database.quote(self.schema, LOAD_LOG.name)
                log_values = f"'{checked_name(table.name)}', '{checked_name(load_id)}'"
                database.execute(f"INSERT INTO {log_table} VALUES ({log_values})")

    def amend(
        self, table: WarehouseTable, deletes_df: DataFrame, inserts_df: DataFrame
    ) -> None:
        with ExitStack() as stack:
            folders = [
                stack.enter_context(self._written(table, df))
                for df in (deletes_df, inserts_df)
            ]
            deletes_table, inserts_table = (
                stack.enter_context(self._staging(table, f)) for f in folders
            )
            with self._database() as database:
                self._delete(database, table, deletes_table)
                self._insert(database, table, inserts_table)

    def widen(self, table: WarehouseTable, widths: Mapping[str, int]) -> None:
        with self._database() as database:
            for column, width in widths.items():
                database.execute(
                    f"ALTER TABLE {database.quote(self.schema, table.name)} "
                    f"ALTER COLUMN {database.quote(column)} SET DATA TYPE VARCHAR({width:d})"
                )

    def read(self, table: WarehouseTable, num_partitions: int = 8) -> DataFrame:
        """Read the table in parallel, split into `num_partitions` by the seconds of `createdat`.

        One additional partition reads the rows where `createdat` is null.
        """
        with self._database() as database:
            table_name = database.quote(self.schema, table.name)
            timestamp_col = database.quote("createdat")
        second_expr = f"{{fn SECOND({timestamp_col})}}"
        bounds = [60 * index // num_partitions for index in range(num_partitions + 1)]
        predicates = [
            f"{second_expr} >= {low} AND {second_expr} < {high}"
            for low, high in zip(bounds, bounds[1:])
        ]
        options = {**DEFAULT_OPTIONS, **self.properties, "preferTimestampNTZ": "true"}
        df = self.spark.read.jdbc(
            self.url,
            table_name,
            predicates=[*predicates, f"{timestamp_col} IS NULL"],
            properties=options,
        )
        return df.select(
            *(F.col(c.name).cast(c.spark_type).alias(c.name) for c in table.columns)
        )

    def describe(self, table: WarehouseTable) -> list[tuple[str, str]]:
        with self._database() as database:
            return database.columns(self.schema, table.name)

    def _staging_properties(
        self, table: WarehouseTable, name_mapping: Mapping[str, str]
    ) -> dict[str, str]:
        # Derby accepts null strings from Spark only in the default, unbounded column type.
        varchar_defs = [
            f"{name_mapping[c.name]} {c.sql_type}" for c in table.columns if c.width
        ]
        if self.url.startswith("jdbc:derby:") or not varchar_defs:
            return self.properties
        return {**self.properties, "createTableColumnTypes": ", ".join(varchar_defs)}

    @contextmanager
    def _written(self, table: WarehouseTable, df: DataFrame) -> Iterator[str]:
        with self.scratch() as folder:
            typed_cols = (
                F.col(c.name).cast(c.spark_type).alias(c.name) for c in table.columns
            )
            df.select(*typed_cols).write.parquet(folder)
            yield folder

    @contextmanager
    def _staging(self, table: WarehouseTable, folder: str) -> Iterator[str]:
        """Load `folder` into a staging table, yield its quoted name and drop it on exit."""
        with self._database() as database:
            staging_name = f"staging_{new_id()}"
            staging_table = database.quote(self.schema, staging_name)
            name_mapping = {
                name: database.fold(name)
                for name in (*table.column_names, ROW_NUMBER_COLUMN)
            }
        # Rows are read directly from files, so a retried task generates the same row numbers.
        df = staged_rows(self.spark, table, folder)
        numbered_df = df.withColumn(ROW_NUMBER_COLUMN, F.monotonically_increasing_id())
        try:
            properties = self._staging_properties(table, name_mapping)
            sink_jdbc_append(
                numbered_df.withColumnsRenamed(name_mapping),
                self.url,
                staging_table,
                properties,
            )
            yield staging_table
        finally:
            with self._database() as database:
                if database.has_table(self.schema, staging_name):
                    database.execute(f"DROP TABLE {staging_table}")

    def _insert(
        self, database: _Database, table: WarehouseTable, staging_table: str
    ) -> None:
        target = database.quote(self.schema, table.name)
        column_list = ", ".join(map(database.quote, table.column_names))
        dedup_query = self._distinct_rows(database, table, staging_table)
        database.execute(
            f"INSERT INTO {target} ({column_list}) SELECT {column_list} FROM ({dedup_query}) s"
        )

    def _delete(
        self, database: _Database, table: WarehouseTable, staging_table: str
    ) -> None:
        target = database.quote(self.schema, table.name)

        def build_null_safe_eq(column: WarehouseColumn) -> str:
            left, right = (
                f"{side}.{database.quote(column.name)}" for side in (target, "s")
            )
            if column.width:
                # Plain equality allows a hash join, but some databases ignore trailing spaces in it.
                same_length = (
                    f"COALESCE(LENGTH({left}), -1) = COALESCE(LENGTH({right}), -1)"
                )
                return f"COALESCE({left}, '') = COALESCE({right}, '') AND {same_length}"
            left_value = (
                f"CAST({left} AS REAL)" if column.base_type == "FLOAT" else left
            )
            return f"({left_value} = {right} OR {left} IS NULL AND {right} IS NULL)"

        dedup_query = self._distinct_rows(database, table, staging_table)
        match_query = f"SELECT 1 FROM ({dedup_query}) s WHERE {' AND '.join(map(build_null_safe_eq, table.columns))}"
        database.execute(f"DELETE FROM {target} WHERE EXISTS ({match_query})")

    @staticmethod
    def _distinct_rows(
        database: _Database, table: WarehouseTable, staging_table: str
    ) -> str:
        quoted_names = {column: database.quote(column.name) for column in table.columns}
        select_list = ", ".join(
            f"CAST({name} AS {column.sql_type}) AS {name}" if column.width else name
            for column, name in quoted_names.items()
        )
        return f"SELECT DISTINCT {database.quote(ROW_NUMBER_COLUMN)}, {select_list} FROM {staging_table}"

    def _create(self, database: _Database, table: WarehouseTable) -> None:
        column_defs = ", ".join(
            f"{database.quote(c.name)} {c.sql_type}" for c in table.columns
        )
        database.execute(
            f"CREATE TABLE {database.quote(self.schema, table.name)} ({column_defs})"
        )

    def _log_entries(self, database: _Database, table: WarehouseTable) -> str:
        log_table = database.quote(self.schema, LOAD_LOG.name)
        return f"{log_table} WHERE {database.quote('table_name')} = '{checked_name(table.name)}'"

    def _has_load(self, table: WarehouseTable, load_id: str | None) -> bool:
        if not load_id:
            return False
        with self._database() as database:
            load_predicate = f"{database.quote('load_id')} = '{checked_name(load_id)}'"
            log_entries_sql = self._log_entries(database, table)
            return database.finds(
                f"SELECT 1 FROM {log_entries_sql} AND {load_predicate}"
            )

    @contextmanager
    def _database(self) -> Iterator[_Database]:
        """Open a transaction that commits on success and rolls back on error."""
        java = self.spark.sparkContext._jvm.java
        java_properties = java.util.Properties()
        for key, value in self.properties.items():
            if key.lower() not in SPARK_OPTIONS:
                java_properties.setProperty(key, value)
        if "driver" in self.properties:
            # Classes from `--jars` are visible only to the thread's context class loader.
            class_loader = java.lang.Thread.currentThread().getContextClassLoader()
            jdbc_driver = class_loader.loadClass(
                self.properties["driver"]
            ).newInstance()
            connection = jdbc_driver.connect(self.url, java_properties)
        else:
            connection = java.sql.DriverManager.getConnection(self.url, java_properties)
        with closing(connection):
            connection.setAutoCommit(False)
            try:
                yield _Database(connection)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise


def get_trial_warehouse(spark: SparkSession, schema: str) -> JdbcWarehouse:
    """Return a warehouse for `schema`, configured by the `spark.shelfline.jdbc.*` settings.

    `url` is the JDBC URL and the other settings are connection properties. Without a URL, local
    mode falls back to a new embedded Derby database that is not visible to other processes.
    """
    settings = {
        key.removeprefix(TRIAL_SETTINGS_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(TRIAL_SETTINGS_PREFIX)
    }
    if "url" in settings:
        return JdbcWarehouse(spark, settings.pop("url"), schema, settings)
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {TRIAL_SETTINGS_PREFIX}url to a database that all executors can reach"
        )
    java_system = spark.sparkContext._jvm.java.lang.System
    if java_system.getProperty("derby.stream.error.file") is None:
        java_system.setProperty("derby.stream.error.field", "java.lang.System.err")
    url = f"jdbc:derby:memory:{checked_name(schema)};create=true"
    return JdbcWarehouse(
        spark, url, schema, {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    )


class _Database:
    """Runs statements and catalog lookups on a JDBC connection, normalizing identifier case."""

    def __init__(self, connection):
        self._connection = connection
        self._catalog = connection.getMetaData()
        self._quote = self._catalog.getIdentifierQuoteString().strip()
        self._upper = self._catalog.storesUpperCaseIdentifiers()

    def fold(self, name: str) -> str:
        return checked_name(name).upper() if self._upper else checked_name(name).lower()

    def quote(self, *names: str) -> str:
        return ".".join(
            f"{self._quote}{self.fold(name)}{self._quote}" for name in names
        )

    def execute(self, sql: str) -> None:
        with closing(self._connection.createStatement()) as statement:
            statement.executeUpdate(sql)

    def finds(self, sql: str) -> bool:
        with closing(self._connection.createStatement()) as statement:
            return statement.executeQuery(sql).next()

    def has_schema(self, schema: str) -> bool:
        schemas = self._rows(self._catalog.getSchemas(), "TABLE_SCHEM")
        return (self.fold(schema),) in schemas

    def has_table(self, schema: str, table: str) -> bool:
        key = (self.fold(schema), self.fold(table))
        return key in self._rows(
            self._catalog.getTables(None, *key, None), "TABLE_SCHEM", "TABLE_NAME"
        )

    def tables(self, schema: str) -> list[str]:
        result_set = self._catalog.getTables(None, self.fold(schema), "%", None)
        rows = self._rows(result_set, "TABLE_SCHEM", "TABLE_NAME")
        return sorted(
            name.lower()
            for table_schema, name in rows
            if table_schema == self.fold(schema)
        )

    def columns(self, schema: str, table: str) -> list[tuple[str, str]]:
        result_set = self._catalog.getColumns(
            None, self.fold(schema), self.fold(table), None
        )
        rows = self._rows(
            result_set, "COLUMN_NAME", "DATA_TYPE", "TYPE_NAME", "COLUMN_SIZE"
        )
        return [
            (name.lower(), SQL_TYPES.get(int(type_code), type_name).format(size))
            for name, type_code, type_name, size in rows
        ]

    @staticmethod
    def _rows(result_set, *columns: str) -> list[tuple[str, ...]]:
        rows = []
        with closing(result_set):
            while result_set.next():
                rows.append(tuple(result_set.getString(column) for column in columns))
        return rows
