"""Bulk loading of the serving tables into a relational database over JDBC."""

import logging
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfprice.storage import qualify_path

log = logging.getLogger(__name__)

PRIMARY_KEY = "primary_key"

_SETTINGS_PREFIX = "spark.shelfprice.jdbc."
URL_SETTING = f"{_SETTINGS_PREFIX}url"

_MAX_LOAD_ATTEMPTS = 3
_JDBC_BATCH_SIZE = 10_000
# Referential actions, indexed by their JDBC UPDATE_RULE / DELETE_RULE code.
_FOREIGN_KEY_ACTIONS = ("CASCADE", "RESTRICT", "SET NULL", "NO ACTION", "SET DEFAULT")


class Index(NamedTuple):
    """An index definition, or a primary key if `name` is `PRIMARY_KEY`. All identifiers are lowercase."""

    table: str
    name: str
    columns: tuple[str, ...]
    is_unique: bool = False


class Database:
    """A database reachable from every executor at `url`. `options` (e.g. user) are passed to Spark's JDBC source."""

    def __init__(
        self, spark: SparkSession, url: str, connections: int = 16, **options: str
    ):
        self.spark = spark
        self.url = url
        self.connections = connections
        self.options = options

    @classmethod
    def configured(cls, spark: SparkSession) -> "Database":
        """Return the database configured by the session's `URL_SETTING`.

        Other settings under `spark.shelfprice.jdbc.`, such as user and password, are passed as options.
        """
        options = {
            name.removeprefix(_SETTINGS_PREFIX): spark.conf.get(name)
            for name in spark.conf.getAll
            if name.startswith(_SETTINGS_PREFIX)
        }
        if "url" not in options:
            raise ValueError(f"Set {URL_SETTING} to the JDBC URL of the database.")
        return cls(spark, **options)

    @classmethod
    def embedded(cls, spark: SparkSession, folder: str) -> "Database":
        """Return an embedded Derby database in `folder`. It needs no server, but only this process can access it."""
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(
                f"Executors cannot reach an embedded database. Set {URL_SETTING}."
            )
        path = qualify_path(spark, folder).removeprefix("file:")
        spark._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.file", f"{path}.log"
        )
        return cls(
            spark,
            f"jdbc:derby:{path};create=true",
            connections=spark.sparkContext.defaultParallelism,
        )

    def replace(
        self, tables: Mapping[str, DataFrame], indexes: Sequence[Index] = ()
    ) -> None:
        """Atomically replace the contents of the given tables, creating any that do not exist.

        Executors load staging tables in parallel. A single transaction then promotes the data, matching columns
        by name, and creates any missing `indexes`. Readers never see a partial load, and existing tables
        keep their indexes and grants. Foreign keys between the tables are not enforced during the load: they
        are recreated as NOT VALID on PostgreSQL, and dropped permanently on Derby, which lacks that option.
        """
        staging_tables = {
            name: f"{name}_load_{uuid.uuid4().hex[:8]}" for name in tables
        }
        try:
            for name, df in tables.items():
                indexed_cols = {
                    column
                    for index in indexes
                    if index.table == name
                    for column in index.columns
                }
                self._stage(df, staging_tables[name], indexed_cols)
            self._transact(
                [*self._takeover(staging_tables), *self._missing_indexes(indexes)]
            )
        finally:
            self._transact(
                [
                    f"DROP TABLE {staging_table}"
                    for staging_table in staging_tables.values()
                    if self.has_table(staging_table)
                ]
            )

    def read(self, table: str, split_by: str | None = None) -> DataFrame:
        """Read a table, in parallel if `split_by` names an integer partition column."""
        reader = self.spark.read.format("jdbc").options(
            url=self.url,
            fetchsize=_JDBC_BATCH_SIZE,
            # Derby stores unbounded strings as CLOBs, which do not support comparisons.
            pushDownPredicate=not self._is_derby,
            **self.options,
        )
        if split_by is not None:
            column = self.columns(table).get(split_by, split_by)
            bounds_query = f"(SELECT MIN({column}) AS low, MAX({column}) AS high FROM {table}) bounds"
            lower_bound, upper_bound = reader.load(dbtable=bounds_query).first()
            if lower_bound is not None:
                reader.options(
                    partitionColumn=split_by,
                    lowerBound=lower_bound,
                    upperBound=upper_bound,
                )
        df = reader.load(dbtable=table, numPartitions=self.connections)
        return df.toDF(*map(str.lower, df.columns))

    def has_table(self, table: str) -> bool:
        """Return whether `table` exists in the database catalog."""
        return bool(self.columns(table))

    def columns(self, table: str) -> dict[str, str]:
        """Map a table's lowercase column names to their quoted SQL identifiers."""
        column_rows = self._catalog(
            "getColumns", table, [None], "TABLE_NAME", "COLUMN_NAME"
        )
        # JDBC treats the table name as a LIKE pattern, where an underscore matches any character.
        return {
            column.lower(): f'"{column}"'
            for table_name, column in column_rows
            if table_name.lower() == table.lower()
        }

    def indexes(self, table: str) -> list[Index]:
        """Return a table's primary key and secondary indexes from the database catalog."""
        pk_rows = self._catalog("getPrimaryKeys", table, [], "KEY_SEQ", "COLUMN_NAME")
        pk_cols = tuple(column.lower() for _, column in sorted(pk_rows))
        fields = "INDEX_NAME", "NON_UNIQUE", "ORDINAL_POSITION", "COLUMN_NAME"
        cols_by_index = defaultdict(tuple)
        for name, non_unique, _, column in sorted(
            self._catalog("getIndexInfo", table, [False, True], *fields)
        ):
            cols_by_index[name.lower(), not non_unique] += (column.lower(),)
        all_indexes = [
            Index(table, name, cols, is_unique)
            for (name, is_unique), cols in cols_by_index.items()
        ]
        primary = [Index(table, PRIMARY_KEY, pk_cols, True)] if pk_cols else []
        return primary + [
            index
            for index in all_indexes
            if not (index.is_unique and index.columns == pk_cols)
        ]

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _stage(self, df: DataFrame, table: str, indexed_cols: set[str]) -> None:
        """Load a staging table and verify its row count, since a task retried after committing inserts duplicates."""
        expected_count = df.count()
        writer = df.write.format("jdbc").options(
            url=self.url, batchsize=_JDBC_BATCH_SIZE, **self.options
        )
        if self._is_derby and (
            string_cols := [
                name
                for name, dtype in df.dtypes
                if name in indexed_cols and dtype == "string"
            ]
        ):
            # Derby cannot index a CLOB, so use its maximum-length VARCHAR.
            writer.option(
                "createTableColumnTypes",
                ", ".join(f"{name} VARCHAR(32672)" for name in string_cols),
            )
        for _ in range(_MAX_LOAD_ATTEMPTS):
            writer.save(mode="append", dbtable=table, numPartitions=self.connections)
            if (
                self.read(f"(SELECT COUNT(*) AS total FROM {table}) counted").first()[0]
                == expected_count
            ):
                return
            self._transact([f"TRUNCATE TABLE {table}"])
        raise RuntimeError(
            f"{table} does not hold the {expected_count} rows that were written to it."
        )

    def _takeover(self, staging_tables: Mapping[str, str]) -> list[str]:
        """Return the statements that promote staged data. If a target does not exist, its staging table is renamed."""
        existing_tables = [name for name in staging_tables if self.has_table(name)]
        foreign_keys = {
            (name, fk_name): definition
            for name in existing_tables
            for fk_name, definition in self._foreign_keys(name, existing_tables).items()
        }
        statements = [
            f'ALTER TABLE {name} DROP CONSTRAINT "{fk_name}"'
            for name, fk_name in foreign_keys
        ]
        rename_template = (
            "RENAME TABLE {} TO {}" if self._is_derby else "ALTER TABLE {} RENAME TO {}"
        )
        for name, staging_table in staging_tables.items():
            if name in existing_tables:
                source_cols, target_cols = self.columns(staging_table), self.columns(
                    name
                )
                insert_list = ", ".join(
                    target_cols.get(column, column) for column in source_cols
                )
                select_list = ", ".join(source_cols.values())
                statements += [
                    f"DELETE FROM {name}",
                    f"INSERT INTO {name} ({insert_list}) SELECT {select_list} FROM {staging_table}",
                ]
            else:
                statements.append(rename_template.format(staging_table, name))
        for (name, fk_name), definition in foreign_keys.items():
            if self._is_derby:
                log.warning(
                    "Dropping the foreign key %s of %s, which would refuse rows without a match.",
                    fk_name,
                    name,
                )
            else:
                statements.append(
                    f'ALTER TABLE {name} ADD CONSTRAINT "{fk_name}" {definition} NOT VALID'
                )
        return statements

    def _foreign_keys(self, table: str, ref_tables: Sequence[str]) -> dict[str, str]:
        """Map constraint names to definitions for the foreign keys of `table` that reference one of `ref_tables`."""
        fields = (
            "FK_NAME",
            "PKTABLE_NAME",
            "UPDATE_RULE",
            "DELETE_RULE",
            "KEY_SEQ",
            "FKCOLUMN_NAME",
            "PKCOLUMN_NAME",
        )
        pairs_by_constraint = defaultdict(list)
        definitions = {}
        for *constraint, _, fk_sql, pk_sql in sorted(
            self._catalog("getImportedKeys", table, [], *fields)
        ):
            pairs_by_constraint[tuple(constraint)].append(
                (f'"{fk_sql}"', f'"{pk_sql}"')
            )
        for (
            name,
            ref_table,
            on_update,
            on_delete,
        ), column_pairs in pairs_by_constraint.items():
            if ref_table.lower() in ref_tables:
                fk_sql, pk_sql = map(", ".join, zip(*column_pairs))
                actions = f"ON UPDATE {_FOREIGN_KEY_ACTIONS[on_update]} ON DELETE {_FOREIGN_KEY_ACTIONS[on_delete]}"
                definitions[name] = (
                    f"FOREIGN KEY ({fk_sql}) REFERENCES {ref_table.lower()} ({pk_sql}) {actions}"
                )
        return definitions

    def _missing_indexes(self, indexes: Sequence[Index]) -> list[str]:
        """Return the DDL statements that create any missing `indexes`, including those on tables not yet created."""
        statements = []
        for table, name, columns, is_unique in indexes:
            existing_cols = self.columns(table)
            if existing_cols and any(
                index.name == name for index in self.indexes(table)
            ):
                continue
            quoted_cols = [
                existing_cols.get(column, f'"{column}"') for column in columns
            ]
            if name == PRIMARY_KEY:
                statements += [
                    f"ALTER TABLE {table} ALTER COLUMN {column} SET NOT NULL"
                    for column in quoted_cols
                ]
                statements.append(
                    f"ALTER TABLE {table} ADD PRIMARY KEY ({', '.join(quoted_cols)})"
                )
            else:
                statements.append(
                    f"CREATE {'UNIQUE ' * is_unique}INDEX {name} ON {table} ({', '.join(quoted_cols)})"
                )
        return statements

    def _catalog(
        self, method_name: str, table: str, args: Sequence, *fields: str
    ) -> list[tuple]:
        """Call a JDBC `DatabaseMetaData` method for a table in the current schema and return `fields` from each row."""
        with self._connection() as connection:
            metadata = connection.getMetaData()
            stored_name = (
                table.upper()
                if metadata.storesUpperCaseIdentifiers()
                else table.lower()
            )
            result_set = getattr(metadata, method_name)(
                None, connection.getSchema(), stored_name, *args
            )
            rows = []
            while result_set.next():
                rows.append(tuple(result_set.getObject(field) for field in fields))
            return rows

    def _transact(self, statements: Iterable[str]) -> None:
        """Execute SQL statements in a single transaction."""
        with self._connection() as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()

    @contextmanager
    def _connection(self) -> Iterator:
        """Open a JDBC connection that rolls back uncommitted changes and closes on exit."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self.options)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
        finally:
            connection.rollback()
            connection.close()
