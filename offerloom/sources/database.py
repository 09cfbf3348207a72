"""Parallel access to relational databases through Spark's JDBC data source."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from configparser import ConfigParser
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from offerloom.session import is_local

CONFIG_SETTING = "spark.offerloom.database.config"
ROWS_PER_BATCH = 1024

# Surrogate key column, used when the database cannot index the primary key.
KEY_DIGEST = "key_digest"

DEFAULT_TABLES = {
    "offers": "crawl_offer",
    "keys": "crawl_key",
    "catalog": "catalog_offers",
    "identifiers": "catalog_identifiers",
    "records": "uncertain_offers",
    "dictionaries": "offer_dictionaries",
}

# SQL templates that convert sentence or dictionary text to a probabilistic database's native types.
NATIVE_VALUE_TEMPLATES = {"sentence": "bdd({})", "dictionary": "dictionary({})"}
TEXT_VALUE_TEMPLATES = {
    "sentence": "CAST({} AS CLOB)",
    "dictionary": "CAST({} AS CLOB)",
}

# Suppress Derby's log file in the working directory, and prevent escalation to table locks,
# which would block parallel writers.
_EMBEDDED_PROPERTIES = {
    "derby.stream.error.method": "java.io.OutputStream.nullOutputStream",
    "derby.locks.escalationThreshold": str(2**31 - 1),
}


@dataclass(frozen=True)
class Database:
    """A JDBC export target. ``tables`` maps logical table names to physical ones."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    tables: Mapping[str, str] = field(default_factory=DEFAULT_TABLES.copy)
    value_sql: Mapping[str, str] = field(default_factory=NATIVE_VALUE_TEMPLATES.copy)
    connections: int = 8

    def __post_init__(self) -> None:
        for name in self.tables.values():
            if not re.fullmatch(r"([A-Za-z_]\w*\.)?[A-Za-z_]\w*", name):
                raise ValueError(f"not a table name: {name!r}")

    @classmethod
    def from_file(cls, path: str) -> Database:
        """Load settings from an INI file with ``database``, ``tables`` and ``values`` sections.

        ``database`` contains a JDBC ``url``, the number of ``connections`` and any connection
        properties. A ``postgresql`` section with ``host`` and ``database`` can be used instead.
        """
        config = ConfigParser(interpolation=None)
        config.optionxform = str
        config.read_dict({"tables": DEFAULT_TABLES, "values": NATIVE_VALUE_TEMPLATES})
        with open(path, encoding="utf-8") as file:
            config.read_file(file)
        if config.has_option("database", "url"):
            properties = dict(config["database"])
            url = properties.pop("url")
        elif config.has_section("postgresql"):
            properties = dict(config["postgresql"])
            address = f"{properties.pop('host')}:{properties.pop('port', '5432')}"
            url = f"jdbc:postgresql://{address}/{properties.pop('database')}"
        else:
            raise ValueError(
                f"{path} needs a [database] section with a url, or [postgresql]"
            )
        connections = int(properties.pop("connections", cls.connections))
        return cls(
            url, properties, dict(config["tables"]), dict(config["values"]), connections
        )

    @classmethod
    def embedded(cls, spark: SparkSession, name: str = "offerloom") -> Database:
        """Return an in-memory Derby database in the local JVM, for testing without a server."""
        if not is_local(spark):
            raise RuntimeError(
                f"executors cannot share an embedded database: set {CONFIG_SETTING}"
            )
        for key, value in _EMBEDDED_PROPERTIES.items():
            spark.sparkContext._jvm.java.lang.System.setProperty(key, value)
        return cls(
            f"jdbc:derby:memory:{name};create=true", value_sql=TEXT_VALUE_TEMPLATES
        )

    @classmethod
    def configured(cls, spark: SparkSession) -> Database:
        """Load the INI file named by ``CONFIG_SETTING``, falling back to an embedded database."""
        path = spark.conf.get(CONFIG_SETTING, None)
        return cls.from_file(path) if path else cls.embedded(spark)

    def write(self, df: DataFrame, table: str) -> None:
        """Create or overwrite a table using batched inserts over parallel connections."""
        writer = df.repartition(self.connections).write.option(
            "batchsize", ROWS_PER_BATCH
        )
        if KEY_DIGEST in df.columns:
            writer = writer.option(
                "createTableColumnTypes", f"{KEY_DIGEST} VARCHAR(64)"
            )
        writer.jdbc(self.url, table, "overwrite", dict(self.properties))

    def read(self, spark: SparkSession, table: str, partition_column: str) -> DataFrame:
        """Read a full table in batches, with one connection per range of an integer column."""
        with self._connection(spark) as connection:
            bounds_query = f'SELECT MIN("{partition_column}"), MAX("{partition_column}") FROM {table}'
            bounds = connection.createStatement().executeQuery(bounds_query)
            bounds.next()
            lower_bound = bounds.getLong(1)
            upper_bound = bounds.getLong(2)
        options = self._read_options()
        return spark.read.jdbc(
            self.url,
            table,
            f'"{partition_column}"',
            lower_bound,
            upper_bound,
            self.connections,
            properties=options,
        ).drop(KEY_DIGEST)

    def has_table(self, spark: SparkSession, table: str) -> bool:
        with self._connection(spark) as connection:
            try:
                connection.createStatement().execute(
                    f"SELECT 1 FROM {table} WHERE 1 = 0"
                )
            except Py4JJavaError:
                return False
            return True

    def can_index(self, data_type: str) -> bool:
        """Return whether a column of this Spark type can be part of an index key."""
        return not (self._is_derby and data_type == "string")

    def rename_statement(self, table: str, new_name: str) -> str:
        """Build the SQL statement that renames a table within its schema."""
        unqualified_name = new_name.rpartition(".")[2]
        if self._is_derby:
            return f"RENAME TABLE {table} TO {unqualified_name}"
        return f"ALTER TABLE {table} RENAME TO {unqualified_name}"

    def execute(self, spark: SparkSession, statements: list[str]) -> None:
        """Run statements in one transaction."""
        with self._connection(spark) as connection:
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _read_options(self) -> dict[str, str]:
        # Disable predicate pushdown for Derby: it stores strings as CLOBs, which it cannot compare.
        pushdown_enabled = str(not self._is_derby).lower()
        defaults = {
            "pushDownPredicate": pushdown_enabled,
            "fetchsize": str(ROWS_PER_BATCH),
        }
        return defaults | dict(self.properties)

    @contextmanager
    def _connection(self, spark: SparkSession) -> Iterator:
        java = spark.sparkContext._jvm.java
        properties = java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
        finally:
            connection.rollback()
            connection.close()
