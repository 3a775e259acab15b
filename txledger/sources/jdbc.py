"""A ledger held in a relational table, updated by a staged, once-only merge.

Executors write a batch's totals into a staging table with Spark's JDBC writer
(one insert batch per partition, every row). The driver then checks the staged
row count against the batch's and, in one database transaction, records
(stream, batch) in a marker table, increments matching ledger rows and inserts
the keys that match none. A replayed batch finds its marker and changes
nothing. The merge is plain SQL (UPDATE ... WHERE EXISTS, then
INSERT ... WHERE NOT EXISTS), which databases without MERGE also run.

Spark's JDBC writer sends a null string with the CLOB type on some databases,
which a VARCHAR column refuses; staged rows therefore carry '' plus a null
flag per text column, and the merge turns flagged values back into NULL.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txledger.operators.totals import checked_ledger_rows
from txledger.schemas import CENTS, LEDGER_COLUMNS

_TEXT = ("costumer", "account", "city")


def _q(name: str) -> str:
    return f'"{name}"'


def private_database_url(name: str | None = None) -> str:
    """An embedded in-memory database visible to this Spark process only
    (driver and local executors share one JVM)."""
    return f"jdbc:derby:memory:{name or 'ledger_' + uuid.uuid4().hex[:12]};create=true"


LEDGER_URL_SETTING = "spark.txledger.jdbc.url"
DERBY_DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def ledger_database_url(spark: SparkSession) -> str:
    """The ledger database named by the `spark.txledger.jdbc.url` setting.
    Without it, a local-mode session gets a private in-memory database; a
    cluster session must name a database every executor can reach."""
    url = spark.conf.get(LEDGER_URL_SETTING, None)
    if url:
        return url
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {LEDGER_URL_SETTING} to a database every executor can reach")
    return private_database_url()


class JdbcLedger:
    """Ledger table, marker table and staging table reached over JDBC."""

    def __init__(self, spark: SparkSession, url: str, table: str = "ledger", text_width: int = 1024,
                 driver: str | None = None, properties: dict | None = None, narrow: bool = False):
        """`driver` is the JDBC driver's class, needed where the database's jar
        does not register one for the URL; `properties` go to the driver with
        every connection (user, password). `narrow` declares the old table's limits (15 characters for account
        and costumer, 100 for city, DECIMAL(9,2) values): a batch holding a
        row that does not fit fails before anything is staged."""
        self.spark = spark
        self.url = url
        self.table = table
        self.staging = f"{table}_staging"
        self.markers = f"{table}_batches"
        self.text_width = text_width
        self.driver = driver or (DERBY_DRIVER if url.startswith("jdbc:derby:") else None)
        self.properties = dict(properties or {})
        self.narrow = narrow

    @classmethod
    def from_settings(cls, spark: SparkSession, table: str, **options) -> "JdbcLedger":
        """A ledger in the database that the settings `spark.txledger.jdbc.url`,
        `.driver`, `.user` and `.password` name (all but the URL optional)."""
        setting = lambda name: spark.conf.get(f"spark.txledger.jdbc.{name}", None)
        login = {name: setting(name) for name in ("user", "password") if setting(name) is not None}
        return cls(spark, ledger_database_url(spark), table, driver=setting("driver"), properties=login, **options)

    # -- plumbing -------------------------------------------------------
    def _connect(self):
        jvm = self.spark.sparkContext._jvm
        if self.url.startswith("jdbc:derby:") and jvm.java.lang.System.getProperty("derby.stream.error.file") is None:
            # The embedded database logs to the working folder unless told otherwise.
            log = os.path.join(tempfile.gettempdir(), "txledger-derby.log")
            jvm.java.lang.System.setProperty("derby.stream.error.file", log)
        if self.driver:
            jvm.java.lang.Class.forName(self.driver)
        props = jvm.java.util.Properties()
        for key, value in self.properties.items():
            props.setProperty(key, value)
        return jvm.java.sql.DriverManager.getConnection(self.url, props)

    def _run(self, statements: list[tuple[str, list]], transaction: bool = True) -> list[int]:
        """Run statements, all in one transaction when asked; returns update counts."""
        conn = self._connect()
        counts = []
        try:
            conn.setAutoCommit(not transaction)
            for sql, params in statements:
                stmt = conn.prepareStatement(sql)
                for i, p in enumerate(params, start=1):
                    if isinstance(p, int):
                        stmt.setLong(i, p)
                    else:
                        stmt.setString(i, p)
                counts.append(stmt.executeUpdate())
                stmt.close()
            if transaction:
                conn.commit()
        except Exception:
            if transaction:
                conn.rollback()
            raise
        finally:
            conn.close()
        return counts

    def _scalar(self, sql: str, params: list) -> int:
        conn = self._connect()
        try:
            stmt = conn.prepareStatement(sql)
            for i, p in enumerate(params, start=1):
                stmt.setLong(i, p) if isinstance(p, int) else stmt.setString(i, p)
            rs = stmt.executeQuery()
            rs.next()
            return rs.getLong(1)
        finally:
            conn.close()

    def _options(self, table: str) -> dict:
        driver = {"driver": self.driver} if self.driver else {}
        return {"url": self.url, "dbtable": table, **driver, **self.properties}

    # -- tables ---------------------------------------------------------
    def _existing(self) -> list[str]:
        """Those of the ledger's tables that the database has."""
        conn = self._connect()
        try:
            found = conn.getMetaData().getTables(None, None, "%", None)
            names = set()
            while found.next():
                names.add(found.getString("TABLE_NAME").lower())
        finally:
            conn.close()
        return [t for t in (self.table, self.staging, self.markers) if t.lower() in names]

    def create(self, base: DataFrame | None = None, replace: bool = False) -> "JdbcLedger":
        """Create the ledger, marker and staging tables; load `base` rows as
        they are (nulls and repeated keys kept). Fails on an existing ledger
        and leaves it as it is, unless `replace` is set: then its tables are
        dropped first, and with them the record of applied batches."""
        dropped = [(f"DROP TABLE {t}", []) for t in self._existing()] if replace else []
        short, long, value = (15, 100, "DECIMAL(9,2)") if self.narrow else (self.text_width, self.text_width, "DECIMAL(18,2)")
        ledger_cols = (f'{_q("date")} DATE, {_q("costumer")} VARCHAR({short}), {_q("account")} VARCHAR({short}), '
                       f'{_q("value")} {value}, {_q("count")} BIGINT, {_q("city")} VARCHAR({long})')
        flags = ", ".join(f"{_q(c + '_null')} BOOLEAN" for c in _TEXT)
        self._run([
            *dropped,
            (f"CREATE TABLE {self.table} ({ledger_cols})", []),
            (f"CREATE INDEX {self.table}_key ON {self.table} ({_q('account')}, {_q('date')})", []),
            (f"CREATE TABLE {self.markers} (stream_id VARCHAR(128) NOT NULL, batch_id BIGINT NOT NULL, "
             f"staged_rows BIGINT, PRIMARY KEY (stream_id, batch_id))", []),
            (f"CREATE TABLE {self.staging} ({_q('stream_id')} VARCHAR(128), {_q('batch_id')} BIGINT, {ledger_cols}, {flags})", []),
            (f"CREATE INDEX {self.staging}_key ON {self.staging} ({_q('stream_id')}, {_q('batch_id')}, {_q('account')}, {_q('date')})", []),
        ])
        if base is not None:
            self._stage(base, "base", 0)
            self._run([(self._insert_sql(only_new=False), ["base", 0]), (self._clear_sql(), ["base", 0])])
        return self

    def _stage(self, rows: DataFrame, stream_id: str, batch_id: int) -> None:
        staged = rows.select(
            F.lit(stream_id).alias("stream_id"), F.lit(batch_id).cast("bigint").alias("batch_id"),
            F.col("date").cast("date").alias("date"),
            *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in _TEXT],
            F.col("value").cast(CENTS).alias("value"), F.col("count").cast("bigint").alias("count"),
            *[F.col(c).isNull().alias(f"{c}_null") for c in _TEXT],
        )
        staged.write.format("jdbc").options(**self._options(self.staging)).mode("append").save()

    def _key_match(self, left: str, right: str) -> str:
        parts = [f"{left}.{_q(c)} = {right}.{_q(c)}" for c in ("account", "costumer", "date", "city")]
        # SQL pads the shorter text with blanks before comparing; equal lengths
        # keep 'Marrowgate' and 'Marrowgate ' apart, as everywhere else.
        parts += [f"LENGTH({left}.{_q(c)}) = LENGTH({right}.{_q(c)})" for c in _TEXT]
        parts += [f"{right}.{_q(c + '_null')} = FALSE" for c in _TEXT]
        return " AND ".join(parts)

    def _batch_filter(self, alias: str) -> str:
        return f"{alias}.{_q('stream_id')} = ? AND {alias}.{_q('batch_id')} = ?"

    def _insert_sql(self, only_new: bool) -> str:
        cols = ", ".join(_q(c) for c in LEDGER_COLUMNS)
        picks = []
        for c in LEDGER_COLUMNS:
            picks.append(f"CASE WHEN s.{_q(c + '_null')} THEN NULL ELSE s.{_q(c)} END" if c in _TEXT else f"s.{_q(c)}")
        sql = f"INSERT INTO {self.table} ({cols}) SELECT {', '.join(picks)} FROM {self.staging} s WHERE {self._batch_filter('s')}"
        if only_new:
            sql += f" AND NOT EXISTS (SELECT 1 FROM {self.table} l WHERE {self._key_match('l', 's')})"
        return sql

    def _update_sql(self) -> str:
        t = self.table
        match = f"{self._batch_filter('s')} AND {self._key_match(t, 's')}"
        return (f"UPDATE {t} SET "
                f"{_q('value')} = {_q('value')} + (SELECT s.{_q('value')} FROM {self.staging} s WHERE {match}), "
                f"{_q('count')} = {_q('count')} + (SELECT s.{_q('count')} FROM {self.staging} s WHERE {match}) "
                f"WHERE EXISTS (SELECT 1 FROM {self.staging} s WHERE {match})")

    def _clear_sql(self) -> str:
        return f"DELETE FROM {self.staging} WHERE {_q('stream_id')} = ? AND {_q('batch_id')} = ?"

    def is_applied(self, stream_id: str, batch_id: int) -> bool:
        sql = f"SELECT COUNT(*) FROM {self.markers} WHERE stream_id = ? AND batch_id = ?"
        return self._scalar(sql, [stream_id, batch_id]) > 0

    def merge_batch(self, delta: DataFrame, stream_id: str, batch_id: int) -> bool:
        """Add one batch of per-key totals (keys unique, no null key parts).
        Returns False when this (stream, batch) was already applied. Fails on a
        total without a value, such as one too large for the ledger: adding it
        would erase the stored amount."""
        if self.is_applied(stream_id, batch_id):
            return False
        self._run([(self._clear_sql(), [stream_id, batch_id])])
        if self.narrow:
            delta = checked_ledger_rows(delta, precision=9, text_limits=True)
        cents = F.col("value").cast(CENTS)
        delta = delta.withColumn("value", F.when(cents.isNull(), F.raise_error(F.lit("a total without a value does not fit the ledger"))).otherwise(cents))
        delta = delta.persist()
        try:
            expected = delta.count()
            self._stage(delta, stream_id, batch_id)
        finally:
            delta.unpersist()
        staged = self._scalar(f"SELECT COUNT(*) FROM {self.staging} s WHERE {self._batch_filter('s')}", [stream_id, batch_id])
        if staged != expected:
            self._run([(self._clear_sql(), [stream_id, batch_id])])
            raise RuntimeError(f"staged {staged} rows for batch {batch_id} of {stream_id}, expected {expected}")
        params = [stream_id, batch_id]
        self._run([
            (f"INSERT INTO {self.markers} (stream_id, batch_id, staged_rows) VALUES (?, ?, {int(staged)})", params),
            (self._update_sql(), params * 3),
            (self._insert_sql(only_new=True), params),
            (self._clear_sql(), params),
        ])
        return True

    def _day_ranges(self, parts: int) -> list[str]:
        """Conditions that cut the table into at most `parts` ranges of days
        with about as many rows each. One count for each day is fetched."""
        days = self.spark.read.format("jdbc").options(**self._options(
            f"(SELECT {_q('date')}, COUNT(*) AS {_q('rows')} FROM {self.table} WHERE {_q('date')} IS NOT NULL GROUP BY {_q('date')}) days")).load()
        counts = sorted((r["date"], r["rows"]) for r in days.collect())
        size, starts, held = sum(n for _, n in counts) / parts, [], 0
        for day, n in counts:
            if held >= size * (len(starts) + 1):
                starts.append(day)
            held += n
        day = _q("date")
        below = [f"{day} < '{s}'" for s in starts]
        above = [f"{day} >= '{s}'" for s in starts]
        if not starts:
            return ["1 = 1"]
        return [f"{below[0]} OR {day} IS NULL", *(f"{a} AND {b}" for a, b in zip(above, below[1:])), above[-1]]

    def read(self, parts: int = 8) -> DataFrame:
        """The ledger's rows, read over up to `parts` connections at a time,
        each for a range of days. Read it while no batch is being merged."""
        options = self._options(self.table)
        url, table = options.pop("url"), options.pop("dbtable")
        rows = self.spark.read.jdbc(url, table, predicates=self._day_ranges(parts), properties=options)
        return rows.select(
            F.col("date").cast("date"), F.col("costumer"), F.col("account"), F.col("value").cast(CENTS),
            F.col("count").cast("bigint"), F.col("city"),
        )
