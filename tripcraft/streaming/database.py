"""Streams into relational tables: every micro-batch takes effect once.

Tasks write their rows to a staging table; one transaction then moves them to the
target and notes the batch in a ledger.  A batch that runs again finds itself in the
ledger and changes nothing, and rows left by failed or repeated tasks are never moved.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from itertools import batched, product
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_TYPES = {"int": "INTEGER", "bigint": "BIGINT", "float": "REAL", "double": "DOUBLE PRECISION", "boolean": "BOOLEAN",
          "string": "TEXT", "date": "DATE", "timestamp": "TIMESTAMP", "timestamp_ntz": "TIMESTAMP"}


@dataclass(frozen=True)
class DatabaseTable:
    """A table that one stream writes, reached through any Python database driver.

    ``connect`` opens a connection; tasks call it too, ``connections`` at a time at
    most.  ``mark`` is the driver's parameter mark.  The table is created from the
    first batch if it does not exist; ``<table>_staged`` and ``<table>_batches`` lie
    beside it.  Instants are written as wall-clock times of the session's zone.
    """

    connect: Callable[[], Any]
    table: str
    mark: str = "%s"
    connections: int = 8
    batch_rows: int = 1_000

    def append(self, rows: DataFrame, stream: str, batch_id: int) -> None:
        """Add the rows of one micro-batch of ``stream``."""
        self._apply(rows, [], (stream, batch_id))

    def upsert(self, rows: DataFrame, keys: Sequence[str], stream: str, batch_id: int, nullable: Sequence[str] = ()) -> None:
        """Put the rows of one micro-batch in the place of those with the same keys.

        ``rows`` hold each key once.  In the ``nullable`` keys, NULL is a value like
        any other; the other keys are never NULL.  The table gets an index on its keys,
        so the work of a batch follows its own rows, not those already there.
        """
        choices = product(*((False, True) if k in nullable else (False,) for k in keys))
        self._apply(rows, [self._same(keys, missing) for missing in choices], (stream, batch_id), keys)

    def _same(self, keys: Sequence[str], missing: Sequence[bool]) -> str:
        """Condition on rows with a staged row of the same keys, NULL in the ``missing`` ones and there only."""
        nulls = "".join(f' AND "{k}" IS NULL' for k, gone in zip(keys, missing, strict=True) if gone)
        known = ", ".join(f'"{k}"' for k, gone in zip(keys, missing, strict=True) if not gone)
        staged = f"FROM {self.table}_staged WHERE staged_by IN ({{tokens}}){nulls}"
        return (f"({known}) IN (SELECT {known} {staged})" if known else f"EXISTS (SELECT 1 {staged})") + nulls

    def replace(self, rows: DataFrame) -> None:
        """Put ``rows`` in the place of all others."""
        self._apply(rows, ["1 = 1"], None)

    def _apply(self, rows: DataFrame, outdated: Sequence[str], batch: tuple[str, int] | None, keys: Sequence[str] = ()) -> None:
        names = ", ".join(f'"{c}"' for c in rows.columns)
        kinds = ", ".join(f'"{c}" {_TYPES.get(kind) or kind.upper()}' for c, kind in rows.dtypes)
        with closing(self.connect()) as connection:
            cursor = connection.cursor()
            cursor.execute(f"CREATE TABLE IF NOT EXISTS {self.table} ({kinds})")
            cursor.execute(f"CREATE TABLE IF NOT EXISTS {self.table}_staged (staged_by VARCHAR(32), {kinds})")
            cursor.execute(f"CREATE TABLE IF NOT EXISTS {self.table}_batches (stream VARCHAR(1000), batch_id BIGINT, PRIMARY KEY (stream, batch_id))")
            if keys:
                cursor.execute(f"CREATE INDEX IF NOT EXISTS {self.table.rpartition('.')[2]}_keys ON {self.table} ({', '.join(f'"{k}"' for k in keys)})")
            connection.commit()
            if batch and self._known(cursor, batch):
                return
        tokens = self._stage(rows)
        marks = ", ".join([self.mark] * len(tokens)) or "NULL"
        with closing(self.connect()) as connection:
            cursor = connection.cursor()
            for condition in outdated:
                cursor.execute(f"DELETE FROM {self.table} WHERE {condition.format(tokens=marks)}", tokens if "{tokens}" in condition else ())
            cursor.execute(f"INSERT INTO {self.table} ({names}) SELECT {names} FROM {self.table}_staged WHERE staged_by IN ({marks})", tokens)
            cursor.execute(f"DELETE FROM {self.table}_staged")
            if batch:
                cursor.execute(f"INSERT INTO {self.table}_batches (stream, batch_id) VALUES ({self.mark}, {self.mark})", batch)
            connection.commit()

    def _known(self, cursor: Any, batch: tuple[str, int]) -> bool:
        cursor.execute(f"SELECT COUNT(*) FROM {self.table}_batches WHERE stream = {self.mark} AND batch_id = {self.mark}", batch)
        return cursor.fetchone()[0] > 0

    def _stage(self, rows: DataFrame) -> list[str]:
        """Write ``rows`` to the staging table; the tokens of the tasks whose rows count."""
        names = ", ".join(["staged_by", *(f'"{c}"' for c in rows.columns)])
        statement = f"INSERT INTO {self.table}_staged ({names}) VALUES ({', '.join([self.mark] * (len(rows.columns) + 1))})"
        connect, size = self.connect, self.batch_rows

        def write(part: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            token = uuid.uuid4().hex
            values = (row for batch in part for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
            chunks = batched(((token, *row) for row in values), size)
            first = next(chunks, None)
            if first is None:
                return
            with closing(connect()) as connection:
                cursor = connection.cursor()
                cursor.executemany(statement, first)
                for chunk in chunks:
                    cursor.executemany(statement, chunk)
                connection.commit()
            yield pa.RecordBatch.from_pydict({"token": [token]})

        instants = {c: F.col(c).cast("timestamp_ntz") for c, kind in rows.dtypes if kind == "timestamp"}
        return [r.token for r in rows.withColumns(instants).coalesce(self.connections).mapInArrow(write, "token string").collect()]


def read_queries(spark: SparkSession, connect: Callable[[], Any], queries: Sequence[str], schema: str, chunk_rows: int = 10_000) -> DataFrame:
    """The rows of all ``queries`` on a database; each is read by one task, ``chunk_rows`` at a time.

    Columns are named by ``schema``, in the order of the queries.
    """
    names = StructType.fromDDL(schema).names

    def read(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for query in part["query"]:
                with closing(connect()) as connection:
                    cursor = connection.cursor()
                    cursor.execute(query)
                    while rows := cursor.fetchmany(chunk_rows):
                        yield pd.DataFrame(rows, columns=names, dtype=object)

    return spark.createDataFrame([(q,) for q in queries], "query string").repartition(len(queries)).mapInPandas(read, schema)
