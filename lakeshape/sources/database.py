"""Loading a clean table into a relational database over JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame


def write_database(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
                   mode: str = "overwrite", batch_size: int = 10_000) -> None:
    """Create or replace ``table`` with the rows of ``df``.

    Executors write in parallel, one transaction per partition; ``mode``
    'overwrite' drops and recreates the table, so a rerun leaves the same rows,
    not twice as many. Smallint columns may come back widened by the database.
    """
    props = {"batchsize": str(batch_size), "isolationLevel": "READ_COMMITTED", **(properties or {})}
    df.write.mode(mode).jdbc(url, table, properties=props)
