"""Parquet bucketing and sort order, used to avoid join shuffles and enable data skipping.

Spark stores bucketing metadata only in its catalog, so bucketed files are written and read through
external tables that each session registers on demand. These catalog entries hold only metadata;
dropping one does not delete any data.
"""

import hashlib
import threading
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lanternway.functions.sql import with_sql_columns, literal
from lanternway.operators.parallelism import rebalance

PARQUET_PAGE_ROWS = 20_000

_DDL_LOCK = threading.Lock()


def bucket_id_expr(value: str, buckets: int) -> str:
    """Return a SQL expression for the bucket ID that Spark assigns to `value`."""
    return f"pmod(hash({value}), {buckets})"


@dataclass(frozen=True)
class TableLayout:
    """Physical layout of a table's Parquet files.

    Each file is sorted by the `order_by` expressions and stores min/max column statistics for every
    `page_rows` rows. If `buckets` is set, rows are hashed into that many buckets by `bucket_by`.
    `is_dealt` skips the shuffle when the input is pre-partitioned, meaning that all rows for an
    output file are already in one task.
    """

    order_by: Sequence[str] = ()
    page_rows: int = PARQUET_PAGE_ROWS
    bucket_by: str | None = None
    buckets: int = 0
    is_dealt: bool = False

    def write(self, rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
        """Write `rows` to a new directory, rebalancing partitions for reasonable file sizes."""
        if self.buckets:
            return self._write_buckets(rows, path, partition_by)
        if sort_columns := [*partition_by, *self._sort_keys()]:
            rows = self._gather(
                with_sql_columns(rows, **self._sort_keys()),
                *partition_by or sort_columns,
            )
            rows = rows.sortWithinPartitions(*sort_columns).drop(*self._sort_keys())
        rows.write.options(**self._options()).partitionBy(*partition_by).parquet(path)

    def read_buckets(
        self,
        spark: SparkSession,
        location: str,
        columns: Mapping[str, str],
        partition_by: Sequence[str],
        folders: Mapping[str, str],
    ) -> DataFrame:
        """Read the given partitions as a bucketed table.

        `folders` maps each partition, such as `year=2024/month=1`, to its path under `location`.
        """
        table_signature = repr((location, columns, sorted(folders.values())))
        table_name = (
            f"lanternway_{hashlib.sha256(table_signature.encode()).hexdigest()[:32]}"
        )
        partition_clauses = " ".join(
            f"PARTITION ({partition.replace('/', ', ')}) LOCATION {literal(f'{location}/{folder}')}"
            for partition, folder in folders.items()
        )
        with _DDL_LOCK:
            self._declare(spark, table_name, location, columns, partition_by)
            spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partition_clauses}")
            return spark.table(table_name).selectExpr(
                *(f"`{column}`" for column in columns)
            )

    def _write_buckets(
        self, rows: DataFrame, path: str, partition_by: Sequence[str]
    ) -> None:
        spark = rows.sparkSession
        table_name = f"lanternway_write_{uuid.uuid4().hex}"
        rows = with_sql_columns(rows, **self._sort_keys())
        # Co-locate rows by partition and bucket so that each small bucket is written as one file.
        bucketed_df = with_sql_columns(
            rows, _bucket=bucket_id_expr(self.bucket_by, self.buckets)
        )
        bucketed_df = self._gather(bucketed_df, *partition_by, "_bucket")
        self._declare(
            spark,
            table_name,
            path,
            dict(rows.dtypes),
            partition_by,
            list(self._sort_keys()),
        )
        try:
            bucketed_df.select(
                *rows.drop(*partition_by).columns, *partition_by
            ).write.insertInto(table_name)
        finally:
            spark.sql(f"DROP TABLE {table_name}")

    def _gather(self, rows: DataFrame, *key: str) -> DataFrame:
        return rows if self.is_dealt else rebalance(rows, *key)

    def _declare(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        columns: Mapping[str, str],
        partition_by: Sequence[str],
        sort_by: Sequence[str] = (),
    ) -> None:
        columns_ddl = ", ".join(
            f"`{column}` {data_type}" for column, data_type in columns.items()
        )
        options = ", ".join(
            f"'{option}' = '{value}'" for option, value in self._options().items()
        )
        sort_clause = f"SORTED BY ({', '.join(sort_by)})" if sort_by else ""
        spark.sql(f"""CREATE EXTERNAL TABLE IF NOT EXISTS {name} ({columns_ddl})
            USING parquet OPTIONS ({options})
            PARTITIONED BY ({", ".join(partition_by)})
            CLUSTERED BY ({self.bucket_by}) {sort_clause} INTO {self.buckets} BUCKETS
            LOCATION {literal(location)}""")

    def _sort_keys(self) -> dict[str, str]:
        return {
            f"sort_key{index}": expression
            for index, expression in enumerate(self.order_by)
        }

    def _options(self) -> dict[str, int | str]:
        return {
            # Hex IDs make up most of the fact data, and Snappy does not compress them.
            "compression": "zstd",
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": min(self.page_rows, 100),
        }
