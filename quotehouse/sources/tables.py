"""Access to the landed and stored tables of one warehouse folder.

Every table is one Parquet dataset named ``<root>/<name>.parquet``:

* ``pulls`` - one row per landing attempt (market list or detail documents);
* ``market_rows`` - one landed market-list object per row, JSON text in ``body``;
* ``coin_docs`` - one landed detail document per row, JSON text in ``body``;
* ``market_daily`` - the stored daily fact for older days;
* ``coin_versions`` - the stored type-2 history of asset attributes.

Reads are lazy; Catalyst prunes columns and pushes filters into the scans.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LANDED_TABLES = ("pulls", "market_rows", "coin_docs")
STORED_TABLES = ("market_daily", "coin_versions")


@dataclass(frozen=True)
class Warehouse:
    """A folder of Parquet tables plus the session that reads it.

    ``first_label`` and ``last_label`` limit the landed tables to a range of label dates.
    ``typed_folder`` keeps the typed market rows from job to job; it belongs to this warehouse alone.
    """

    spark: SparkSession
    root: str
    first_label: str | None = None
    last_label: str | None = None
    typed_folder: str | None = None
    memo: dict = field(default_factory=dict, compare=False, hash=False, repr=False)

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def labelled(self, first: str | None, last: str | None) -> "Warehouse":
        """The same tables with only what landed under the given label dates, both included.

        All rows of a pull carry its label, so no pull is cut; the filter reaches the scan.
        """
        return Warehouse(self.spark, self.root, first, last, self.typed_folder)

    def within_labels(self, rows: DataFrame, label: str) -> DataFrame:
        if self.first_label is not None:
            rows = rows.where(F.col(label) >= F.lit(self.first_label))
        if self.last_label is not None:
            rows = rows.where(F.col(label) <= F.lit(self.last_label))
        return rows

    def landed(self, name: str) -> DataFrame:
        return self.within_labels(self.table(name), "snapshot_date")

    @property
    def pulls(self) -> DataFrame:
        return self.landed("pulls")

    @property
    def market_rows(self) -> DataFrame:
        return self.landed("market_rows")

    @property
    def coin_docs(self) -> DataFrame:
        return self.landed("coin_docs")

    @property
    def market_daily(self) -> DataFrame:
        return self.table("market_daily")

    @property
    def coin_versions(self) -> DataFrame:
        return self.table("coin_versions")


def read_evolving(spark: SparkSession, path: str) -> DataFrame:
    """Read a table whose schema grew over time; older files read null in new columns."""
    return spark.read.option("mergeSchema", "true").parquet(path)
