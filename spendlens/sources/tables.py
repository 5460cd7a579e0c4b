"""Stored tables: one Parquet dataset per table, read with a fixed schema."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spendlens import schemas
from spendlens.sources.rates import RateBook, load_fx_rates

LEDGER_TABLES = ("users", "expenses", "recurring_expenses", "custom_categories", "financial_goals")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema (no inference)."""
    return spark.read.schema(schema or schemas.STORED[name]).parquet(table_path(folder, name))


def _file_system(spark: SparkSession, path: str) -> tuple:
    """``path`` as a Hadoop path, and the file system it is on."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _file_system(spark, path)
    return fs.exists(hpath)


def local_folder(spark: SparkSession, path: str) -> str | None:
    """``path`` as a plain path if it is on a local or mounted disk, else None."""
    hpath, fs = _file_system(spark, path)
    uri = fs.makeQualified(hpath).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def create_tables(spark: SparkSession, folder: str, names=LEDGER_TABLES) -> list[str]:
    """Create each missing table empty with its schema; existing tables are left alone.

    Returns the names that were created.
    """
    created = []
    for name in names:
        path = table_path(folder, name)
        if not _exists(spark, path):
            spark.createDataFrame([], schemas.STORED[name]).write.mode("ignore").parquet(path)
            created.append(name)
    return created


class Ledger:
    """Lazy handles on the tables of one folder, plus the current exchange rates."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def has_table(self, name: str) -> bool:
        return _exists(self.spark, table_path(self.folder, name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.STORED:
            return self.table(name)
        raise AttributeError(name)

    @cached_property
    def rates(self) -> RateBook:
        """The current exchange rates of this folder's snapshots (read once per ledger)."""
        return RateBook(load_fx_rates(self.table("rate_snapshots")))


def write_table(df: DataFrame, folder: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as ``<folder>/<name>.parquet`` (the folder must be new) and read it back.

    Reading the written files back cuts the lineage, so later steps start from
    stored data rather than recomputing the plan.
    """
    path = table_path(folder, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
