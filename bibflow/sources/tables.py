"""Reading the stored tables a refresh works from."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = (
    "works", "work_pages", "scan_answers", "refresh_requests", "stored_files", "export_lines",
    "import_batches", "import_results", "import_profiles",
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table `<tables_dir>/<name>.parquet`."""
    if name not in TABLES:
        raise ValueError(f"unknown table {name!r}")
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def profile(spark: SparkSession, tables_dir: str, import_source: str) -> dict:
    """One import profile as a dict; profiles are a fixed three-row table.

    Raises ValueError for an unknown import source.
    """
    rows = (read_table(spark, tables_dir, "import_profiles")
            .filter(F.col("import_source") == F.lit(import_source))
            .limit(2).collect())
    if len(rows) != 1:
        raise ValueError(f"unknown import source {import_source!r}")
    return rows[0].asDict()
