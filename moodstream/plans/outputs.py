"""Writing job outputs under the shared run folder and reading them back.

Jobs whose work includes producing a table (a quarantine, per-topic folders, a repaired
store) write it as Parquet and return the written data, so what a caller sees is what
was stored, and the lineage behind it is cut.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from moodstream.session import run_folder


class RunOutputs:
    """Output folders of one run of a job."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = run_folder(spark, job)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def parquet(self, df: DataFrame, name: str, partition_by=None, rows_per_file: int = 0) -> DataFrame:
        """Writes ``df`` as Parquet (optionally partitioned, or in files of few rows) and reads it back."""
        schema = df.schema
        writer = df.write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        back = self.spark.read.schema(schema).parquet(self.path(name))
        return back.select(*schema.fieldNames())

    def json_lines(self, df: DataFrame, name: str) -> DataFrame:
        """Writes ``df`` as JSON lines (text records; line breaks inside values stay escaped)."""
        schema = df.schema
        df.write.mode("errorifexists").json(self.path(name))
        return self.spark.read.schema(schema).json(self.path(name))


def print_files(written: DataFrame, columns: list[str], rows_per_file: int, at_once: int = 8) -> None:
    """Prints every row of written Parquet files on the console sink, ``at_once`` files at the same time.

    The sink formats rows on the driver, in the thread that called it, and that takes far longer than reading or
    printing them.  So each file is printed by itself, and the driver holds the rows of ``at_once`` files at most.
    """
    spark, schema = written.sparkSession, written.schema

    def show(file: str) -> None:
        rows = spark.read.schema(schema).parquet(unquote(file)).select(*columns)
        rows.write.format("console").option("truncate", "false").option("numRows", rows_per_file).save()

    with ThreadPoolExecutor(at_once) as threads:
        for _ in threads.map(inheritable_thread_target(spark)(show), written.inputFiles()):
            pass
