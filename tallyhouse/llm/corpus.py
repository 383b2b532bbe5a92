"""Readers for the tables of a text corpus."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import prepare


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table: an integer ``doc_id``, ``text``, and any additional columns."""
    return prepare(spark).read.parquet(table_path(folder, "documents"))


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw web pages: ``page_id``, ``url`` and ``html``."""
    return prepare(spark).read.parquet(table_path(folder, "pages"))


def read_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Read the benchmark items to exclude from training data: ``item_id`` and ``text``."""
    return prepare(spark).read.parquet(table_path(folder, "benchmark"))
