"""Declared schemas and readers for the stored input tables.

Every table is read with its schema declared up front, so that a file written
with a drifted schema fails loudly instead of changing column types, and so
that Parquet scans only touch the columns a query selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FILING_LINES = T.StructType([
    T.StructField("CNPJ_CIA", T.StringType()),
    T.StructField("DT_REFER", T.DateType()),
    T.StructField("VERSAO", T.LongType()),
    T.StructField("DENOM_CIA", T.StringType()),
    T.StructField("CD_CVM", T.LongType()),
    T.StructField("ORDEM_EXERC", T.StringType()),
    T.StructField("DT_FIM_EXERC", T.DateType()),
    T.StructField("CD_CONTA", T.StringType()),
    T.StructField("DS_CONTA", T.StringType()),
    T.StructField("VL_CONTA", T.DecimalType(28, 10)),
    T.StructField("source_file", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

FILING_ARCHIVES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

FILER_REGISTRY = T.StructType([
    T.StructField("CNPJ_CIA", T.StringType()),
    T.StructField("DENOM_SOCIAL", T.StringType()),
    T.StructField("DENOM_COMERC", T.StringType()),
    T.StructField("DT_REG", T.DateType()),
    T.StructField("DT_CANCEL", T.DateType()),
    T.StructField("SIT", T.StringType()),
    T.StructField("CD_CVM", T.LongType()),
    T.StructField("SETOR_ATIV", T.StringType()),
    T.StructField("CATEG_REG", T.StringType()),
    T.StructField("PAIS", T.StringType()),
    T.StructField("UF", T.StringType()),
])

ISSUER_PAGES = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

STORED_PAGES = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

INGEST_LEDGER = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

CATALOG_SNAPSHOTS = T.StructType([
    T.StructField("seen_at", T.TimestampType()),
    T.StructField("url", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
])

SECTOR_SHEETS = T.StructType([
    T.StructField("sheet_id", T.LongType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("Sectors", T.StringType()),
    T.StructField("Subsectors", T.StringType()),
    T.StructField("Companies", T.StringType()),
    T.StructField("Listing", T.StringType()),
    T.StructField("Type", T.StringType()),
])

SCHEMAS = {
    "filing_lines": FILING_LINES,
    "filing_archives": FILING_ARCHIVES,
    "filer_registry": FILER_REGISTRY,
    "issuer_pages": ISSUER_PAGES,
    "index_pages": STORED_PAGES,
    "profile_pages": STORED_PAGES,
    "listing_pages": STORED_PAGES,
    "ingest_ledger": INGEST_LEDGER,
    "catalog_snapshots": CATALOG_SNAPSHOTS,
    "sector_sheets": SECTOR_SHEETS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def filing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "filing_lines")


def filing_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "filing_archives")


def filer_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "filer_registry")


def issuer_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "issuer_pages")


def index_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "index_pages")


def profile_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "profile_pages")


def listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_pages")


def ingest_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ingest_ledger")


def catalog_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_snapshots")


def sector_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sector_sheets")
