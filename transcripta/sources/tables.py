"""Scans of the landed input tables, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transcripta import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table (``grade_rows``, ``grade_payloads``, ...) as Parquet.

    The declared schema lets Catalyst prune columns and push filters into the
    scan without an inference pass.
    """
    schema = schemas.INPUTS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def scan_payloads(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed portal responses, one row per student, term and fetch.

    ``fmt`` may be ``parquet`` or ``json`` (newline-delimited records with the
    same fields), the two forms landing jobs typically write.
    """
    reader = spark.read.schema(schemas.GRADE_PAYLOADS)
    return reader.json(path) if fmt == "json" else reader.parquet(path)
