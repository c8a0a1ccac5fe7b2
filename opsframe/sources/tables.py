"""Reading raw tables and writing typed tables to fresh locations."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsframe.session import fresh_location, path_join
from opsframe.sources.csv_parts import read_records
from opsframe.sources.schemas import RAW_SCHEMAS

# Largest CSV file with line breaks in fields that one task reads by itself.
WHOLE_FILE_BYTES = 128 << 20


def table_path(base_dir: str, name: str) -> str:
    return path_join(base_dir, f"{name}.parquet")


def scan_table(spark: SparkSession, base_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one raw table with its explicit schema (never an inferred one)."""
    schema = schema or RAW_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


def ingest_csv(spark: SparkSession, path: str, schema: T.StructType,
               header_names: dict[str, str] | None = None, multi_line: bool = True,
               whole_file_bytes: int = WHOLE_FILE_BYTES) -> DataFrame:
    """Load a raw CSV export with a header row, dates kept as text.

    Quotes inside a quoted field are doubled, as spreadsheets write them.  A
    value that does not fit its column's type becomes NULL.  With
    ``multi_line`` a quoted field may hold line breaks.  Spark then reads each
    file in one task, so if any file is larger than ``whole_file_bytes``, the
    lines are first stored in parts that many tasks parse (``csv_parts``).  Turn
    it off for large files without such fields, which need no storing.

    ``header_names`` maps export headers to schema names; the file's columns
    are renamed through it and then typed by ``schema``, so files whose header
    spells the first column with or without a byte-order mark both load.
    """
    text = (spark.read.option("header", True).option("encoding", "UTF-8").option("escape", '"')
            .option("multiLine", multi_line).csv(path))
    if multi_line and _largest_file(spark, path) > whole_file_bytes:
        records = read_records(spark, path, len(text.columns))
        text = text if records is None else records.toDF(*text.columns)
    mapping = header_names or {}
    renamed = text.withColumnsRenamed({c: mapping[c] for c in text.columns if c in mapping})
    missing = [f.name for f in schema.fields if f.name not in renamed.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}")
    return renamed.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def _largest_file(spark: SparkSession, path: str) -> int:
    """Size in bytes, from the file listing alone."""
    return spark.read.format("binaryFile").load(path).agg(F.max("length")).first()[0] or 0


def create_table(spark: SparkSession, schema: T.StructType, location: str,
                 name: str | None = None, collation: str | None = None) -> str:
    """Create an empty typed Parquet table at ``location`` and register it.

    With ``collation`` every text column is declared with that collation, so
    comparisons on the stored table ignore what the collation ignores.
    Returns the table name.
    """
    name = name or f"t_{uuid.uuid4().hex[:12]}"
    cols = []
    for field in schema.fields:
        dtype = field.dataType.simpleString().upper()
        if collation and isinstance(field.dataType, T.StringType):
            dtype = f"STRING COLLATE {collation}"
        cols.append(f"`{field.name}` {dtype}")
    spark.sql(f"CREATE TABLE `{name}` ({', '.join(cols)}) USING parquet LOCATION '{location}'")
    return name


def insert_select(df: DataFrame, table_name: str) -> None:
    """Append rows to a table, matching columns by position as INSERT SELECT does."""
    df.write.insertInto(table_name)


def write_fresh(df: DataFrame, spark: SparkSession, label: str) -> str:
    """Write ``df`` as Parquet to a new folder under the storage root; return it."""
    location = fresh_location(spark, label)
    df.write.mode("errorifexists").parquet(location)
    return location


def as_plain_strings(df: DataFrame) -> DataFrame:
    """Cast collated text columns back to ordinary (binary) strings."""
    out = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.StringType):
            out.append(F.col(field.name).cast(T.StringType()).alias(field.name))
        else:
            out.append(F.col(field.name))
    return df.select(*out)
