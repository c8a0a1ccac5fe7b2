"""CSV files with line breaks inside quoted fields, read by many tasks.

A part of such a file does not tell whether it starts inside a quoted field, so
Spark's own reader takes each file in one task.  Here the lines are stored in
parts of about a megabyte, each with the effect it has on an open quote.  From
these few figures follows how every part starts.  A record that runs over the
end of its part is completed from the next ones, and all parts are then parsed
independently by Spark's CSV parser.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsframe.session import fresh_location

PART_BYTES = 1 << 20
# Spark loads the texts of a whole Parquet row group at once, and a group's limit in bytes counts them compressed.
PARTS_PER_ROW_GROUP = 16

# A quoted field ends at a quote that is not doubled; what follows up to the next
# comma still belongs to it.  Quotes inside an unquoted field are ordinary text.
# All repeats are possessive, so long fields need neither backtracking nor a stack.
_TO_CLOSING_QUOTE = r'[^"]*+(?:""[^"]*+)*+'
_PLAIN = r'[^",\n][^,\n]*+|'
_FIELD = rf'(?:"{_TO_CLOSING_QUOTE}"[^,\n]*+|{_PLAIN})'
# In a completed part only the end of the file can leave a quote open.
_LAST_FIELD = rf'(?:"{_TO_CLOSING_QUOTE}(?:"[^,\n]*+|\z)|{_PLAIN})'
_RECORD = rf"({_LAST_FIELD}(?:,{_LAST_FIELD})*+)(?:\n|\z)"

_PARTS = ("file string, start long, part long, text binary, first_end int, "
          "opens boolean, stays_open boolean, line_end string")


def read_records(spark: SparkSession, path: str, n_columns: int) -> DataFrame | None:
    """Rows of the CSV files at ``path`` without their headers, as text columns ``c0``, ``c1``, ...

    The lines are stored under the storage root first, since Spark may cut a
    file differently each time it reads it.  Records end at a line feed, with or
    without a carriage return.  Returns None if a file has carriage returns only.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("line"), F.col("value").cast("binary").alias("value"))
    parts = _stored(spark, lines.mapInArrow(_part_cutter(PART_BYTES), _PARTS), "csv-parts",
                    {"parquet.block.row.count.limit": PARTS_PER_ROW_GROUP})
    starts = _stored(spark, _part_starts(parts), "csv-starts")
    if not starts.where("first and line_end = '\r'").isEmpty():
        return None
    continued = (parts.select("part", "text").join(starts.where("inside"), "part")
                 .groupBy(F.col("opener").alias("part"))
                 .agg(F.array_sort(F.collect_list(F.struct(
                     "position", F.expr("substring(text, 1, coalesce(first_end, length(text)))").cast("string")
                     .alias("text")))).alias("pieces"))
                 .select("part", F.array_join("pieces.text", "").alias("rest")))
    edges = _stored(spark, starts.where("not inside or first_end is not null").join(continued, "part", "left")
                    .select("part", "first", "line_end", "rest",
                            F.when(F.col("inside"), F.col("first_end")).otherwise(0).alias("skipped")), "csv-edges")
    text = F.concat(F.expr("substring(text, skipped + 1)").cast("string"), F.coalesce("rest", F.lit("")))
    text = F.when(F.col("line_end") == "\r\n", F.replace(text, F.lit("\r\n"), F.lit("\n"))).otherwise(text)
    text = F.substring(text, F.lit(1), F.length(text) - 1)  # without the last line feed, which the file may lack
    records = F.filter(F.regexp_extract_all(text, F.lit(_RECORD), F.lit(1)), lambda r: r != "")
    found = parts.select("part", "text").join(edges, "part").select("first", records.alias("records"))
    record = found.select(F.explode(F.when(F.col("first"), F.expr("slice(records, 2, size(records))"))
                                    .otherwise(F.col("records"))).alias("record"))
    columns = ", ".join(f"c{i} string" for i in range(n_columns))
    return record.select(F.from_csv("record", columns, {"escape": '"'}).alias("row")).select("row.*")


def _stored(spark: SparkSession, df: DataFrame, label: str, options: dict[str, int] | None = None) -> DataFrame:
    location = fresh_location(spark, label)
    df.write.options(compression="zstd", **(options or {})).parquet(location)
    return spark.read.schema(df.schema).parquet(location)


def _part_starts(parts: DataFrame) -> DataFrame:
    """Per part: whether it starts ``inside`` a quoted field, and the part where that record began (``opener``)."""
    in_file = Window.partitionBy("file").orderBy("start", "part")
    before = in_file.rowsBetween(Window.unboundedPreceding, -1)

    def number(condition: Column) -> Column:
        return condition.cast("int")

    # A part either turns the state round or leaves the same one whatever came before it.
    fixed = F.col("opens") == F.col("stays_open")
    turns = parts.drop("text").withColumn(
        "turns", F.sum(number(F.col("opens") & ~F.col("stays_open"))).over(in_file))
    state = turns.withColumn("open_after", (F.col("turns") + F.coalesce(
        F.last(F.when(fixed, number(F.col("opens")) + F.col("turns")), ignorenulls=True).over(in_file),
        F.lit(0))) % 2 == 1)
    inside = state.withColumn("inside", F.lag("open_after", 1, False).over(in_file))
    starts_record = ~F.col("inside") | F.col("first_end").isNotNull()
    position = F.row_number().over(in_file)
    return inside.select(
        "part", "inside", "first_end", position.alias("position"), (position == 1).alias("first"),
        F.last(F.when(starts_record, F.col("part")), ignorenulls=True).over(before).alias("opener"),
        F.first("line_end").over(in_file).alias("line_end"))


def _part_cutter(part_bytes: int):
    """Function for ``mapInArrow`` that joins lines into parts; self-contained, so executors need no copy of this package."""
    records = re.compile(rf"(?:{_FIELD}(?:,{_FIELD})*+\n)*+".encode())
    rest_of_record = re.compile(rf'{_TO_CLOSING_QUOTE}"[^,\n]*+(?:,{_FIELD})*+\n'.encode())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        def line_end(text: bytes) -> str:
            line = text[:text.index(b"\n")]
            at = line.find(b"\r")
            return "\n" if at < 0 else "\r\n" if at == len(line) - 1 else "\r"

        for batch in batches:
            files, starts, ids, lines = batch.columns
            sizes = np.cumsum(pc.binary_length(lines).to_numpy(zero_copy_only=False).astype("int64") + 1)
            # A part ends where the file, its block or the megabyte does.
            ends = sorted({end for column in (files, starts, pa.array(sizes // part_bytes))
                           for end in pc.run_end_encode(column).run_ends.to_pylist()})
            rows = []
            texts = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), lines), b"\n")
            for begin, text in zip([0, *ends], texts.to_pylist()):
                text += b"\n"
                first = rest_of_record.match(text)
                rows.append({
                    "file": files[begin].as_py(), "start": starts[begin].as_py(), "part": ids[begin].as_py(),
                    "text": text, "first_end": first and first.end(),
                    "opens": records.match(text).end() < len(text),
                    "stays_open": first is None or records.match(text, first.end()).end() < len(text),
                    "line_end": line_end(text)})
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                    ("file", pa.string()), ("start", pa.int64()), ("part", pa.int64()), ("text", pa.binary()),
                    ("first_end", pa.int32()), ("opens", pa.bool_()), ("stays_open", pa.bool_()),
                    ("line_end", pa.string())]))

    return cut
