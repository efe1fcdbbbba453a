"""Raw trip CSV export files: reading lines, splitting fields, validating, typing.

The export is a folder of ``.csv`` files, each starting with one header line,
then one comma-separated trip per line.  Exports are dirty: some files quote
every field, a quoted field may hold a comma, lines may end in a carriage
return, some lines are truncated or blank, timestamps may be malformed, and
the folder also holds notes files that are not trip data.

The parsing works on a DataFrame of *line records* ``(file_name, line_number,
line)``, one row per physical line, which ``read_line_records`` builds from
a folder.  Everything after that is built-in column expressions (regex split,
``try_cast``, ``try_make_timestamp_ntz``), so parsing runs inside generated
code, line by line, in whatever task holds the line; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dunlin.operators.joins import guarded_broadcast
from dunlin.sources.schemas import TRIP_FIELDS

FIELD_COUNT = 18
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# One field and the comma after it: in quotes that close before the comma, or anything up to the next comma.
# Nothing here is tried twice, so a line may have any number of fields and quotes.
_FIELD = r'("[^"]*+(?:""[^"]*+)*+"(?=,)|[^,]*+),'
_TIMESTAMP_RE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_INTEGER_RE = r"(?:[+-]?\d+)?"  # or nothing
_DECIMAL_RE = r"(?:[+-]?(?:\d+\.?\d*|\.\d+))?"

# 1-based field positions by kind, in the export's column order.
INTEGER_FIELDS = (4, 6, 8, 9, 10)
DECIMAL_FIELDS = (5, 11, 12, 13, 14, 15, 16, 17, 18)
TIMESTAMP_FIELDS = (2, 3)


def number_lines(lines: DataFrame) -> DataFrame:
    """Line records from physical lines ``(file_name, block, line)`` read in splits
    (``block`` is the split's byte offset in its file), in the order read.

    A line's number is its position in its split plus the lines of the file's
    earlier splits: each split's line count (one small row per split) is
    prefix-summed per file and joined back, so no file has to sit whole in one
    task.
    """
    lines = lines.withColumn("rid", F.monotonically_increasing_id())
    per_split = lines.groupBy("file_name", "block").agg(F.count(F.lit(1)).alias("n"), F.min("rid").alias("first"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_split.select("file_name", "block", "first",
                               F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = lines.join(guarded_broadcast(offsets), ["file_name", "block"])
    line_number = (F.col("before") + F.col("rid") - F.col("first") + 1).cast("int")
    return numbered.select("file_name", line_number.alias("line_number"), "line")


def physical_lines(reader) -> DataFrame:
    """``(file_name, block, line)`` from a text reader (batch or stream) loaded on a
    folder; lines end at ``\n`` only, so a carriage return before it stays."""
    return reader.select(F.col("_metadata.file_name").alias("file_name"),
                         F.col("_metadata.file_block_start").alias("block"),
                         F.col("value").alias("line"))


def read_line_records(spark: SparkSession, folder: str, file_glob: str | None = None) -> DataFrame:
    """One row per physical line of every file in ``folder``: file name, 1-based line number, line.

    Files are read in splits like any text input, so a large file is spread
    over many tasks (see ``number_lines``).  A final newline does not start an
    extra empty line.  The input is scanned twice (split counts, then
    numbering) instead of being held in memory.
    """
    reader = spark.read.option("lineSep", "\n")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return number_lines(physical_lines(reader.text(folder)))


def data_lines(records: DataFrame) -> DataFrame:
    """Lines that can hold a trip: ``.csv`` files only, header (line 1) and blank
    lines dropped, one trailing carriage return removed into ``text``."""
    text = F.regexp_replace("line", r"\r\z", "")
    return (records.where(F.col("file_name").endswith(".csv") & (F.col("line_number") > 1))
            .withColumn("text", text)
            .where(F.trim(F.col("text")) != ""))


def split_quoted(text: Column) -> Column:
    """Fields of a line: split at commas outside double quotes; a quoted field
    loses its quotes and a doubled quote inside it becomes one quote.  A quote that
    is never closed is an ordinary character."""
    raw = F.regexp_extract_all(F.concat(text, F.lit(",")), F.lit(_FIELD), F.lit(1))
    unquoted = F.transform(raw, lambda f: F.when(
        f.startswith('"') & f.endswith('"') & (F.length(f) > 1),
        F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))
    return F.when(text.contains('"'), unquoted).otherwise(F.split(text, ",", -1))


def parse_timestamp(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``; NULL unless it is a real calendar time."""
    return F.when(text.rlike(_TIMESTAMP_RE), text.try_cast("timestamp_ntz"))


def _field(fields: Column, position: int) -> Column:
    return F.get(fields, position - 1)


def _all_match(fields: list[Column], regex: str) -> Column:
    """Whether each field matches as a whole, tried at once; a comma inside a field makes one part too many."""
    return F.concat_ws(",", *fields).rlike(rf"^{regex}(?:,{regex}){{{len(fields) - 1}}}$")


def _typed(field: Column, position: int, dtype: str) -> Column:
    if position in TIMESTAMP_FIELDS:
        return parse_timestamp(field)
    empty_is_null = F.when(field != "", field)
    if dtype == "string":
        return empty_is_null
    return empty_is_null.try_cast(dtype)


def parse_trip_lines(records: DataFrame) -> DataFrame:
    """Data lines split and checked: adds ``fields`` and ``reason`` (NULL when valid).

    ``reason`` is the first failed check: ``field_count`` unless there are exactly
    18 fields, else ``bad_timestamp`` unless fields 2 and 3 are real calendar
    timestamps, else ``bad_number`` unless the integer fields (4, 6, 8, 9, 10)
    are empty or integers and the decimal fields (5, 11-18) empty or decimals.
    """
    # As the row of a generator, the fields are split once for each line, however many checks and columns read them.
    lines = data_lines(records).select("*", F.explode(F.array(split_quoted(F.col("text")))).alias("fields"))
    fields = F.col("fields")
    ts_ok = F.lit(True)
    for p in TIMESTAMP_FIELDS:
        ts_ok = ts_ok & parse_timestamp(_field(fields, p)).isNotNull()
    integers = [_field(fields, p) for p in INTEGER_FIELDS]
    num_ok = _all_match(integers, _INTEGER_RE) & _all_match([_field(fields, p) for p in DECIMAL_FIELDS], _DECIMAL_RE)
    for f in integers:
        num_ok = num_ok & ((f == "") | f.try_cast("int").isNotNull())
    reason = (F.when(F.size(fields) != FIELD_COUNT, F.lit("field_count"))
              .when(~ts_ok, F.lit("bad_timestamp"))
              .when(~num_ok, F.lit("bad_number")))
    return lines.withColumn("reason", reason)


def typed_trips(parsed: DataFrame) -> DataFrame:
    """Valid parsed lines as the 18 typed trip columns plus ``file_name`` and ``line_number``."""
    fields = F.col("fields")
    columns = [_typed(_field(fields, i + 1), i + 1, dtype.simpleString()).cast(dtype).alias(name)
               for i, (name, dtype) in enumerate(TRIP_FIELDS)]
    return parsed.where(F.col("reason").isNull()).select(*columns, "file_name", "line_number")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Invalid parsed lines: file, line number, the raw line as stored, and the reason."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_number", "line", "reason")


def ingest(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed trips and the quarantine, from the same parse."""
    parsed = parse_trip_lines(records)
    return typed_trips(parsed), rejected_lines(parsed)


def time_strings(records: DataFrame) -> DataFrame:
    """The second raw schema over the export: the first three comma-separated
    fields as plain strings, quotes not interpreted; a missing field is NULL."""
    lines = data_lines(records)
    fields = F.split(F.col("text"), ",", -1)
    return lines.select(
        F.get(fields, 0).alias("vendor_id"),
        F.get(fields, 1).alias("tpep_pickup_datetime"),
        F.get(fields, 2).alias("tpep_dropoff_datetime"),
        "file_name", "line_number")
