"""Event files of mixed formats, read together.

A delivery is a file, or a folder of files of one kind, whose name's suffix tells the format in
any case: CSV with a header, JSON (one object a line, or one document with an array of
objects), Parquet, or an Excel workbook. All deliveries of a kind are read by one
Spark reader, however many there are. For text formats the first line of each delivery is looked at,
since CSV headers differ in the order of their columns and JSON in its form.

Values arrive as written: null and empty text stay apart, spaces and line breaks are kept.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.functions.timestamps import parse_timestamp
from funnelkit.schema import STORED_COLUMNS
from funnelkit.sources.excel import decode_workbooks, workbook_events
from funnelkit.sources.files import CSV_OPTIONS, format_of

EVENTS_OF_FILES = "path string, " + ", ".join(
    f"{c} {({'event_timestamp': 'timestamp_ntz', 'revenue': 'double'}).get(c, 'string')}" for c in STORED_COLUMNS
)


def bare_path(path: Column) -> Column:
    """A path without its file system's name, so that ``file:/a``, ``file:///a`` and ``/a`` are equal."""
    return F.regexp_replace(F.regexp_replace(path, r"^[A-Za-z][A-Za-z0-9+.\-]*:(//[^/]*)?", ""), "/+$", "")


def _file_path() -> Column:
    """The bare path of the file that a row came from. Spark reports it in URL form."""
    return bare_path(F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))))


def _delivery_of(rows: DataFrame, given: DataFrame) -> DataFrame:
    """``rows`` with the given ``path`` of their delivery: their ``file`` itself or the folder it lies in."""
    places = F.array("file", F.regexp_replace("file", "/[^/]*$", ""))
    return rows.withColumn("bare", F.explode(places)).join(given, "bare").drop("bare", "file")


def _typed(events: DataFrame) -> DataFrame:
    """``file`` and the canonical event columns of one reader's rows; absent columns are null."""
    types = dict(events.dtypes)
    out: dict[str, Column] = {}
    for name in STORED_COLUMNS:
        value = F.col(f"`{name}`") if name in types else F.lit(None)
        text = types.get(name) == "string"
        if name == "event_timestamp":
            out[name] = parse_timestamp(value) if text else value.cast("timestamp_ntz")
        elif name == "revenue":
            out[name] = value.try_cast("double")
        else:
            out[name] = value.cast("string")
    return events.select("file", *(c.alias(n) for n, c in out.items()))


def _first_lines(spark: SparkSession, paths: list[str], given: DataFrame) -> dict[str, str]:
    """The first line with text of each delivery; none for empty ones."""
    lines = spark.read.text(paths).select("value", _file_path().alias("file"), F.monotonically_increasing_id().alias("nth"))
    # Each file's first line is found before files are matched with deliveries, so that is not done for every line.
    of_files = lines.where(F.trim("value") != "").groupBy("file").agg(F.min_by("value", "nth").alias("value"), F.min("nth").alias("nth"))
    found = _delivery_of(of_files, given).groupBy("path").agg(F.min_by("value", "nth").alias("line"))
    return {r.path: r.line.strip() for r in found.collect()}


def read_event_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Typed events of all deliveries: ``path`` as given, and the canonical event columns.

    Parquet deliveries read together must share their columns' types. An empty delivery has no rows.
    """
    if not paths:
        return spark.createDataFrame([], EVENTS_OF_FILES)
    given = spark.createDataFrame([(p,) for p in paths], "path string").withColumn("bare", bare_path(F.col("path")))
    by_format: dict[str, list[str]] = defaultdict(list)
    for path in paths:
        by_format[format_of(path.rstrip("/"))].append(path)
    readers = []
    for fmt in ("csv", "json"):
        kinds: dict[str, list[str]] = defaultdict(list)
        for path, line in (_first_lines(spark, by_format[fmt], given) if by_format[fmt] else {}).items():
            kinds["lines" if fmt == "json" and line[0] + line[-1] == "{}" else "document" if fmt == "json" else line].append(path)
        for kind, some in kinds.items():
            if fmt == "csv":
                readers.append(spark.read.options(**CSV_OPTIONS).csv(some))
            else:
                text = ", ".join(f"{c} string" for c in STORED_COLUMNS)
                readers.append(spark.read.schema(text).option("multiLine", kind == "document").json(some))
    if by_format["parquet"]:
        readers.append(spark.read.parquet(*by_format["parquet"]))
    events = [_typed(r.withColumn("file", _file_path())) for r in readers]
    if by_format["xlsx"]:
        books = spark.read.format("binaryFile").load(by_format["xlsx"])
        events.append(workbook_events(decode_workbooks(books)).select(bare_path(F.col("path")).alias("file"), *STORED_COLUMNS))
    if not events:
        return spark.createDataFrame([], EVENTS_OF_FILES)
    together = events[0]
    for more in events[1:]:
        together = together.unionByName(more)
    return _delivery_of(together, given).select("path", *STORED_COLUMNS)
