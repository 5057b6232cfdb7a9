"""Parsing CSV export files, held as text in a table (one file per row) or
lying in a folder.

Each export is a whole CSV document: comma separated, double-quote quoting
with doubled quotes inside, quoted fields that may hold commas and line
breaks, LF or CRLF line ends and sometimes a leading byte-order mark. Header
spellings and column order vary between files.

The parse is built from Spark expressions, so it runs inside the JVM and
in parallel across files:

1. the text is cut into records with a quote-aware pattern (a record is a
   run of quoted fields and unquoted characters up to an unquoted line
   break; blank lines yield nothing);
2. the first record is the header; its names are normalised (trimmed,
   lower-cased, runs of white space or ``/`` made ``_``, other characters
   outside ``a-z0-9_`` dropped, aliases resolved) and a file whose header
   has two names that normalise alike fails the job;
3. every other record is split into fields with a second quote-aware
   pattern, unquoted, and each of the 43 record columns is picked by its
   position in that file's header; cells that are empty or a missing-value
   token become null.

A file held in a table is one cell, so one task parses it. A file in a folder may
be of any size: many tasks read it, each a range of its lines, and a line alone
doesn't tell whether it starts inside a quoted cell. So each line is reduced to
what it does to that question: the answer after it, if it starts outside quotes
and if it starts inside. Running these effects along a range, and then along the
ranges, gives the answer at every line, and lines inside quotes go back to the
record that they belong to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from patrolbook.functions.text import null_tokens, strip
from patrolbook.schema import HEADER_ALIASES, RECORD_COLUMNS

# One cell. Only a quote at its start opens a quoted cell, which runs to the
# closing quote, or to the end of the text if there is none; any other quote is
# plain text. Possessive quantifiers keep long cells from recursing.
CELL = r'(?:"(?:[^"]++|"")*+(?:"[^,\r\n]*+|\z)|[^",\r\n][^,\r\n]*+)?+'
# One record: cells up to a line break outside quotes. Empty lines are skipped.
RECORD_PATTERN = rf"(?![\r\n]|\z){CELL}(?:,{CELL})*+"
# One cell and the comma before it; records get a leading comma, so every
# match is at least one character long (an empty match at the start would
# make the matcher skip the next separator).
FIELD_PATTERN = f",({CELL})"
# What a quoted cell holds between its quotes, and text after the closing one.
QUOTED_PATTERN = r'(?s)^"((?:[^"]++|"")*+)"?(.*)$'

# A whole cell of a line, and a quoted cell that the line doesn't close. A lone
# carriage return outside quotes ends a record, so it ends a cell too.
LINE_CELL = r'(?:"(?:[^"]++|"")*+"[^,\r]*+|[^",\r][^,\r]*+)?+'
OPEN_CELL = r'"(?:[^"]++|"")*+\z'
# Lines that end inside quotes if they start outside, and if they start inside.
OPENS = rf"\A(?:{LINE_CELL}[,\r])*+{OPEN_CELL}"
STAYS = rf'\A(?:[^"]++|"")*+(?:\z|"[^,\r]*+[,\r](?:{LINE_CELL}[,\r])*+{OPEN_CELL})'
#: Files whose headers, one short row each, may go to every task.
BROADCAST_FILES = 10_000


def _normalise_header(name: Column) -> Column:
    """Header name -> record column name."""
    x = F.lower(strip(name))
    x = F.regexp_replace(x, r"(?U)[\s/]+", "_")
    x = F.regexp_replace(x, r"[^a-z0-9_]", "")
    for alias, target in HEADER_ALIASES.items():
        x = F.when(x == F.lit(alias), F.lit(target)).otherwise(x)
    return x


def split_fields(record: Column) -> Column:
    """The fields of one CSV record, unquoted (doubled quotes undone)."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)

    def unquote(f: Column) -> Column:
        inner = F.replace(F.regexp_extract(f, QUOTED_PATTERN, 1), F.lit('""'), F.lit('"'))
        return F.when(f.startswith('"'), F.concat(inner, F.regexp_extract(f, QUOTED_PATTERN, 2))).otherwise(f)

    return F.transform(raw, unquote)


def _pick(column: str) -> Column:
    """The field under ``column`` in this file's header, null if absent."""
    pos = F.array_position("_header", F.lit(column)).cast("int")
    return F.when(pos > 0, F.try_element_at("_f", pos)).alias(column)


def _inside(outside: Column, inside: Column, order: WindowSpec) -> tuple[Column, Column]:
    """Whether the text is inside quotes after each row, if it is outside before the
    first one, and if it is inside.

    ``outside`` and ``inside`` say so for one row. A row may keep the state, flip
    it, or set it; what counts is the last row that sets it and the flips since.
    """
    flips = F.sum((outside & ~inside).cast("long")).over(order)
    last = F.last(F.when(outside == inside, F.struct(outside.alias("state"), flips.alias("flips"))), ignorenulls=True).over(order)
    flipped = (flips - F.coalesce(last["flips"], F.lit(0))) % 2 == 1
    return F.coalesce(last["state"], F.lit(False)) != flipped, F.coalesce(last["state"], F.lit(True)) != flipped


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """The records of the CSV files in the folder ``path`` as text, one row per record:
    ``file_name``, ``place`` (which orders the records of a file) and ``record``.

    Files are cut into ranges of lines that tasks read side by side. Only records
    of several lines are brought together; all others stay where their range is.
    A line break that ends a file isn't part of its last record.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("range"),
        F.monotonically_increasing_id().alias("line"), "value")
    quoted = F.contains("value", F.lit('"'))
    effects = lines.select("*", (quoted & F.col("value").rlike(OPENS)).alias("opens"), (~quoted | F.col("value").rlike(STAYS)).alias("stays"))
    along = Window.partitionBy("file_name", "range").orderBy("line")
    after = effects.select("*", F.row_number().over(along).alias("n"), *(
        x.alias(c) for c, x in zip(["if_outside", "if_inside"], _inside(F.col("opens"), F.col("stays"), along), strict=True)))
    before = after.select("*", F.lag("if_outside", 1, False).over(along).alias("was_outside"), F.lag("if_inside", 1, True).over(along).alias("was_inside"))
    # One row per range: its whole effect, and its last line that starts a record.
    ranges = before.groupBy("file_name", "range").agg(
        F.max_by("if_outside", "n").alias("opens"), F.max_by("if_inside", "n").alias("stays"),
        F.max(F.when(~F.col("was_outside"), F.col("n"))).alias("start_outside"), F.max(F.when(~F.col("was_inside"), F.col("n"))).alias("start_inside"))
    files = Window.partitionBy("file_name").orderBy("range")
    ranges = ranges.select("*", _inside(F.col("opens"), F.col("stays"), files)[0].alias("ends_inside"))
    ranges = ranges.withColumn("inside", F.lag("ends_inside", 1, False).over(files))
    start = F.when(F.col("inside"), F.col("start_inside")).otherwise(F.col("start_outside"))
    ranges = ranges.withColumn("start", F.when(start.isNotNull(), F.struct("range", start.alias("n"))))
    earlier = F.last("start", ignorenulls=True).over(files.rowsBetween(Window.unboundedPreceding, -1))
    ranges = ranges.select("file_name", "range", "inside", earlier.alias("earlier"))

    known = before.join(ranges, ["file_name", "range"]).select(
        "file_name", "range", "n", "value", "earlier",
        F.when(F.col("inside"), F.col("was_inside")).otherwise(F.col("was_outside")).alias("continues"),
        F.when(F.col("inside"), F.col("if_inside")).otherwise(F.col("if_outside")).alias("open"))
    own = F.last(F.when(~F.col("continues"), F.struct("range", "n")), ignorenulls=True).over(Window.partitionBy("file_name", "range").orderBy("n"))
    placed = known.withColumn("place", F.coalesce(own, "earlier"))
    whole = placed.where(~F.col("continues") & ~F.col("open")).select("file_name", "place", F.col("value").alias("record"))
    parts = F.array_sort(F.collect_list(F.struct("range", "n", "value")))
    joined = (placed.where(F.col("continues") | F.col("open")).groupBy("file_name", "place")
              .agg(F.array_join(F.transform(parts, lambda x: x["value"]), "\n").alias("record")))
    return whole.unionByName(joined)


def read_csv_folder(spark: SparkSession, path: str) -> DataFrame:
    """The records of every CSV file in the folder ``path``, with the file's
    path as ``file_name``. A record with more cells than its header fails the
    job. Large files are read by many tasks (see ``read_csv_lines``)."""
    text = read_csv_lines(spark, path)
    lines = text.select("file_name", "place", F.posexplode(F.regexp_extract_all(
        F.regexp_replace("record", "^\ufeff", ""), F.lit(RECORD_PATTERN), 0)).alias("k", "_line"))
    headers = lines.groupBy("file_name").agg(F.min(F.struct("place", "k", "_line")).alias("first"))
    headers = _checked_headers(headers.select("file_name", "first.place", "first.k", _header_names(F.col("first._line")).alias("_header")))
    few = len(spark.read.text(path).inputFiles()) <= BROADCAST_FILES
    headers = headers.select("file_name", F.struct("place", "k").alias("_first"), "_header")
    rows = lines.join(F.broadcast(headers) if few else headers, "file_name").where(F.struct("place", "k") > F.col("_first"))
    return _record_columns(rows.select("file_name", "_header", "_line"), fail_on_extra_cells=True)


def _header_names(line: Column) -> Column:
    return F.transform(split_fields(line), _normalise_header)


def _checked_headers(files: DataFrame) -> DataFrame:
    """Fails the job where two names of a ``_header`` normalise alike."""
    dupes = F.coalesce(F.size(F.array_distinct("_header")) < F.size("_header"), F.lit(False))
    # A filter, since the planner drops a column that a query doesn't use.
    return files.where(F.assert_true(
        ~dupes, F.concat(F.lit("two header names normalise alike in "), F.col("file_name"))).isNull())


def parse_export_files(files: DataFrame, content: str = "content", name: str = "file_name",
                       fail_on_extra_cells: bool = False) -> DataFrame:
    """One row per data record of every file: ``file_name`` and the 43
    record columns as text (null when empty, a missing token, or absent
    from the file or the record). Repeated lines are kept; unknown columns are
    dropped, and so are cells beyond the header unless they shall fail the job."""
    text = F.regexp_replace(F.col(content), "^\ufeff", "")
    records = F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 0)
    per_file = files.select(F.col(name).alias("file_name"), records.alias("_records"))
    per_file = _checked_headers(per_file.where(F.size("_records") > 0).select(
        "file_name", _header_names(F.get("_records", F.lit(0))).alias("_header"),
        F.slice("_records", 2, 2147483647).alias("_lines")))
    return _record_columns(per_file.select("file_name", "_header", F.explode("_lines").alias("_line")), fail_on_extra_cells)


def _record_columns(lines: DataFrame, fail_on_extra_cells: bool) -> DataFrame:
    """``file_name`` and the record columns of each ``_line``, by its ``_header``."""
    fields = lines.select("file_name", "_header", split_fields(F.col("_line")).alias("_f"))
    if fail_on_extra_cells:
        fields = fields.where(F.assert_true(
            F.size("_f") <= F.size("_header"),
            F.concat(F.lit("a record has more cells than the header in "), F.col("file_name"))).isNull())
    cells = fields.select(
        "file_name",
        *[_pick(c) for c in RECORD_COLUMNS])
    return cells.select("file_name", *[null_tokens(c).alias(c) for c in RECORD_COLUMNS])
