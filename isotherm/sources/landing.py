"""Parsing delivered CSV files into typed rows, with a quarantine for bad lines.

Input is one row per delivered line: ``file_name, line_no, line`` (plus
``arrived_at`` where known), either the landing table itself or text files
read by ``read_text_files``. Parsing never fails on a bad line: each line is
either skipped (blank, or equal to its file's first line, i.e. a header),
valid, or invalid with a reason.

Field splitting is quote-aware without a regex backtracking pass: the line is
cut at double quotes, commas inside the odd (quoted) pieces are swapped for a
placeholder, the pieces are rejoined without the quotes, split on commas, and
the placeholder is turned back into a comma. Every step is a built-in array
or string function, linear in the line length.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotherm.functions.columns import (col_of, is_measure_text, parse_date_text,
                                        parse_measure_text)
from isotherm.operators.joins import broadcast_if_bounded
from isotherm.schemas import GLOBAL_MEASURES
from isotherm.session import list_files_in_few_tasks

# Stand-in for a protected comma while splitting; a Unicode noncharacter.
COMMA_PLACEHOLDER = "\uffff"
BYTE_ORDER_MARK = "\ufeff"

KIND_PATTERN = r"(^|/)landing/([^/]+)/"
COUNTRY_KIND = "by_country"
GLOBAL_KIND = "global"

# Most bytes of new files that a micro-batch takes, unless bounded by their number.
MAX_BATCH_BYTES = 1024 ** 3

# Reasons given to quarantined lines.
REASON_FEW_FIELDS = "too few fields"
REASON_BAD_DATE = "bad date"
REASON_BAD_MEASURE = "bad measure"
REASON_EMPTY_COUNTRY = "empty country"


def file_kind(file_name: str | Column) -> Column:
    """The folder after ``landing/``: 'by_country' or 'global'."""
    return F.regexp_extract(col_of(file_name), KIND_PATTERN, 2)


def clean_line(line: str | Column, all_trailing_cr: bool = False) -> Column:
    """Drop one trailing carriage return (or all of them) and a leading
    byte-order mark."""
    cr = r"\r+\z" if all_trailing_cr else r"\r\z"
    return F.regexp_replace(F.regexp_replace(col_of(line), cr, ""), r"\A" + BYTE_ORDER_MARK, "")


def split_quoted(text: str | Column, sep: str = ",") -> Column:
    """Split on separators outside double quotes; the quotes are removed."""
    pieces = F.split(col_of(text), '"', -1)
    protected = F.transform(
        pieces, lambda s, i: F.when(i % 2 == 1, F.replace(s, F.lit(sep), F.lit(COMMA_PLACEHOLDER))).otherwise(s))
    fields = F.split(F.array_join(protected, ""), re.escape(sep), -1)
    return F.transform(fields, lambda f: F.replace(f, F.lit(COMMA_PLACEHOLDER), F.lit(sep)))


def split_plain(text: str | Column) -> Column:
    """Split on every comma, keeping empty fields."""
    return F.split(col_of(text), ",", -1)


def prepared_lines(lines: DataFrame, all_trailing_cr: bool = False) -> DataFrame:
    """Cleaned lines of every file with ``kind`` and a ``skip`` flag (blank,
    or equal to the file's cleaned first line).

    When the input already carries each file's ``first_line`` (files read
    whole, as ``read_text_files`` and the file stream do), it is used
    directly. Otherwise the first lines form a one-row-per-file table joined
    back on file_name. It is broadcast after a size check, so the delivered text
    stays where it is.
    """
    cleaned = lines.withColumn("text", clean_line("line", all_trailing_cr)).withColumn(
        "kind", file_kind("file_name"))
    if "first_line" in lines.columns:
        joined = cleaned.withColumn("first_text", clean_line("first_line", all_trailing_cr)).drop("first_line")
    else:
        first = cleaned.where(F.col("line_no") == 1).select("file_name", F.col("text").alias("first_text"))
        joined = cleaned.join(broadcast_if_bounded(first), "file_name", "left")
    skip = (F.col("text") == "") | F.col("text").eqNullSafe(F.col("first_text"))
    return joined.withColumn("skip", skip).drop("first_text")


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    """The reason of the first failing check, NULL when all pass."""
    reason = F.lit(None).cast("string")
    for ok, why in reversed(checks):
        reason = F.when(~ok, F.lit(why)).otherwise(reason)
    return reason


def parse_country_lines(lines: DataFrame) -> DataFrame:
    """Typed readings of by_country files, one row per non-skipped line:
    file_name, line_no, valid, dt, avg_temp, avg_temp_uncertainty, country,
    reason (NULL when valid); typed fields are NULL on invalid lines."""
    prep = prepared_lines(lines).where((F.col("kind") == COUNTRY_KIND) & ~F.col("skip"))
    f = split_quoted("text")
    fld = [F.get(f, i) for i in range(4)]
    reason = _first_failure([
        (F.size(f) >= 4, REASON_FEW_FIELDS),
        (parse_date_text(fld[0]).isNotNull(), REASON_BAD_DATE),
        (is_measure_text(fld[1]) & is_measure_text(fld[2]), REASON_BAD_MEASURE),
        (fld[3] != "", REASON_EMPTY_COUNTRY),
    ])
    parsed = prep.select("file_name", "line_no", *[c for c in ("arrived_at",) if c in prep.columns],
                         fld[0].alias("f0"), fld[1].alias("f1"), fld[2].alias("f2"), fld[3].alias("f3"),
                         reason.alias("reason"))
    valid = F.col("reason").isNull()
    return parsed.select(
        "file_name", "line_no", *[c for c in ("arrived_at",) if c in parsed.columns],
        valid.alias("valid"),
        F.when(valid, parse_date_text("f0")).alias("dt"),
        F.when(valid, parse_measure_text("f1")).alias("avg_temp"),
        F.when(valid, parse_measure_text("f2")).alias("avg_temp_uncertainty"),
        F.when(valid, F.col("f3")).alias("country"),
        "reason")


def parse_global_lines(lines: DataFrame) -> DataFrame:
    """Typed baseline rows of global files (plain comma split, at least 9
    fields): file_name, line_no, valid, dt and the eight measures, NULL when
    invalid, plus reason."""
    prep = prepared_lines(lines).where((F.col("kind") == GLOBAL_KIND) & ~F.col("skip"))
    f = split_plain("text")
    measures_ok = F.lit(True)
    for i in range(1, 9):
        measures_ok = measures_ok & is_measure_text(F.get(f, i))
    reason = _first_failure([
        (F.size(f) >= 9, REASON_FEW_FIELDS),
        (parse_date_text(F.get(f, 0)).isNotNull(), REASON_BAD_DATE),
        (measures_ok, REASON_BAD_MEASURE),
    ])
    parsed = prep.select("file_name", "line_no", *[c for c in ("arrived_at",) if c in prep.columns], f.alias("f"), reason.alias("reason"))
    valid = F.col("reason").isNull()
    return parsed.select(
        "file_name", "line_no", *[c for c in ("arrived_at",) if c in parsed.columns], valid.alias("valid"),
        F.when(valid, parse_date_text(F.get("f", 0))).alias("dt"),
        *[F.when(valid, parse_measure_text(F.get("f", i + 1))).alias(name)
          for i, name in enumerate(GLOBAL_MEASURES)],
        "reason")


def parse_series_lines(lines: DataFrame) -> DataFrame:
    """Both file kinds reduced to what the deviation analysis needs:
    kind, dt and field 1 as a measure (empty read as 0.0), for valid lines
    only. by_country lines need 4 fields, global lines 2; quotes protect
    commas; other fields are not checked."""
    prep = prepared_lines(lines).where(~F.col("skip") & F.col("kind").isin(COUNTRY_KIND, GLOBAL_KIND))
    f = split_quoted("text")
    need = F.when(F.col("kind") == COUNTRY_KIND, F.lit(4)).otherwise(F.lit(2))
    parsed = prep.select("kind", f.alias("f"), need.alias("need"))
    dt = parse_date_text(F.get("f", 0))
    f1 = F.get("f", 1)
    ok = (F.size("f") >= F.col("need")) & dt.isNotNull() & is_measure_text(f1)
    return parsed.where(ok).select(
        "kind", dt.alias("dt"), F.coalesce(parse_measure_text(f1), F.lit(0.0)).alias("value"))


def file_lines(files: DataFrame, root: str) -> DataFrame:
    """Cut whole files (``path``, ``modified``, ``value``), as a file stream
    delivers them, into lines:
    file_name relative to ``root``, line_no (1-based), line, the file's
    first_line and arrived_at (the file's modification time). A final newline
    does not make an extra empty line. Works on batch and streaming frames;
    a streamed micro-batch holds each of its files whole anyway."""
    rel = F.regexp_extract(F.col("path"), "^.*?" + _escape_root(root) + "/(.*)$", 1)
    body = F.split(F.regexp_replace("value", r"\n\z", ""), "\n", -1)
    # The first line is taken once a file; beside the explode it would cut the
    # whole file again for every line.
    cut = files.select(rel.alias("file_name"), F.col("modified").alias("arrived_at"), body.alias("body")).withColumn(
        "first_line", F.element_at("body", 1))
    exploded = cut.select("file_name", "arrived_at", "first_line", F.posexplode("body").alias("pos", "line"))
    return exploded.select("file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "line",
                           "first_line", "arrived_at")


def _whole_files(reader, path: str) -> DataFrame:
    return reader.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modified"), "value")


def read_text_files(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """Read every file under ``root`` as lines: file_name (path relative to
    ``root``), line_no (1-based), line and arrived_at (the file's
    modification time).

    Files are read line by line in splits, so a very large file spreads over
    many tasks. Lines split only at ``\\n``, so carriage returns stay in the
    text. A line's number is its position within its split plus the number
    of lines in the file's earlier splits: per-split counts form a small
    table (one row per split) whose running sums per file are joined back.
    Row ids come from the scan itself, which lists and packs an unchanged
    folder the same way on every evaluation.
    """
    root = root.rstrip("/")
    raw = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
           .option("lineSep", "\n").text(root))
    rel = F.regexp_extract(F.col("_metadata.file_path"), "^.*?" + _escape_root(root) + "/(.*)$", 1)
    rows = raw.select(rel.alias("file_name"), F.col("_metadata.file_block_start").alias("_block"),
                      F.col("_metadata.file_modification_time").alias("arrived_at"),
                      F.monotonically_increasing_id().alias("_rid"), F.col("value").alias("line"))
    splits = rows.groupBy("file_name", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first_rid"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("file_name", "_block", "_first_rid",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    numbered = rows.join(offsets, ["file_name", "_block"])
    line_no = F.col("_before") + F.col("_rid") - F.col("_first_rid") + 1
    return numbered.select("file_name", line_no.cast("long").alias("line_no"), "line", "arrived_at")


def trigger_options(max_files: int | None) -> dict[str, int]:
    """Reader options that bound a micro-batch. Unset, it is bounded by its size,
    so that many small files don't make many micro-batches."""
    return {"maxBytesPerTrigger": MAX_BATCH_BYTES} if max_files is None else {"maxFilesPerTrigger": max_files}


def stream_text_files(spark: SparkSession, root: str, glob: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over ``root/glob`` with the fixed text schema, oldest
    files first, each file read whole and cut into lines (``file_lines``), so
    every line carries its file's first line without a stream-stream join."""
    root = root.rstrip("/")
    list_files_in_few_tasks(spark)
    reader = (spark.readStream.format("text").options(**trigger_options(max_files_per_trigger))
              .option("latestFirst", "false"))
    return file_lines(_whole_files(reader, f"{root}/{glob}"), root)


def _escape_root(root: str) -> str:
    """The root's path without scheme or authority, escaped for a regex."""
    from urllib.parse import urlparse
    return re.escape(urlparse(root).path.rstrip("/"))
