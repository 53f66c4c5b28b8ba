"""File sources and sinks.

Readers return lazy DataFrames; Spark splits large files across tasks and
prunes unread columns.  Writers fail when the target exists unless a mode is
given, so a finished output is never overwritten by accident.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.functions.csv import plain_fields, quoted_fields
from lineworks.functions.records import first_split, strip_one_cr


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_optional(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a Parquet folder, or None if nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row ``value`` per line of the given text files or folders."""
    return spark.read.text(paths if isinstance(paths, str) else list(paths))


def read_documents(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Lines tagged with the base name of their file: ``doc, value``.

    File names in ``_metadata`` are URL-encoded; they are decoded back so a
    file ``a b.txt`` is the document ``a b.txt``.
    """
    df = read_lines(spark, paths)
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    return df.select(name.alias("doc"), "value")


def split_key_value(df: DataFrame, line: str = "line", sep: str = ",") -> DataFrame:
    """Add ``key`` and ``value``: the text before and after the first ``sep``.

    A line without the separator is all key, with the empty value.  Nothing is
    trimmed, so ``' A1'`` and ``'A1'`` are different keys.
    """
    key, value = first_split(line, sep)
    return df.withColumns({"key": key, "value": value})


def read_key_value(spark: SparkSession, paths: str | Sequence[str], sep: str = ",") -> DataFrame:
    """Keyed text files as ``key, value`` rows (see :func:`split_key_value`)."""
    return split_key_value(read_lines(spark, paths), "value", sep).select("key", "value")


def read_delimited(
    spark: SparkSession,
    lines: DataFrame | str | Sequence[str],
    columns: Sequence[str] | None = None,
    line: str = "line",
    quoted: bool = False,
    keep: Sequence[str] = (),
    sep: str = ",",
) -> DataFrame:
    """Typed-ready string columns from lines of fields separated by ``sep``.

    ``lines`` is either a DataFrame holding the raw text in column ``line``
    or the path(s) of text files to read.  Without ``columns``, the first line read is the
    header that names them (files with headers of their own: :func:`name_fields`).
    One trailing carriage
    return is removed, every copy of the header (the column names joined by
    ``sep``) is dropped, and only lines with exactly ``len(columns)`` fields
    are kept.  With ``quoted`` the fields honour double quotes; otherwise every
    ``sep`` separates.  Columns in ``keep`` are carried through unchanged.
    """
    if not isinstance(lines, DataFrame):
        lines, line = read_lines(spark, lines), "value"
    text = strip_one_cr(line)
    fields = quoted_fields(text, sep) if quoted else plain_fields(text, sep)
    if columns is None:
        first = lines.select(text.alias("text"), fields.alias("names")).first()
        if first is None or first.names is None:
            raise ValueError("the input has no header line to name its columns")
        header, columns = first
    else:
        header = sep.join(columns)
    parsed = lines.select(*keep, text.alias("_text"), fields.alias("_fields"))
    valid = parsed.where((F.col("_text") != header) & (F.size("_fields") == len(columns)))
    return valid.select(*keep, *[F.col("_fields")[i].alias(name) for i, name in enumerate(columns)])


SEPARATORS = {".tsv": "\t", ".psv": "|"}  # by file ending; a comma elsewhere


def name_fields(
    lines: DataFrame, columns: Sequence[str], file: str = "file_name", line_no: str = "line_no", line_id: str = "line_id", line: str = "line"
) -> DataFrame:
    """Rows of files that each name their columns, and may order and separate them, in their own way.

    ``line_id``, ``file``, one string column for each of ``columns`` and ``other``, a map of all
    further fields by name.  A file's header is its line 1 (that with the smallest ``line_id``, if
    there are several); files without one give no rows.  The separator follows the file's ending
    (``SEPARATORS``) and quotes have no meaning.  Copies of the header and lines with another
    number of fields are dropped, a column that the header lacks is NULL, and of a repeated name the
    first field counts.  One trailing carriage return is removed; nothing else is trimmed.

    Headers are a tiny share of the lines, one for each file; adaptive execution broadcasts them
    where they are small and splits the lines of a large file where they are not.
    """
    fields = plain_fields("_text")
    for ending, sep in SEPARATORS.items():
        fields = F.when(F.col(file).endswith(ending), plain_fields("_text", sep)).otherwise(fields)
    rows = lines.select(line_id, file, line_no, strip_one_cr(line).alias("_text"))
    headers = rows.where(F.col(line_no) == 1).groupBy(file).agg(F.min_by("_text", line_id).alias("_text"))
    headers = headers.select(file, F.col("_text").alias("_header"), fields.alias("_names"))

    def place(name: Column) -> Column:
        return F.array_position("_names", name).cast("int") - 1

    further = F.array_except("_names", F.array(*[F.lit(c) for c in columns]))
    headers = headers.withColumns({
        "_places": F.array(*[place(F.lit(c)) for c in columns]), "_further": F.transform(further, lambda n: F.struct(n.alias("name"), place(n).alias("place"))),
    })
    parsed = rows.join(headers, file).where("_text != _header").withColumn("_fields", fields).where("size(_fields) = size(_names)")
    named = [F.get("_fields", F.get("_places", F.lit(i))).alias(c) for i, c in enumerate(columns)]
    other = F.map_from_entries(F.transform("_further", lambda f: F.struct(f["name"], F.get("_fields", f["place"]))))
    return parsed.select(line_id, file, *named, other.alias("other"))


def write_lines(df: DataFrame, path: str, column: str | None = None, mode: str = "errorifexists") -> None:
    """Write one text line per row; fails if ``path`` exists unless ``mode`` says otherwise."""
    col = column or df.columns[0]
    df.select(F.col(col).cast("string")).write.mode(mode).text(path)


def write_key_value(
    df: DataFrame, path: str, key: str, value: str, sep: str = "\t", mode: str = "errorifexists"
) -> None:
    """Write ``key<sep>value`` lines."""
    line = F.concat_ws(sep, F.col(key).cast("string"), F.col(value).cast("string"))
    df.select(line.alias("line")).write.mode(mode).text(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: Sequence[str] = ()) -> None:
    """Write a Parquet table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
