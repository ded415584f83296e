"""Readers for delivered text layouts.

Every reader returns a DataFrame and keeps parsing inside Spark: CSV through
the built-in reader or ``from_csv``, other layouts through ``read.text`` and
one projection of string functions, so parsing is split across tasks like
any scan.  Numbers that do not parse become NULL (``try_cast``), never an
error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Data-dictionary type names and the Spark types they stand for.
DICTIONARY_TYPES = {"text": T.StringType(), "numeric": T.DoubleType()}


def read_delimited(spark: SparkSession, paths, schema: str | T.StructType | None = None,
                   sep: str = ",", header: bool = False, trim: bool = True) -> DataFrame:
    """Comma, tab or space separated files.

    With a schema, columns are taken by position and unparseable numbers
    become NULL; without one, names come from the header and types are
    inferred (one extra pass over the data).
    """
    reader = spark.read.option("sep", sep).option("header", header).option("mode", "PERMISSIVE")
    if trim:
        reader = reader.option("ignoreLeadingWhiteSpace", True).option("ignoreTrailingWhiteSpace", True)
    if schema is None:
        return reader.option("inferSchema", True).csv(paths)
    return reader.schema(schema).csv(paths)


def dictionary_schema(dictionary: DataFrame, name: str = "field_name", kind: str = "data_type") -> T.StructType:
    """A schema from a data-dictionary table of (field name, Text or Numeric).

    Unknown type names are read as text.  The dictionary is small (one row
    per field) and is read to the driver once.
    """
    fields = []
    for row in dictionary.select(name, kind).collect():
        dtype = DICTIONARY_TYPES.get(str(row[kind]).strip().lower(), T.StringType())
        fields.append(T.StructField(str(row[name]).strip(), dtype, True))
    return T.StructType(fields)


def positional_schema(n: int, text_positions: Sequence[int] = (), prefix: str = "_c") -> T.StructType:
    """Generated column names ``_c0 .. _c{n-1}``: doubles except the given text positions."""
    text = set(text_positions)
    return T.StructType([T.StructField(f"{prefix}{i}", T.StringType() if i in text else T.DoubleType(), True)
                         for i in range(n)])


def read_with_dictionary(spark: SparkSession, paths, dictionary: DataFrame, sep: str = ",",
                         header: bool = True) -> DataFrame:
    """Delimited files typed by a data-dictionary table."""
    return read_delimited(spark, paths, dictionary_schema(dictionary), sep=sep, header=header)


def fixed_width_fields(record, layout: Sequence[tuple[str, int, int]]) -> list:
    """Numeric fields of a fixed-width line, NULL when blank, partly blank or past the end."""
    out = []
    for name, start, length in layout:
        text = F.substring(record, start, length)
        complete = (F.length(record) >= start + length - 1) & ~text.contains(" ")
        out.append(F.when(complete & text.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"),
                          text.try_cast("double")).alias(name))
    return out


def read_fixed_width(spark: SparkSession, paths, layout: DataFrame | Sequence[tuple[str, int, int]],
                     keep_line: bool = False) -> DataFrame:
    """Fixed-width lines parsed by a layout of (name, 1-based start, length).

    ``layout`` may be a table with columns (col, name, len); rows with any
    NULL are skipped.
    """
    if isinstance(layout, DataFrame):
        rows = (layout.where(F.col("col").isNotNull() & F.col("name").isNotNull() & F.col("len").isNotNull())
                .orderBy("col").collect())
        layout = [(r["name"], int(r["col"]), int(r["len"])) for r in rows]
    lines = spark.read.text(paths)
    cols = fixed_width_fields(F.col("value"), layout)
    return lines.select(*(["value"] if keep_line else []), *cols)


def read_positional(spark: SparkSession, paths, fields: dict[str, tuple[int, str]], sep: str = ",") -> DataFrame:
    """Keep chosen fields of headerless lines: ``{name: (0-based index, type)}``.

    Missing trailing fields give NULL; values that do not parse give NULL.
    """
    parts = F.split(F.col("value"), sep)
    cols = [F.try_element_at(parts, F.lit(i + 1)).try_cast(t).alias(name) if t != "string"
            else F.try_element_at(parts, F.lit(i + 1)).alias(name)
            for name, (i, t) in fields.items()]
    return spark.read.text(paths).select(*cols)


def read_tokenized(spark: SparkSession, paths, leading: Sequence[tuple[str, str]], rest: str) -> DataFrame:
    """Whitespace-separated lines: the leading tokens by name and type, the remainder kept whole.

    The remainder (such as a many-word name) keeps its inner spacing; the
    first token of the name is not repeated and one-letter words survive.
    """
    n = len(leading)
    parts = F.split(F.trim(F.col("value")), " +", n + 1)
    cols = []
    for i, (name, t) in enumerate(leading):
        token = F.try_element_at(parts, F.lit(i + 1))
        cols.append((token if t == "string" else token.try_cast(t)).alias(name))
    cols.append(F.try_element_at(parts, F.lit(n + 1)).alias(rest))
    return spark.read.text(paths).where(F.trim("value") != "").select(*cols)


def as_struct(spark: SparkSession, schema: str | T.StructType) -> T.StructType:
    """A StructType from a DDL string or a StructType."""
    return schema if isinstance(schema, T.StructType) else spark.createDataFrame([], schema).schema


def ddl(struct: T.StructType) -> str:
    """The DDL text of a schema, as ``from_csv`` takes it."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in struct.fields)


def read_report(spark: SparkSession, path: str, schema: str | T.StructType, skip: int) -> DataFrame:
    """Quoted CSV reports whose first ``skip`` lines are a preamble.

    ``path`` is a file or a folder of reports.  Lines are numbered upwards
    within each piece of a file that a task reads, so the preamble is what
    comes first in a file's first piece; lines like it further down are kept.
    The others are parsed with ``from_csv``, which keeps quoted commas inside
    a field and turns unparseable numbers into NULL.
    """
    lines = spark.read.text(path).select(
        "value", F.monotonically_increasing_id().alias("at"), F.col("_metadata.file_path").alias("file"),
        (F.col("_metadata.file_block_start") == 0).alias("first_piece"))
    tops = lines.where("first_piece").groupBy("file").agg(F.min("at").alias("top"))
    body = lines.join(tops, "file").where(~F.col("first_piece") | (F.col("at") >= F.col("top") + skip))
    parsed = body.select(F.from_csv(F.col("value"), ddl(as_struct(spark, schema)),
                                    {"mode": "PERMISSIVE"}).alias("r"))
    return parsed.select("r.*")


def read_yearly(spark: SparkSession, paths, schema: str | T.StructType, sep: str = ",",
                header: bool = False, year_column: str = "file_year",
                year_pattern: str = r"([0-9]{4})\.csv") -> DataFrame:
    """Yearly delivery files (``YYYY.csv``, as files or folders) read as one table.

    The year comes from the file path, so a reading delivered late in a
    later year's file keeps the delivery year beside its own date.
    """
    df = (spark.read.option("sep", sep).option("header", header).option("recursiveFileLookup", True)
          .schema(schema).csv(paths))
    year = F.regexp_extract(F.col("_metadata.file_path"), year_pattern, 1).try_cast("int")
    return df.withColumn(year_column, year)


def drop_repeated_headers(df: DataFrame) -> DataFrame:
    """Rows that repeat the header line (every column holding its own name) are dropped."""
    cond = None
    for c in df.columns:
        same = F.col(c).cast("string") == F.lit(c)
        cond = same if cond is None else cond & same
    return df.where(~F.coalesce(cond, F.lit(False))) if cond is not None else df


def consolidate(spark: SparkSession, dirs, out: str, pattern: str | None = None, sep: str = ",",
                schema: str | T.StructType | None = None, fmt: str = "parquet") -> str:
    """Read every matching delimited file under ``dirs`` and write them as one dataset.

    Each file's header gives the names and is dropped; header lines repeated
    inside files (as appends to an existing file produce them) are dropped
    too.  With a schema, columns are then cast by name (NULL where a value
    does not parse).
    """
    reader = spark.read.option("sep", sep).option("header", True)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    df = drop_repeated_headers(reader.csv(dirs))
    if schema is not None:
        df = df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name)
                         for f in as_struct(spark, schema).fields])
    writer = df.write.mode("errorifexists")
    if fmt == "csv":
        writer.option("header", True).option("sep", sep).csv(out)
    else:
        writer.format(fmt).save(out)
    return out
