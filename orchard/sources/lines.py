"""Line-oriented inputs: one text line per row in a ``value`` column.

Each parser takes the lines as a DataFrame (from ``spark.read.text`` or a
Parquet line table) and returns typed columns.  Dirty lines are dropped by
rule, never by position.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from orchard.functions.text import whitespace_tokens

# Field separators of the edge list: blanks or tabs.
EDGE_FIELD_SEP = "[ \\t]+"
# Separator between a document name and its text.
NAMED_DOC_SEP = ".txt\t"
# Page-feature file: 27 tab fields; the fourth names the category.
SITE_FIELDS = 27
SITE_HEADER_TOKEN = "alchemy_category"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a text file, folder or glob (``value string``); only line feeds end lines."""
    return spark.read.text(path, lineSep="\n")


def write_lines(lines: DataFrame, path: str, col: str = "value") -> str:
    """Write one line for each row; a line feed inside a value would end its line."""
    lines.select(col).write.text(path, lineSep="\n")
    return path


def parse_labeled_text(lines: DataFrame, sep: str = ",", col: str = "value") -> DataFrame:
    """``LABEL<sep>TEXT`` lines split once at the first separator.

    Lines without the separator are dropped; neither part is trimmed.
    """
    v = F.col(col)
    pos = F.instr(v, sep)
    return lines.where(pos > 0).select(
        F.expr(f"substring({col}, 1, instr({col}, '{sep}') - 1)").alias("label"),
        F.expr(f"substring({col}, instr({col}, '{sep}') + {len(sep)})").alias("text"),
    )


def tokenize_labeled_text(parsed: DataFrame, text: str = "text") -> DataFrame:
    """Add ``tokens``: the text lower-cased and split on runs of white space."""
    return parsed.withColumn("tokens", whitespace_tokens(F.col(text)))


def parse_named_documents(lines: DataFrame, col: str = "value") -> DataFrame:
    """``NAME.txt<TAB>TEXT`` lines as ``(name, class, text)``, repeated lines once.

    The class is the first character of the name.  Lines without the
    separator are dropped.
    """
    pos = F.instr(F.col(col), NAMED_DOC_SEP)
    parsed = lines.where(pos > 0).select(
        F.expr(f"substring({col}, 1, instr({col}, '.txt\\t') - 1)").alias("name"),
        F.expr(f"substring({col}, instr({col}, '.txt\\t') + 5)").alias("text"),
    )
    return parsed.distinct().withColumn("class", F.substring("name", 1, 1)).select(
        "name", "class", "text"
    )


def parse_edge_list(lines: DataFrame, col: str = "value") -> DataFrame:
    """Whitespace-separated ``SRC DST`` lines as ``(src, dst)`` bigint edges.

    Empty lines, blank lines and ``#`` comments are skipped, as are lines
    whose first two fields are not integers.  Parallel edges and self-loops
    are kept.
    """
    v = F.col(col)
    trimmed = F.regexp_replace(v, "\\A[ \\t]+|[ \\t]+\\z", "")
    fields = F.split(trimmed, EDGE_FIELD_SEP)
    kept = lines.where(~v.startswith("#")).select(fields.alias("f")).where(
        (F.size("f") >= 2) & (F.get(F.col("f"), 0) != "")
    )
    edges = kept.select(
        F.expr("try_cast(f[0] AS BIGINT)").alias("src"),
        F.expr("try_cast(f[1] AS BIGINT)").alias("dst"),
        F.col("f"),
    )
    integer = "^[+-]?[0-9]+$"
    return edges.where(
        F.col("src").isNotNull()
        & F.col("dst").isNotNull()
        & F.get("f", 0).rlike(integer)
        & F.get("f", 1).rlike(integer)
    ).select("src", "dst")


def parse_site_lines(lines: DataFrame, col: str = "value") -> DataFrame:
    """The quoted, tab-separated page-feature file as typed columns.

    Lines without exactly 27 fields and header lines (wherever they occur) are
    dropped; quotes are removed from every field.  ``features`` holds fields
    5..26 as doubles with ``?`` read as 0.0 and other non-numbers as NULL;
    ``label`` is field 27, and lines with a non-integer label are dropped.
    """
    fields = F.transform(F.split(F.col(col), "\t", -1), lambda f: F.regexp_replace(f, '"', ""))
    parsed = lines.select(fields.alias("f")).where(F.size("f") == SITE_FIELDS)
    parsed = parsed.where(F.get("f", 3) != SITE_HEADER_TOKEN)
    features = F.transform(
        F.slice("f", 5, 22),
        lambda x: F.when(x == "?", F.lit(0.0)).otherwise(x.try_cast("double")),
    )
    out = parsed.select(
        F.get("f", 1).try_cast("bigint").alias("urlid"),
        F.get("f", 3).alias("category"),
        features.alias("features"),
        F.get("f", 26).try_cast("int").alias("label"),
    )
    return out.where(F.col("label").isNotNull())


def parse_label_index(lines: DataFrame, col: str = "value") -> DataFrame:
    """Spam index lines ``LABEL PATH`` as one ``(folder, file, label, n_lines)`` per file.

    The path's third and fourth ``/`` parts are the folder and file.  The
    label is 1 when the word is ``spam`` in any case; if lines for one file
    disagree, spam wins.
    """
    v = F.col(col)
    pos = F.instr(v, " ")
    word = F.expr(f"substring({col}, 1, instr({col}, ' ') - 1)")
    path = F.expr(f"substring({col}, instr({col}, ' ') + 1)")
    entries = lines.where(pos > 0).select(word.alias("word"), path.alias("path"))
    entries = entries.where(F.col("path") != "").select(
        "word", F.split("path", "/", -1).alias("parts")
    )
    entries = entries.where(F.size("parts") >= 4).select(
        F.get("parts", 2).alias("folder"),
        F.get("parts", 3).alias("file"),
        F.when(F.lower("word") == "spam", 1).otherwise(0).alias("label"),
    )
    return entries.groupBy("folder", "file").agg(
        F.max("label").alias("label"), F.count(F.lit(1)).alias("n_lines")
    )


def format_labeled_points(df: DataFrame, label: str, features: list[str]) -> DataFrame:
    """``label,f1 f2 ... fn`` lines; doubles are written in a form that reads back exactly."""
    return df.select(
        F.concat(
            F.col(label).cast("double").cast("string"),
            F.lit(","),
            F.concat_ws(" ", *[F.col(c).cast("double").cast("string") for c in features]),
        ).alias("value")
    )


def parse_labeled_points(lines: DataFrame, col: str = "value") -> DataFrame:
    """``label,f1 f2 ... fn`` lines as ``(label double, features array<double>)``."""
    parts = F.split(F.col(col), ",", 2)
    return lines.select(
        F.get(parts, 0).cast("double").alias("label"),
        F.transform(F.split(F.get(parts, 1), " "), lambda x: x.cast("double")).alias("features"),
    )


def format_libsvm(df: DataFrame, label: str, features: list[str]) -> DataFrame:
    """Sparse ``label i:v ...`` lines, 1-based ascending indices, zero entries left out."""
    entries = [
        F.when(F.col(c).cast("double") != 0.0,
               F.concat(F.lit(f"{i + 1}:"), F.col(c).cast("double").cast("string")))
        for i, c in enumerate(features)
    ]
    return df.select(
        F.concat_ws(" ", F.col(label).cast("double").cast("string"), *entries).alias("value")
    )


def read_libsvm(spark: SparkSession, path: str, num_features: int) -> DataFrame:
    """LIBSVM files as ``(label, features vector)`` with a fixed feature count."""
    return spark.read.format("libsvm").option("numFeatures", num_features).load(path)


# How record files write the characters that would end a field or a line, and the backslash itself.
RECORD_CODES = {"\\": "\\e", "\t": "\\t", "|": "\\p", "\n": "\\n", "\r": "\\r"}
RECORD_NULL = "\\N"


def write_records(df: DataFrame, path: str, sep: str = "\t") -> str:
    """Write ``df`` as text files of one record a line that ``read_records`` reads back exactly.

    ``sep`` is a tab or ``|``.  In fields, a backslash is written as ``\\e``, a tab as ``\\t``, ``|`` as ``\\p``,
    line ends as ``\\n`` and ``\\r``, and NULL as ``\\N``, so every line is one record and files can be split anywhere.
    """
    def field(name: str) -> Column:
        text = F.col(f"`{name}`").cast("string")
        for char, code in RECORD_CODES.items():
            text = F.replace(text, F.lit(char), F.lit(code))
        return F.coalesce(text, F.lit(RECORD_NULL))

    df.select(F.concat_ws(sep, *map(field, df.columns)).alias("value")).write.text(path)
    return path


def read_records(spark: SparkSession, path: str, schema: str, sep: str = "\t") -> DataFrame:
    """Files of ``write_records`` as a table with the columns and types of ``schema``."""
    fields = F.split("value", f"[{sep}]", -1)

    def value(at: int, kind: DataType) -> Column:
        text = F.get(fields, at)
        for char, code in reversed(RECORD_CODES.items()):
            text = F.replace(text, F.lit(code), F.lit(char))
        return F.when(F.get(fields, at) != RECORD_NULL, text).cast(kind)

    columns = StructType.fromDDL(schema)
    return spark.read.text(path).select(*[value(at, c.dataType).alias(c.name) for at, c in enumerate(columns)])


def quoted_fields(line: Column, sep: str = "\t") -> Column:
    """The fields of a delimited line, or NULL where the line is malformed.

    A field has no double quote, or stands in them as a whole: then separators inside are text and a doubled quote means one.
    The quotes around a field aren't part of it.
    """
    # Between the quotes of a line, every second piece is inside a quoted field.  Lines have no line feeds, so these can separate fields.
    pieces = F.transform(F.split(line, '"'), lambda piece, i: F.when(i % 2 == 0, F.replace(piece, F.lit(sep), F.lit("\n"))).otherwise(piece))
    raw = F.split(F.array_join(pieces, '"'), "\n")
    inside = lambda f: F.replace(F.substr(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit(""))
    whole = lambda f: ~f.contains('"') | ((F.length(f) > 1) & f.startswith('"') & f.endswith('"') & ~inside(f).contains('"'))
    value = lambda f: F.when(f.startswith('"'), F.replace(F.substr(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f)
    return F.when(F.forall(raw, whole), F.transform(raw, value))


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = ",", header: bool = False) -> DataFrame:
    """Comma-, tab- or pipe-separated records with an explicit schema; quotes are removed.

    Malformed records become NULL fields rather than failing the job; ``read_checked`` keeps them for repair.
    """
    return spark.read.csv(path, schema=schema, sep=sep, header=header, quote='"', mode="PERMISSIVE")


def read_checked(spark: SparkSession, path: str, fields: dict[str, Callable[[Column], Column]], patterns: dict[str, str], sep: str = "\t",
                 missing: str = "?", header: tuple[str, str] | None = None) -> DataFrame:
    """Delimited files written by others, with malformed lines kept apart in ``bad_line``.

    ``fields`` names the fields in order and says how the text of each becomes a value; ``patterns`` gives the whole form that some must have, unless
    they are ``missing``.  A line with another number of fields, broken quotes, or a field of another form or beyond its type's range
    gives ``bad_line``, the line as it is, and NULL elsewhere.
    Lines in which the field ``header[0]`` is ``header[1]`` are headers, wherever they stand, and give no row.
    """
    names = list(fields)
    rows = read_lines(spark, path).select("value", quoted_fields(F.col("value"), sep).alias("f"))
    if header:
        rows = rows.where(~F.coalesce(F.get("f", names.index(header[0])) == header[1], F.lit(False)))
    text = {name: F.get("f", i) for i, name in enumerate(names)}
    good = F.coalesce(F.size("f") == len(names), F.lit(False))
    for name, pattern in patterns.items():
        formed = text[name].rlike(f"\\A(?:{pattern})\\z") & (fields[name](text[name]).isNotNull() | (text[name] == missing))
        good &= F.coalesce(formed, F.lit(False))
    rows = rows.select("value", good.alias("good"), *[read(text[name]).alias(name) for name, read in fields.items()])
    return rows.select(*[F.when(F.col("good"), F.col(name)).alias(name) for name in names], F.when(~F.col("good"), F.col("value")).alias("bad_line"))
