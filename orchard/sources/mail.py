"""Raw mail files: decoding, flattening, labelling and the ``LABEL:TEXT`` corpus.

Mail arrives undecoded (``content binary``), mostly GBK.  Spark's ``decode``
only accepts GBK when the session enables legacy charsets, a session-wide
switch, so decoding runs in an Arrow UDF that leaves the
session untouched.  Everything else is built-in column work.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.functions.text import array_parts
from orchard.session import stored

# A line ends with CRLF, LF or CR.
LINE_END = "\\r\\n|\\n|\\r"
FINAL_LINE_END = "(?:\\r\\n|\\n|\\r)\\z"

# Reading raw files: bytes handed on at once, and bytes and files of a task.
READ_BYTES, TASK_BYTES, TASK_FILES = 1 << 23, 1 << 27, 10_000


def _decoder(charset: str):
    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for part in array_parts(batch):
                yield pa.array([None if b is None else b.decode(charset, errors="replace") for b in part.to_pylist()], pa.string())

    return decode


def decode_text(content: Column, charset: str = "gbk") -> Column:
    """Decode bytes with ``charset``; invalid byte sequences become U+FFFD."""
    return _decoder(charset)(content)


def flatten_lines(text: Column) -> Column:
    """Join the lines of ``text`` with one blank; a final line end adds no line."""
    return F.regexp_replace(F.regexp_replace(text, FINAL_LINE_END, ""), LINE_END, " ")


def header_value(content: Column, name: str, charset: str = "gbk") -> Column:
    """Value of the first header called ``name``, in any letter case, of an undecoded mail; empty if there is none.

    Headers end at the first empty line, and a line that begins with a blank or tab continues the one before.  No byte of a multi-byte character is a line end,
    blank or colon, so the header is cut out before it is decoded, and only its value goes to Python.
    """
    line_end = f"(?>{LINE_END})"
    headers = F.split(F.decode(content, "ISO-8859-1"), f"(?:\\A|{line_end}){line_end}", 2)[0]
    unfolded = F.regexp_replace(headers, f"{line_end}(?=[ \t])", "")
    value = F.regexp_extract(unfolded, f"(?i)(?:\\A|[\r\n]){re.escape(name)}:([^\r\n]*)", 1)
    return F.coalesce(decode_text(F.encode(value, "ISO-8859-1"), charset), F.lit(""))


def address_domain(value: Column) -> Column:
    """Domain of the address in a header's value, in lower case; NULL if it has none.

    The address stands between the last ``<`` and the ``>`` after it, or else is the whole value.
    """
    address = F.regexp_replace(value, "(?s)\\A.*<([^<>]*)>[^<]*\\z", "$1")
    domain = F.lower(F.regexp_extract(address, "(?s)@\\s*([^@]*?)\\s*\\z", 1))
    return F.when(domain != "", domain)


def _opened(root: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", root.rstrip("/")))


def write_file_corpus(mail: DataFrame, root: str) -> int:
    """Write each row's ``content`` to the file FOLDER/FILE below ``root``; returns the number of files.

    Tasks write straight to ``root``, which all executors must reach; a repeated task writes the same files again.
    Folder and file names that can't be one part of a path raise an error.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = _opened(root)
        made = set()
        for batch in batches:
            for row in batch.to_pylist():
                for part in (row["folder"], row["file"]):
                    if part in (None, "", ".", "..") or "/" in part:
                        raise ValueError(f"not a file or folder name: {part!r}")
                folder = f"{base}/{row['folder']}"
                if folder not in made:
                    system.create_dir(folder, recursive=True)
                    made.add(folder)
                with system.open_output_stream(f"{folder}/{row['file']}", compression=None) as out:
                    out.write(row["content"] or b"")
            yield pa.record_batch([pa.array([batch.num_rows])], names=["n"])

    return mail.select("folder", "file", "content").mapInArrow(write, "n long").agg(F.sum("n")).first()[0] or 0


def read_file_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Raw files of a folder tree as ``(folder, file, content)``.

    ``folder`` and ``file`` are the last two parts of each path, whatever characters they have; content is not decoded,
    and empty files have empty content.  One task lists the top folders, others list what is in them, and the files
    are then dealt evenly over tasks that read them.
    """
    def top(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            system, base = _opened(root)
            yield _listing(system.get_file_info(fs.FileSelector(base)))

    def below(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = _opened(root)
        for batch in batches:
            for row in batch.to_pylist():
                found = system.get_file_info(fs.FileSelector(row["path"], recursive=True) if row["size"] is None else [row["path"]])
                yield _listing([f for f in found if f.type == fs.FileType.File])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = _opened(root)
        for batch in batches:
            rows, held = [], 0
            for path in batch.column(0).to_pylist():
                with system.open_input_stream(path, compression=None) as file:
                    rows.append((*path.split("/")[-2:], file.read()))
                held += len(rows[-1][2])
                if held > READ_BYTES:
                    yield _contents(rows)
                    rows, held = [], 0
            yield _contents(rows)

    folders = spark.range(0, 1, 1, 1).mapInArrow(top, "path string, size long")
    files = stored(folders.repartition(spark.sparkContext.defaultParallelism, "path").mapInArrow(below, "path string, size long"), "file-list")
    size, count = files.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    tasks = max(spark.sparkContext.defaultParallelism, size // TASK_BYTES, count // TASK_FILES)
    return files.select("path").repartition(tasks, "path").mapInArrow(read, "folder string, file string, content binary")


def _listing(found: list[fs.FileInfo]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([f.path for f in found], pa.string()), pa.array([f.size for f in found], pa.int64())], names=["path", "size"])


def _contents(rows: list[tuple[str, str, bytes]]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ([], [], [])
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.binary()))], names=["folder", "file", "content"])


def attach_labels(mail: DataFrame, index: DataFrame) -> DataFrame:
    """Left-join each mail file to its index label; unindexed files keep a NULL label."""
    return mail.join(index.select("folder", "file", "label"), ["folder", "file"], "left")


def ingest_mail(mail: DataFrame, index: DataFrame, charset: str = "gbk") -> DataFrame:
    """``(folder, file, label, text)``: labelled, decoded mail flattened to one line."""
    labelled = attach_labels(mail, index)
    return labelled.select(
        "folder",
        "file",
        F.col("label").cast("int").alias("label"),
        flatten_lines(decode_text(F.col("content"), charset)).alias("text"),
    )


def write_labeled_text(df: DataFrame, path: str, by: str = "folder", file_bytes: int = 128 << 20) -> str:
    """Write ``LABEL:TEXT`` lines partitioned by ``by``; a NULL label is written empty.

    A folder gets one file for each ``file_bytes`` of text, whatever the number of tasks, and a large one is written by several tasks.
    Partitions are overwritten dynamically, so a rerun after a stop replaces
    each folder's files instead of adding a second copy.
    """
    lines = df.select(
        F.col(by),
        F.concat(F.coalesce(F.col("label").cast("string"), F.lit("")), F.lit(":"), F.col("text"))
        .alias("value"),
    )
    sizes = lines.groupBy(F.col(by).alias("_of")).agg(F.ceil(F.sum(F.octet_length("value") + 1) / file_bytes).alias("_files"))
    file = F.pmod(F.xxhash64("value"), F.col("_files"))
    laid_out = lines.join(sizes, F.col(by).eqNullSafe(F.col("_of"))).repartition(by, file).select(by, "value")
    (
        laid_out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(by)
        .text(path)
    )
    return path
