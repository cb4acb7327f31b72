"""Stored fee-schedule archives: member listings and data-member text.

Zip archives are not splittable and Spark has no zip codec, so the only Python
step of the ingest runs here, one archive at a time inside ``mapInPandas``
tasks, which pass on blocks of CSV records. Everything after that (cells, headers,
dates) is plain Spark SQL.
"""

from __future__ import annotations

import codecs
import io
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeledger import schemas
from feeledger.functions.text import CSV_RECORD, file_name, strip_zip

DATA_TOKEN = "RVU"
DATA_EXTENSION = ".csv"
ENCODING = "cp1252"
#: Characters of records passed on at a time, and records at the start that describe the others.
BLOCK_CHARS = 1_000_000
HEAD_RECORDS = 10
RECORD = re.compile(CSV_RECORD)
OPEN_FIELD = re.compile('(?:^|,)"')

# The task functions below are shipped by value, so executors need not have
# this package installed; they only use the standard library and pandas.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
# What reading a damaged, encrypted or unusually compressed member raises.
UNREADABLE = (zipfile.BadZipFile, zlib.error, OSError, EOFError, ValueError, RuntimeError, NotImplementedError)
_MEMBER_COLUMNS = schemas.ARCHIVE_MEMBERS.fieldNames()
_BLOCK_COLUMNS = schemas.DATA_MEMBERS.fieldNames()


def with_release(archives: DataFrame) -> DataFrame:
    """Archives with ``release``: the file name after the last ``/`` less one final ``.zip``."""
    return archives.withColumn("release", strip_zip(file_name(F.col("path"))))


def spread(archives: DataFrame) -> DataFrame:
    """Archives spread over tasks, about one archive per task.

    A zip is decompressed by one task, so the archives (few, each large) are
    hash-distributed by path over as many partitions as there are archives,
    capped by the cluster's parallelism; the row count comes from file footers.
    """
    spark = archives.sparkSession
    n = max(1, min(archives.count(), spark.sparkContext.defaultParallelism))
    return archives.repartition(n, "path")


def _open(content: bytes | None) -> zipfile.ZipFile | None:
    if content is None:
        return None
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        archive.infolist()
        return archive
    except (zipfile.BadZipFile, OSError, ValueError, EOFError):
        return None


def _list_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for release, path, content in zip(batch["release"], batch["path"], batch["content"]):
            archive = _open(content)
            if archive is None:
                rows.append((release, path, None, None, None, False))
                continue
            for no, info in enumerate(archive.infolist()):
                rows.append((release, path, no, info.filename, info.file_size, True))
        yield pd.DataFrame(rows, columns=_MEMBER_COLUMNS).astype(
            {"member_no": "Int32", "size": "Int64"}
        )


def expand_archives(archives: DataFrame) -> DataFrame:
    """One row per member of each archive, in archive order, with its uncompressed size.

    A file that does not open as a zip (not an archive, or truncated) gives one
    row with null member fields and ``readable`` false. Columns:
    ``release, path, member_no, member, size, readable``.
    """
    return with_release(spread(archives)).select("release", "path", "content").mapInPandas(
        _list_members, schemas.ARCHIVE_MEMBERS
    )


def is_data_member(name: str, token: str = DATA_TOKEN, extension: str = DATA_EXTENSION) -> bool:
    """The data-member rule: the token in any case and the extension in exact case."""
    return token.upper() in name.upper() and extension in name


def _read_texts(archive: zipfile.ZipFile, info: zipfile.ZipInfo, encoding: str, size: int) -> Iterator[str]:
    """The member's text in parts of about ``size`` bytes."""
    decoder = codecs.getincrementaldecoder(encoding)()
    with archive.open(info) as member:
        while part := member.read(size):
            yield decoder.decode(part)
    yield decoder.decode(b"", final=True)


def record_blocks(texts: Iterator[str], least: int) -> Iterator[list[str]]:
    """The CSV records of a text that comes in parts, in lists of about ``least`` characters.

    A record is passed on once the text behind it shows where it ends. So at most a block
    is held, unless a quote opens a field and is never closed: then the rest is held,
    as the closing quote could still come.
    """
    pending, wanted = "", least
    for text in texts:
        pending += text
        if len(pending) < wanted:
            continue
        found, end = [], 0
        for match in RECORD.finditer(pending):
            if match.end() == len(pending) or OPEN_FIELD.search(match[0]) and match[0].count('"') % 2:
                break
            found.append(match[0])
            end = match.end()
        if found:
            yield found
        pending = pending[end:]
        wanted = least + 2 * len(pending) if len(pending) > least else least
    yield RECORD.findall(pending)


def _blocks_of(archive: zipfile.ZipFile, info: zipfile.ZipInfo, encoding: str) -> Iterator[tuple[int, list[str], list[str]]]:
    """Each block's first row number, the member's first records and the block's records."""
    for _ in _read_texts(archive, info, encoding, BLOCK_CHARS):
        pass  # a damaged member is found before any of it is passed on
    head, first_row, waiting = [], 0, []
    for records in record_blocks(_read_texts(archive, info, encoding, BLOCK_CHARS), BLOCK_CHARS):
        waiting += records
        if len(waiting) < HEAD_RECORDS and not head:
            continue
        head = head or waiting[:HEAD_RECORDS]
        if waiting:
            yield first_row, head, waiting
        first_row, waiting = first_row + len(waiting), []
    if waiting or not first_row:
        yield 0, waiting, waiting


def _member_reader(token: str, extension: str, encoding: str):
    def blocks(release: str, path: str, content: bytes | None) -> Iterator[tuple]:
        archive = _open(content)
        if archive is None:
            yield release, path, None, None, 0, None, None, "not a zip"
            return
        members = enumerate(archive.infolist())
        no, info = next((m for m in members if is_data_member(m[1].filename, token, extension)), (None, None))
        if info is None:
            yield release, path, None, None, 0, None, None, "no data member"
            return
        try:
            for first_row, head, records in _blocks_of(archive, info, encoding):
                yield release, path, no, info.filename, first_row, head, records, None
        except UNREADABLE as err:
            yield release, path, no, info.filename, 0, None, None, f"unreadable member: {type(err).__name__}"

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in zip(batch["release"], batch["path"], batch["content"]):
                for block in blocks(*row):
                    yield pd.DataFrame([block], columns=_BLOCK_COLUMNS).astype({"member_no": "Int32"})

    return read


def read_data_members(
    archives: DataFrame,
    token: str = DATA_TOKEN,
    extension: str = DATA_EXTENSION,
    encoding: str = ENCODING,
) -> DataFrame:
    """The CSV records of each archive's data member, in blocks.

    The member rule is applied inside the task so that only the chosen member is
    decompressed, part by part: a task holds one block of records, however long the
    member is. Each block repeats the member's first records (``head``), which say how
    to read the others. ``problem`` names why an archive has no records: ``not a zip``,
    ``no data member`` or an unreadable member; such an archive, and one with an empty
    member, has a single row. Columns:
    ``release, path, member_no, member, first_row, head, records, problem``.
    """
    return with_release(spread(archives)).select("release", "path", "content").mapInPandas(
        _member_reader(token, extension, encoding), schemas.DATA_MEMBERS
    )
