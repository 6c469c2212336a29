"""Members of ZIP archives as rows, still packed, so that they can be spread over tasks.

Archives are listed first: each member that is wanted is cut out of its archive without being unpacked. A
large archive therefore takes one task only for copying, and its members are unpacked and read by many.
"""

from __future__ import annotations

import io
import re
import struct
import zipfile
import zlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MEMBERS = "path string, archive string, member string, method int, packed binary"
#: Bytes of unpacked text that a task holds before it passes them on.
TEXT_AT_ONCE = 8 << 20


def archive_members(archives: DataFrame, wanted: str) -> DataFrame:
    """List the members of archives, given as rows of path and content.

    Members whose whole name matches the pattern ``wanted`` come with their packed content; for the others
    ``packed`` is null.
    """
    def members(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                rows = []
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    for info in zf.infolist():
                        if info.is_dir():
                            continue
                        packed = None
                        if re.fullmatch(wanted, info.filename):
                            if info.flag_bits & 1:
                                raise ValueError(f"{path}: {info.filename} is encrypted")
                            # The content follows a header of 30 bytes, the name and an extra field.
                            name, extra = struct.unpack_from("<HH", content, info.header_offset + 26)
                            start = info.header_offset + 30 + name + extra
                            packed = content[start:start + info.compress_size]
                        rows.append((path, path.rsplit("/", 1)[-1], info.filename, info.compress_type, packed))
                yield pd.DataFrame(rows, columns=["path", "archive", "member", "method", "packed"])

    return archives.select("path", "content").mapInPandas(members, MEMBERS)


def _unpack(batches):
    for pdf in batches:
        rows, size = [], 0
        for path, archive, member, method, packed in zip(*[pdf[c] for c in ("path", "archive", "member", "method", "packed")]):
            if method not in (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED):
                raise ValueError(f"unknown packing method {method}")
            plain = packed if method == zipfile.ZIP_STORED else zlib.decompress(packed, -zlib.MAX_WBITS)
            rows.append((path, archive, member, plain.decode("utf-8-sig")))
            size += len(plain)
            # Texts are passed on as they are unpacked: packed, a task's members may be a small part of their size.
            if size >= TEXT_AT_ONCE:
                yield pd.DataFrame(rows, columns=["path", "archive", "member", "value"])
                rows, size = [], 0
        yield pd.DataFrame(rows, columns=["path", "archive", "member", "value"])


def member_texts(members: DataFrame) -> DataFrame:
    """Unpack members to their text: path, archive, member and value. Members without content drop."""
    spread = members.where(F.col("packed").isNotNull()).repartition("archive", "member")
    return spread.mapInPandas(_unpack, "path string, archive string, member string, value string")


def archive_files(spark: SparkSession, paths) -> DataFrame:
    """One row per archive: path and content."""
    return spark.read.format("binaryFile").load(paths).select("path", "content")
