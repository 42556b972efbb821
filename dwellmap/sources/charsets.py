"""Transcode lines from other charsets, such as GBK or Windows-1252, to UTF-8.

Spark's text reader preserves a line's raw bytes, but its ``decode`` supports few charsets and fails
the job on an invalid byte. Lines are therefore transcoded in Arrow batches, inside the scan task.
"""

import codecs

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from dwellmap.functions import ColumnOrName, as_column

UTF8 = "utf-8"


def check_charset(charset: str) -> str:
    """Validate a charset and return its canonical name.

    The charset must be ASCII-compatible so that line endings can be detected.
    """
    try:
        extends_ascii = all(
            bytes([code]).decode(charset, "replace") == chr(code) for code in range(128)
        )
    except LookupError as error:
        raise ValueError(f"unknown charset: {charset}") from error
    if not extends_ascii:
        raise ValueError(f"the charset must extend ASCII, which {charset} does not")
    return codecs.lookup(charset).name


def as_utf8(line: ColumnOrName, charset: str) -> Column:
    """Transcode a line from ``charset`` to UTF-8. This is a no-op if the charset is already UTF-8.

    The result is valid UTF-8 if and only if the line is valid in its charset, so a parser can reject
    malformed lines without knowing the source encoding. Nulls are preserved.
    """
    charset = check_charset(charset)
    if charset == UTF8:
        return as_column(line)

    def transcode(raw: bytes) -> bytes:
        return raw.decode(charset, "surrogateescape").encode(UTF8, "surrogatepass")

    @arrow_udf("binary")
    def transcode_batch(lines: pa.Array) -> pa.Array:
        return pa.array(
            [raw and transcode(raw) for raw in lines.to_pylist()], pa.binary()
        )

    return transcode_batch(as_column(line).cast("binary")).cast("string")
