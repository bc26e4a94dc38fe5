"""Reading raw exit log lines as trips.

Every line is split exactly once. The split sits behind a one-row ``inline``
generator, which Catalyst cannot push filters through; without it the optimizer
copies the ``split`` into every predicate that reads a field.

Two readers exist because the log jobs select different lines:

* :func:`read_all_logs` reads both layouts through one pass: any file, either
  width, header lines recognised by their first field.
* :func:`read_channel_log` reads one channel's files, keeps only that layout's
  width and drops every line equal to line 1 or 2 of its own file, which is
  how a single-channel log recognises its headers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.fields import (
    CASH_FILE_TAG,
    CASH_WIDTH,
    ELECTRONIC_FILE_TAG,
    ELECTRONIC_WIDTH,
    HEADER_MARKERS,
    LOG_FIELDS,
    LOG_WIDTHS,
    channel_of,
    field,
    split_fields,
)
from ..session import settled_broadcast

CASH = "cash"
ELECTRONIC = "electronic"
ALL = "all"
CHANNELS = (CASH, ELECTRONIC)

_IDENTITY = ("line_id", "file_name", "line_no", "loaded_at")
# Columns of the scanned-log tables: line identity, channel and the seven fields as raw text.
SCAN_COLUMNS = ["file_name", "line_no", "channel", *LOG_FIELDS]


def parse_log_lines(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """Split each line once and expose its width and the seven used fields as raw strings.

    Identity columns present in ``lines`` (line_id, file_name, line_no,
    loaded_at) are kept; ``keep_line`` also keeps the raw text. A field past the
    end of a short line is null.
    """
    keep = [c for c in _IDENTITY if c in lines.columns] + (["line"] if keep_line else [])
    split = lines.select(*keep, F.inline(F.array(F.struct(split_fields(F.col("line")).alias("_fields")))))
    fields = F.col("_fields")
    return split.select(
        *keep,
        channel_of(F.col("file_name")).alias("channel"),
        F.size(fields).alias("width"),
        *[field(fields, i).alias(name) for name, i in LOG_FIELDS.items()],
    )


def is_header(rate_version) -> F.Column:
    """True for the title and rule lines that open each log file."""
    return rate_version.isin(*HEADER_MARKERS)


def read_all_logs(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """Data lines of every log file: 83 or 100 fields from any file, header lines dropped."""
    parsed = parse_log_lines(lines, keep_line)
    return parsed.where(F.col("width").isin(*LOG_WIDTHS) & ~is_header(F.col("rate_version")))


def read_channel_log(lines: DataFrame, channel: str, keep_line: bool = False) -> DataFrame:
    """Data lines of one channel's files, read the way a single-channel log job reads them.

    Keeps files whose name holds the channel tag, drops every line whose text
    equals line 1 or line 2 of the same file, and keeps exactly the channel's
    width (83 for cash, 100 for electronic).
    """
    if channel == CASH:
        tag, width = CASH_FILE_TAG, CASH_WIDTH
    elif channel == ELECTRONIC:
        tag, width = ELECTRONIC_FILE_TAG, ELECTRONIC_WIDTH
    else:
        raise ValueError(f"channel must be {CASH!r} or {ELECTRONIC!r}, not {channel!r}")
    files = lines.where(F.col("file_name").contains(tag))
    heads = files.where(F.col("line_no").isin(1, 2)).select("file_name", "line").distinct()
    body = files.join(settled_broadcast(heads), ["file_name", "line"], "left_anti")
    parsed = parse_log_lines(body, keep_line)
    return parsed.where(F.col("width") == width).withColumn("channel", F.lit(channel))


def read_logs(lines: DataFrame, channel: str = ALL, keep_line: bool = False) -> DataFrame:
    """:func:`read_all_logs` for ``'all'``, else :func:`read_channel_log`."""
    if channel == ALL:
        return read_all_logs(lines, keep_line)
    return read_channel_log(lines, channel, keep_line)


def read_cash_log(lines: DataFrame) -> DataFrame:
    """Cash log data lines with the seven used fields as raw text."""
    return read_channel_log(lines, CASH).select(*SCAN_COLUMNS)


def read_electronic_log(lines: DataFrame) -> DataFrame:
    """Electronic log data lines with the seven used fields as raw text."""
    return read_channel_log(lines, ELECTRONIC).select(*SCAN_COLUMNS)


def read_all_log_fields(lines: DataFrame) -> DataFrame:
    """All log data lines of both layouts with the seven used fields as raw text."""
    return read_all_logs(lines).select(*SCAN_COLUMNS)
