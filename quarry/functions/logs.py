"""Access-log line parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An accepted access-log line: host, bracketed time with a zone offset, a
# request with an HTTP/d.d protocol, a status and a numeric byte count.
# Groups: 1 host, 2 time, 3 path, 4 bytes.  \z ends the line where $ would
# also match before a final line break.
LOG_PATTERN = r'^(\S+) - - \[(\S+) [+-]\d+\] "[A-Z]+ (\S+) HTTP/\d\.\d" \d+ (\d+)\z'

# The status of an accepted line, between the request and the byte count.
STATUS_PATTERN = r'" (\d+) \d+\z'

# The time field, dd/MMM/yyyy:HH:mm:ss.
LOG_TIME_PATTERN = r"^\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2}\z"

# English month abbreviations in calendar order.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def log_fields(line: Column) -> Column:
    """The four groups of LOG_PATTERN as an array [host, time, path, bytes],
    for a line known to match (see is_log_line).

    The match is rewritten to its groups joined by single spaces and split
    again: the groups are runs of non-space characters, so the split is
    exact, and one rewrite replaces one extraction per group."""
    return F.split(F.regexp_replace(line, LOG_PATTERN, "$1 $2 $3 $4"), " ")


def is_log_line(line: Column) -> Column:
    """True when the whole line matches LOG_PATTERN; false for null lines."""
    return F.coalesce(line.rlike(LOG_PATTERN), F.lit(False))


def wall_clock(text: Column) -> Column:
    """dd/MMM/yyyy:HH:mm:ss as a timestamp without zone, the time as written.
    Impossible dates (day 32, second 60, unknown month) give null, never an
    error, so one bad line cannot fail a job.  One regex checks the shape;
    the parts are then cut at fixed positions."""

    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).try_cast("int")

    # Month names match in any letter case, as in common date parsers.
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.initcap(F.substring(text, 4, 3))).cast("int")
    valid = text.rlike(LOG_TIME_PATTERN) & (month > 0) & (part(19, 2) < 60)
    return F.when(valid, F.try_make_timestamp_ntz(part(8, 4), month, part(1, 2), part(13, 2), part(16, 2), part(19, 2)))
