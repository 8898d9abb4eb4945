"""The three line grammars: web access, SSH auth and Windows security exports.

Each grammar is one Java regular expression anchored at the start of the
cleaned line; trailing text is ignored. A line that matches gives one event,
a line that does not gives none.

One match tests a line and cuts it into its fields, however many there are.
Times are rebuilt from their fields (``functions.timefmt``): an impossible
date gives a null timestamp and the event stays.

``split`` compiles any longer pattern anew for every row, so texts are split
at single characters only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import WHITE_SPACE, nonempty_or_null
from ..functions.timefmt import parse_wall_clock, parse_with_offset
from ..schemas import EVENT_FIELDS

# (?U): \s, \S and \w follow Unicode, as in Python's str patterns. Digits stay
# ASCII so that captured numbers always cast.

# Groups: address, ident, user, [time], request, status, size.
ACCESS_PATTERN = (
    r"(?U)^([0-9.]+)\s+([\w.-]+)\s+([\w.-]+)\s+\[([^\]]+)\]\s+"
    r'"([^"]*)"\s+([0-9]+)\s+([0-9]+|-)'
)
# What is read of an access line but its time, whose text may hold the separator.
ACCESS_FIELDS = ("$1", "$3", "$5", "$6", "$7")

# Groups: month, day, time, host, Failed, user, Accepted, method, user,
# address, port.
SSH_MESSAGE = (
    r"\s+(\S+)\s+sshd\[[0-9]+\]:\s+"
    r"(?:(Failed) password for (?:invalid user )?(\S+)|(Accepted) (\S+) for (\S+))"
    r" from ([0-9.]+) port ([0-9]+)"
)
SSH_PATTERN = r"(?U)^(\w+)\s+([0-9]+)\s+([0-9:]+)" + SSH_MESSAGE
SSH_FIELDS = ("$1 $2 $3", "$4", "$5", "$6$9", "$8", "$10", "$11")

# Groups: date, time, event id, quoted description, bare description,
# address, account.
WINDOWS_PATTERN = (
    r'(?U)^([0-9-]+)\s+([0-9:]+),([0-9]+),(?:"([^"]+)"|([^,"]*)),([0-9.]+),(\S+)'
)
WINDOWS_FIELDS = ("$1 $2", "$3", "$4$5", "$6", "$7")

# Windows event ids with a named action; any other id is 'unknown'.
WINDOWS_ACTIONS = {
    4625: "failed_login",
    4624: "successful_login",
    4688: "process_creation",
    4697: "service_installed",
}


def _events(df: DataFrame, fields: dict[str, Column], carry=()) -> DataFrame:
    """Project to the full event schema, null where a format lacks a column, plus ``carry`` columns."""
    cols = []
    for name, dtype in EVENT_FIELDS:
        if name in fields:
            cols.append(fields[name].cast(dtype).alias(name))
        elif name in ("source", "file_path", "line_no"):
            cols.append(F.col(name).cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols, *carry)


def as_events(df: DataFrame, carry=()) -> DataFrame:
    """A table with some of the event columns as events; the other columns are null."""
    return _events(df, {name: F.col(name) for name, _ in EVENT_FIELDS if name in df.columns}, carry)


def _matched(lines: DataFrame, line_col: str, pattern: str, fields: tuple[str, ...], separator: str,
             carry=()) -> DataFrame:
    """Matching lines with their text in ``_line`` and their fields in the array ``_f``.

    A field is made of the pattern's groups; a group without a match is empty. No field but the last may hold
    the separator, which in no matching line follows the first field as it does in the joined text. So the
    joined text equals the line only where nothing matched. Such lines are dropped by ``explode``: a filter
    would be pushed below the match and repeat it.
    """
    kept = ["source", "file_path", "line_no", *carry, "_line"]
    joined = F.regexp_replace("_line", pattern + "(?s:.*)", separator.join(fields))
    cut = lines.withColumn("_line", F.col(line_col)).select(*kept, joined.alias("_joined"))
    found = F.when(F.col("_joined") != F.col("_line"), F.array(F.split("_joined", separator, len(fields))))
    return cut.select(*kept, F.explode(found).alias("_f"))


def access_time_text(line: Column) -> Column:
    """Text inside the first [...] of a matching access line (its fields before hold no brackets)."""
    start = F.instr(line, "[") + 1
    return F.substring(line, start, F.instr(line, "]") - start)


def _field(i: int) -> Column:
    return F.get(F.col("_f"), F.lit(i))


ACCESS_TIME = r"(?U)^[0-9]{1,2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}(?!\S)"
ACCESS_TIME_PATTERN = "d/MMM/yyyy:H:m:s"


def access_time(text: Column) -> Column:
    """'dd/Mon/yyyy:HH:MM:SS' taken from the bracket text before its first white space."""
    return parse_wall_clock(F.regexp_extract(text, ACCESS_TIME, 0), ACCESS_TIME_PATTERN)


ACCESS_OFFSET = r"(?U)^[0-9]{1,2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\s+[+-][0-9]{4}$"


def access_time_utc(text: Column) -> Column:
    """The bracket time shifted to UTC by its '+hhmm' / '-hhmm' offset; null when either is malformed."""
    one_space = F.regexp_replace(text, r"(?U)\s+", " ")
    return F.when(text.rlike(ACCESS_OFFSET), parse_with_offset(one_space, ACCESS_TIME_PATTERN))


def parse_access(lines: DataFrame, line_col: str = "clean", to_utc: bool = False, carry=()) -> DataFrame:
    """Web access lines to events (log_type 'apache_access').

    method is the first request token, else 'UNKNOWN'; path the second, else
    '/'; a user of '-' is null and a size of '-' is 0. With ``to_utc`` the
    wall-clock time is shifted by the line's zone offset, and a missing or
    malformed offset gives a null time.
    """
    m = _matched(lines, line_col, ACCESS_PATTERN, ACCESS_FIELDS, '"', carry)
    request = F.regexp_replace(F.trim(_field(2), F.lit(WHITE_SPACE)), r"(?U)\s+", " ")
    m = m.withColumn("_request", F.split(request, " "))
    user, size = _field(1), _field(4)
    ts_text = access_time_text(F.col("_line"))
    ts = access_time_utc(ts_text) if to_utc else access_time(ts_text)
    return _events(
        m,
        {
            "log_type": F.lit("apache_access"),
            "timestamp": ts,
            "source_ip": _field(0),
            "user": F.when(user != "-", user),
            "method": F.coalesce(nonempty_or_null(F.get("_request", F.lit(0))), F.lit("UNKNOWN")),
            "path": F.coalesce(nonempty_or_null(F.get("_request", F.lit(1))), F.lit("/")),
            "status": _field(3).try_cast("int"),
            "bytes_sent": F.when(size == "-", F.lit(0)).otherwise(size.try_cast("bigint")),
        },
        carry,
    )


SSH_TIME = r"^[A-Za-z]{3} [0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"


def ssh_time(text: Column, year: int) -> Column:
    """'Mon d H:M:S' in the given year."""
    stamped = F.concat(F.lit(f"{int(year):04d} "), text)
    return F.when(text.rlike(SSH_TIME), parse_wall_clock(stamped, "yyyy MMM d H:m:s"))


def parse_ssh(lines: DataFrame, year: int, line_col: str = "clean", carry=()) -> DataFrame:
    """SSH auth lines to failed_login / accepted_login events (log_type 'ssh_auth').

    Other sshd messages, cron, sudo, PAM and ISO-stamped lines give no event.
    """
    m = _matched(lines, line_col, SSH_PATTERN, SSH_FIELDS, "\n", carry)
    failed = _field(2) == "Failed"
    return _events(
        m,
        {
            "log_type": F.lit("ssh_auth"),
            "timestamp": ssh_time(_field(0), year),
            "hostname": _field(1),
            "user": _field(3),
            "action": F.when(failed, F.lit("failed_login")).otherwise(F.lit("accepted_login")),
            "auth_type": F.when(~failed, _field(4)),
            "source_ip": _field(5),
            "port": _field(6).try_cast("int"),
        },
        carry,
    )


WINDOWS_TIME = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"


def windows_time(text: Column) -> Column:
    """'yyyy-mm-dd HH:MM:SS'."""
    return F.when(text.rlike(WINDOWS_TIME), parse_wall_clock(text, "yyyy-M-d H:m:s"))


def windows_action(event_id: Column) -> Column:
    expr = None
    for eid, action in WINDOWS_ACTIONS.items():
        expr = (F.when(event_id == eid, action) if expr is None
                else expr.when(event_id == eid, action))
    return expr.otherwise("unknown")


def parse_windows(lines: DataFrame, strict: bool = False, line_col: str = "clean", carry=()) -> DataFrame:
    """Windows security export lines to events (log_type 'windows_event').

    The description may be double-quoted or bare; ``strict`` accepts only the
    quoted form. Lines with '-' or '::1' as address, or starting with a
    byte-order mark, give no event.
    """
    pattern = WINDOWS_STRICT if strict else WINDOWS_PATTERN
    m = _matched(lines, line_col, pattern, WINDOWS_FIELDS, '"', carry)
    event_id = _field(1).try_cast("int")
    return _events(
        m,
        {
            "log_type": F.lit("windows_event"),
            "timestamp": windows_time(_field(0)),
            "event_id": event_id,
            "description": _field(2),
            "source_ip": _field(3),
            "account": _field(4),
            "action": windows_action(event_id),
        },
        carry,
    )


# Strict form: the same groups, with the bare-description group always empty.
WINDOWS_STRICT = r'(?U)^([0-9-]+)\s+([0-9:]+),([0-9]+),"([^"]+)"(),([0-9.]+),(\S+)'

def event_time(parser: str, line: Column, year: int) -> Column:
    """The event time a line matching the parser's grammar carries (null when impossible)."""
    if parser == "apache":
        return access_time(access_time_text(line))
    if parser == "ssh":
        return ssh_time(F.regexp_replace(line, SSH_PATTERN + "(?s:.*)", SSH_FIELDS[0]), year)
    return windows_time(F.regexp_replace(line, WINDOWS_PATTERN + "(?s:.*)", WINDOWS_FIELDS[0]))


PARSERS = {
    "apache": lambda lines, year, carry=(): parse_access(lines, carry=carry),
    "ssh": lambda lines, year, carry=(): parse_ssh(lines, year, carry=carry),
    "windows": lambda lines, year, carry=(): parse_windows(lines, carry=carry),
}

GRAMMARS = {
    "apache": ACCESS_PATTERN,
    "ssh": SSH_PATTERN,
    "windows": WINDOWS_PATTERN,
}
