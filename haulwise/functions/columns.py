"""Text, time, key and code expressions.

All functions take and return ``Column`` objects.  Timestamps are
``TIMESTAMP_NTZ`` holding UTC wall-clock time; they are turned into text with a
plain cast, never with ``date_format``, so the session time zone cannot shift
them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes when called without arguments:
# every code point below U+3001 for which str.isspace() is true (U+3000 is the
# highest such character).  Partner-facing values are stripped with this set.
PY_WHITESPACE = "".join(chr(i) for i in range(0x3001) if chr(i).isspace())

# EDI 214 shipment status codes for stop event types, matched exactly.
EVENT_TYPE_CODES = {
    "Driver Arrival": "X3",
    "In-Gate Loaded": "X3",
    "In-Gate Empty": "X3",
    "Terminal Arrival": "X3",
    "Bobtail In": "X3",
    "Driver Departure": "X1",
    "Out-Gate Loaded": "X1",
    "Terminal Departure": "X1",
    "Bobtail Out": "X1",
    "Hook Loaded": "AF",
    "Hook Empty": "AF",
    "Drop Loaded": "CP",
    "Drop Empty": "CP",
    "Drop Unloading Begin": "X6",
    "Notification": "A9",
}
DEFAULT_EVENT_CODE = "A9"
DEFAULT_REASON_CODE = "NS"

KEY_SEPARATOR = "|"
LEDGER_BODY_LIMIT = 8000


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove leading and trailing white space as Python's ``str.strip`` does."""
    return F.btrim(col(c), F.lit(PY_WHITESPACE))


def strip_spaces(c) -> Column:
    """Remove leading and trailing ASCII spaces only, as SQL ``TRIM`` does."""
    return F.btrim(col(c), F.lit(" "))


def first_usable(*stripped) -> Column:
    """The first of some ``strip``-ped texts that is neither empty nor UNKNOWN in any case; NULL when none is."""
    return F.coalesce(*[F.when((col(s) != F.lit("")) & (F.upper(col(s)) != F.lit("UNKNOWN")), col(s)) for s in stripped])


def first_list_item(c) -> Column:
    """Text before the first comma: '' for ',B', the whole text without a comma."""
    return F.split_part(col(c), F.lit(","), F.lit(1))


def optional_text(c) -> Column:
    """NULL for NULL or empty text; white space is kept."""
    return F.nullif(col(c), F.lit(""))


def stop_sequence(c) -> Column:
    """Stop sequence truncated to an integer, kept only when at least 1."""
    n = col(c).try_cast("int")
    return F.when(n >= F.lit(1), n)


def _iso_text(ts) -> Column:
    # Cast is independent of the session zone; fraction digits are trimmed.
    return F.replace(col(ts).cast("string"), F.lit(" "), F.lit("T"))


def zulu_datetime(ts) -> Column:
    """UTC text in whole seconds, fraction dropped (not rounded), ending in Z."""
    return F.concat(F.substring(_iso_text(ts), 1, 19), F.lit("Z"))


def key_time(ts) -> Column:
    """ISO text with six fraction digits, or none when the microseconds are 0."""
    t = _iso_text(ts)
    return F.when(F.length(t) > F.lit(19), F.rpad(t, 26, "0")).otherwise(t)


def natural_key(*parts) -> Column:
    """Lower-case hex SHA-256 of the parts joined by '|', NULL parts as ''."""
    texts = [F.coalesce(col(p).cast("string"), F.lit("")) for p in parts]
    return F.sha2(F.concat_ws(KEY_SEPARATOR, *texts), 256)


def event_code(event_type) -> Column:
    """EDI 214 code of an event type by exact match; A9 for anything else."""
    pairs = []
    for name, code in EVENT_TYPE_CODES.items():
        pairs += [F.lit(name), F.lit(code)]
    mapping = F.create_map(*pairs)
    return F.coalesce(F.try_element_at(mapping, col(event_type)), F.lit(DEFAULT_EVENT_CODE))


def reason_code(c) -> Column:
    """The late-arrival reason, or NS when it is NULL or empty."""
    return F.coalesce(F.nullif(col(c), F.lit("")), F.lit(DEFAULT_REASON_CODE))


def classify_response(code) -> Column:
    """Delivery status of a reply code; NULL means no reply (transport error).

    2xx is sent; 3xx, 408, 425, 429, 5xx and no reply are transient and
    retried; every other code is a permanent rejection.
    """
    c = col(code)
    transient = (
        c.isNull()
        | c.between(300, 399)
        | c.isin(408, 425, 429)
        | c.between(500, 599)
    )
    return (
        F.when(c.between(200, 299), F.lit("sent"))
        .when(transient, F.lit("failed_transient"))
        .otherwise(F.lit("failed_permanently"))
    )


def ledger_body(c) -> Column:
    """Reply body as the ledger keeps it: first 8,000 characters, NULL as ''."""
    return F.coalesce(F.substring(col(c), 1, LEDGER_BODY_LIMIT), F.lit(""))


def row_json(*cols: str) -> Column:
    """The named columns as a JSON object, NULLs kept, times as key text."""
    fields = []
    for name in cols:
        fields.append(F.col(name).alias(name))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def to_utc_naive(value):
    """A datetime or ISO text as a naive UTC datetime.

    Naive values are taken as UTC already; aware values are converted.
    """
    from datetime import datetime, timezone

    if not isinstance(value, datetime):
        value = datetime.fromisoformat(str(value))
    if value.tzinfo is not None:
        value = value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def ntz_lit(value) -> Column:
    """A ``TIMESTAMP_NTZ`` literal that no session time zone can shift."""
    text = to_utc_naive(value).isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")


def utc_wall_clock(c) -> Column:
    """A zoned ``TIMESTAMP`` as its UTC wall-clock ``TIMESTAMP_NTZ``.

    A plain cast would give the wall-clock of the session zone; going through
    epoch microseconds keeps the instant exact whatever the session zone.
    """
    secs = (F.unix_micros(col(c)) / F.lit(1000000)).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=secs)
