"""DuckDB expressions shared by the SQL statements that check the jobs.

They restate the time rules of ``alertlake.functions.times`` over a column named
``timestamp``: the trimmed text must be a decimal number; the second is its exact
value truncated toward zero; event milliseconds come from double arithmetic;
both are null outside years 1 to 9999.
"""

NUMBER_TEXT = (
    "CASE WHEN regexp_full_match(trim(timestamp), "
    "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN trim(timestamp) END"
)
_SECOND_RAW = (
    f"TRY_CAST(trunc(TRY_CAST(regexp_replace({NUMBER_TEXT}, '([.][0-9]{{18}})[0-9]+', '\\1') "
    "AS DECIMAL(38,18))) AS BIGINT)"
)
SECOND = (
    f"CASE WHEN {_SECOND_RAW} BETWEEN -62135596800 AND 253402300799 THEN {_SECOND_RAW} END"
)
EPOCH_DOUBLE = (
    f"CASE WHEN isfinite(TRY_CAST({NUMBER_TEXT} AS DOUBLE)) "
    f"THEN TRY_CAST({NUMBER_TEXT} AS DOUBLE) END"
)
_MILLIS_RAW = f"TRY_CAST(trunc(({EPOCH_DOUBLE}) * 1000.0) AS BIGINT)"
EVENT_MILLIS = (
    f"CASE WHEN {_MILLIS_RAW} BETWEEN -62135596800000 AND 253402300799999 "
    f"THEN {_MILLIS_RAW} END"
)


def instant(seconds_sql: str) -> str:
    """A UTC instant (naive UTC timestamp) from epoch seconds."""
    return f"make_timestamp(({seconds_sql}) * 1000000)"


def wall_clock(seconds_sql: str) -> str:
    """``yyyy-MM-dd HH:mm:ss`` UTC text from epoch seconds."""
    return f"strftime({instant(seconds_sql)}, '%Y-%m-%d %H:%M:%S')"
