"""Parse tables of JSON log lines into typed log rows, failing on a bad line.

The check of each line sits inside a generator (``inline`` over a one-element
array) whose element raises when the line is bad.  A generator decides the row
count, so the optimizer can neither prune it away under ``count()`` nor let a
later filter skip it; and the line is parsed once, in the projection below it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions import records
from loglens.schemas import LOG_FIELDS, SQL_LOG_FIELDS

_RAW = "_loglens_raw"
_KEYS = "_loglens_keys"
_LINE = "_loglens_line"
_SNIPPET = 120


def _failure(mode: str, what: str, head: Column) -> Column:
    text = F.concat(
        F.lit(f"log line rejected by the {mode} parse ({what}): "),
        F.coalesce(head, F.lit("<null>")),
    )
    return F.raise_error(text)


def parse_lines(
    lines: DataFrame,
    mode: str,
    *,
    fields=LOG_FIELDS,
    value_col: str = "value",
    keep: tuple[str, ...] = (),
    require_keys: tuple[str, ...] = (),
    require_values: tuple[str, ...] = (),
) -> DataFrame:
    """Parse the ``value_col`` lines of ``lines`` under ``mode``; any bad line fails the job.

    ``fields`` picks and orders the output log fields, ``keep`` passes other
    input columns through in front of them.  ``require_keys`` are keys that
    must be present even where the mode allows them absent (a null value counts
    as present), and ``require_values`` fields that must be non-null.
    """
    if mode not in records.MODES:
        raise ValueError(f"unknown parse mode {mode!r}; expected one of {records.MODES}")
    line = F.col(value_col)
    staged = [F.col(c) for c in keep]
    staged.append(records.raw_record(line, single_quotes=(mode == "lenient")).alias(_RAW))
    if records.needs_keys(mode) or require_keys:
        staged.append(records.line_keys(line).alias(_KEYS))
    # Only the head of a line travels with it, for the message of a failure.
    staged.append(F.substring(line, 1, _SNIPPET).alias(_LINE))
    parsed = lines.select(*staged)

    raw = F.col(_RAW)
    keys = F.col(_KEYS) if (records.needs_keys(mode) or require_keys) else None
    checks = [(records.mode_ok(raw, keys, mode), "not a valid log record")]
    for name in require_keys:
        checks.append((F.coalesce(records.key_present(keys, name), F.lit(False)), f"no {name} key"))
    typed = dict(zip(LOG_FIELDS, records.typed_fields(raw, mode, LOG_FIELDS)))
    for name in require_values:
        checks.append((typed[name].isNotNull(), f"{name} is null"))

    # Evaluate every check and typed value in one projection over the parsed
    # record, so the generator above only picks the struct or raises.
    out_fields = list(keep) + list(fields)
    outcomes = [F.coalesce(cond, F.lit(False)).alias(f"_ok{i}") for i, (cond, _) in enumerate(checks)]
    evaluated = parsed.select(
        *[F.col(c) for c in keep],
        *[typed[name] for name in fields],
        *outcomes,
        F.col(_LINE),
    )
    record = F.struct(*[F.col(c) for c in out_fields])
    guarded = record
    for i in reversed(range(len(checks))):
        guarded = F.when(F.col(f"_ok{i}"), guarded).otherwise(_failure(mode, checks[i][1], F.col(_LINE)))
    return evaluated.select(F.inline(F.array(guarded)))


def parse_logs_open(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Open parse: keys among the nine log keys, absent keys and nulls load as null."""
    return parse_lines(lines, "open", value_col=value_col)


def parse_logs_exact(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Exact parse: exactly the nine keys, only ``lat``/``lng`` null, integer counts."""
    return parse_lines(lines, "exact", value_col=value_col)


def parse_logs_lenient(lines: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Lenient parse in SQL field order: unknown keys ignored, quoted integers coerced."""
    return parse_lines(lines, "lenient", fields=SQL_LOG_FIELDS, value_col=value_col, keep=keep)


def drop_user_agent(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Open parse that also requires the ``user_agent`` key, then drops that field."""
    fields = tuple(f for f in LOG_FIELDS if f != "user_agent")
    return parse_lines(lines, "open", fields=fields, value_col=value_col, require_keys=("user_agent",))


def filter_small_responses(lines: DataFrame, limit: int = 120, value_col: str = "value") -> DataFrame:
    """Open parse requiring ``num_bytes``; keep rows with ``num_bytes < limit``."""
    parsed = parse_lines(lines, "open", value_col=value_col, require_values=("num_bytes",))
    return parsed.where(F.col("num_bytes") < F.lit(int(limit)))
