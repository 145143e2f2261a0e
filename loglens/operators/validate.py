"""Report, for every log line, which parse modes and time rules accept it.

Unlike the parsers this never fails: each mode's acceptance is a boolean
column computed from the same single parse per quoting rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions import records
from loglens.functions.event_time import is_fixed_width


def validate_lines(lines: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns plus open_ok, exact_ok, lenient_ok and width_ok for each line."""
    line = F.col(value_col)
    strict_only = lines.select(
        *keep,
        line.alias("_line"),
        records.raw_record(line, single_quotes=False).alias("_strict"),
        records.line_keys(line).alias("_keys"),
    )
    # A line that parses strictly parses the same with single quotes allowed,
    # so the lenient parse runs only for the lines the strict one rejects.
    strict_raw = F.col("_strict")
    lenient_raw = F.when(records.parsed_cleanly(strict_raw), strict_raw).otherwise(
        records.raw_record(F.col("_line"), single_quotes=True)
    )
    staged = strict_only.select(*keep, "_strict", lenient_raw.alias("_lenient"), "_keys")
    strict, keys = F.col("_strict"), F.col("_keys")
    exact = records.exact_ok(strict, keys)
    ts = F.try_variant_get(strict["timestamp"], "$", "string")
    return staged.select(
        *keep,
        records.open_ok(strict, keys).alias("open_ok"),
        exact.alias("exact_ok"),
        records.lenient_ok(F.col("_lenient")).alias("lenient_ok"),
        (exact & is_fixed_width(ts)).alias("width_ok"),
    )


def validate_log_tables(sources: dict[str, DataFrame]) -> DataFrame:
    """Validate several line tables (name -> frame with file_name, line_no, value) as one report."""
    frames = []
    for name, df in sources.items():
        frames.append(
            validate_lines(
                df.select(F.lit(name).alias("source"), "file_name", "line_no", "value"),
                keep=("source", "file_name", "line_no"),
            )
        )
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out
