"""Row checks that fail the job and that no later step can skip.

A check placed in a plain projection disappears when its column is not
used, as under ``count()``, and one placed in a filter can be bypassed when
another filter drops the row first.  Here the checked row is the single
element of an array that a generator (``inline``) unpacks: a generator
decides the row count, so it always runs, and filters on its output cannot
move below it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OK = "_loglens_ok"
_DETAIL = "_loglens_detail"


def select_checked(df: DataFrame, columns: list[Column], ok: Column, message: str, detail: Column) -> DataFrame:
    """``df.select(*columns)``, raising ``message`` plus the row's ``detail`` where ``ok`` is not true."""
    evaluated = df.select(*columns, F.coalesce(ok, F.lit(False)).alias(_OK), detail.alias(_DETAIL))
    names = [c for c in evaluated.columns if c not in (_OK, _DETAIL)]
    failure = F.raise_error(F.concat(F.lit(message), F.coalesce(F.col(_DETAIL).cast("string"), F.lit("<null>"))))
    record = F.when(F.col(_OK), F.struct(*[F.col(n) for n in names])).otherwise(failure)
    return evaluated.select(F.inline(F.array(record)))
