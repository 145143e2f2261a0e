"""Parse modes: which lines each accepts, the values it yields, and that a bad line fails the job."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loglens.operators import parse, validate
from loglens.schemas import LOG, SQL_LOG
from tests.conftest import lines_frame
from tests.fixtures import CASES, GOLDEN

MODES = ("open", "exact", "lenient")


@pytest.mark.parametrize("case", sorted(CASES))
@pytest.mark.parametrize("mode", MODES)
def test_mode_accepts_or_fails(spark, case, mode):
    line, *accepts = CASES[case]
    expected = dict(zip(MODES, accepts))[mode]
    df = parse.parse_lines(lines_frame(spark, [line]), mode)
    if expected:
        assert df.count() == 1
    else:
        with pytest.raises(Exception, match="log line rejected"):
            df.collect()


def test_validation_flags_agree_with_the_parsers(spark):
    names = sorted(CASES)
    df = spark.createDataFrame([(n, CASES[n][0]) for n in names], "name string, value string")
    flags = {r["name"]: r for r in validate.validate_lines(df, keep=("name",)).collect()}
    for name in names:
        _, open_ok, exact_ok, lenient_ok = CASES[name]
        row = flags[name]
        assert (row.open_ok, row.exact_ok, row.lenient_ok) == (open_ok, exact_ok, lenient_ok), name
        assert row.width_ok == exact_ok, name


def test_width_flag_needs_the_fixed_form(spark):
    line = GOLDEN[0].replace("00:00:00.000000Z", "00:00:00.000Z")
    row = validate.validate_lines(lines_frame(spark, [line])).first()
    assert row.exact_ok and not row.width_ok


def test_exact_values_and_schema(spark):
    df = parse.parse_logs_exact(lines_frame(spark, GOLDEN))
    assert df.schema == LOG
    rows = df.collect()
    assert len(rows) == 6
    bob = [r for r in rows if r.user_id == "bob" and r.lat is None][0]
    assert bob.num_bytes == 121 and bob.lng is None
    carol = [r for r in rows if r.user_id == "carol"][0]
    assert carol.num_bytes == 3_000_000_000 and carol.lng == 151.25


def test_lenient_coerces_and_orders_fields(spark):
    line = GOLDEN[0].replace('"num_bytes":119', '"num_bytes":"200"').replace('"ip":', '"extra":[1],"ip":')
    df = parse.parse_logs_lenient(lines_frame(spark, [line, GOLDEN[0].replace('"', "'")]))
    assert df.schema == SQL_LOG
    assert sorted(r.num_bytes for r in df.collect()) == [119, 200]


def test_repeated_key_keeps_last_value(spark):
    line = GOLDEN[0].replace('"num_bytes":119', '"num_bytes":5,"num_bytes":77')
    assert parse.parse_logs_exact(lines_frame(spark, [line])).first().num_bytes == 77


def test_strings_are_decoded_and_kept_as_given(spark):
    # Made-up agent text with escapes, a tab, CJK and an emoji.
    agent = 'Mo\\"zilla\\t \\u00e9 \\u4e2d \\ud83d\\ude00 \\\\'
    line = GOLDEN[0].replace('"agent/1"', f'"{agent}"')
    got = parse.parse_logs_exact(lines_frame(spark, [line])).first().user_agent
    assert got == 'Mo"zilla\t é 中 \U0001F600 \\'


def test_failure_survives_count_and_filters(spark):
    lines = lines_frame(spark, GOLDEN + ["null"])
    parsed = parse.parse_logs_exact(lines)
    with pytest.raises(Exception, match="log line rejected"):
        parsed.count()
    with pytest.raises(Exception, match="log line rejected"):
        parsed.where(F.col("user_id") == "nobody").count()
    with pytest.raises(Exception, match="log line rejected"):
        parsed.select("ip").where(F.col("ip").isNull()).collect()


def test_drop_user_agent_requires_the_key(spark):
    ok = parse.drop_user_agent(lines_frame(spark, GOLDEN))
    assert "user_agent" not in ok.columns and ok.count() == 6
    null_agent = GOLDEN[0].replace('"agent/1"', "null")
    assert parse.drop_user_agent(lines_frame(spark, [null_agent])).count() == 1
    missing = GOLDEN[0].replace(',"user_agent":"agent/1"', "")
    with pytest.raises(Exception, match="no user_agent key"):
        parse.drop_user_agent(lines_frame(spark, [missing])).collect()


def test_filter_small_responses_is_strict_and_needs_bytes(spark):
    kept = parse.filter_small_responses(lines_frame(spark, GOLDEN)).collect()
    assert sorted(r.num_bytes for r in kept) == [0, 0, 119]
    assert sorted(r.num_bytes for r in parse.filter_small_responses(lines_frame(spark, GOLDEN), 121).collect()) == [
        0, 0, 119, 120,
    ]
    null_bytes = GOLDEN[0].replace('"num_bytes":119', '"num_bytes":null')
    with pytest.raises(Exception, match="num_bytes is null"):
        parse.filter_small_responses(lines_frame(spark, [null_bytes])).collect()


def test_open_parse_accepts_absent_keys_as_null(spark):
    line = '{"ip":"192.0.2.9","num_bytes":7}'
    row = parse.parse_logs_open(lines_frame(spark, [line])).first()
    assert row.ip == "192.0.2.9" and row.num_bytes == 7 and row.user_id is None and row.user_agent is None


def test_plan_parses_each_line_once_without_python(spark):
    plan = parse.parse_logs_exact(lines_frame(spark, GOLDEN))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
