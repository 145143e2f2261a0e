"""The per-line validation report against a plain-Python reading of the same rules.

The odd-lines table holds one variant of each anomaly (spaces, extra keys, absent keys, nulls, quoted
and fractional numbers, single quotes, repeated keys, trailing text, truncation, blank lines, null,
arrays, other timestamp forms), so every flag is exercised on every kind of line.
"""

from __future__ import annotations

import json
import re

import pytest

from loglens.operators import parse, validate

KEYS = ("ip", "user_id", "lat", "lng", "timestamp", "http_request", "http_response", "num_bytes", "user_agent")
TEXT = ("ip", "user_id", "timestamp", "http_request", "user_agent")
COORDS = ("lat", "lng")
INTS = ("http_response", "num_bytes")
FIXED = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}Z")
INT64 = (-(2**63), 2**63 - 1)


def _reject_constant(name):
    raise ValueError(name)


def _object(text: str):
    """(pairs, ok): the key/value pairs of the leading JSON object, ignoring trailing text."""
    decoder = json.JSONDecoder(object_pairs_hook=lambda pairs: ("OBJ", pairs), parse_constant=_reject_constant)
    try:
        value, _ = decoder.raw_decode(text.lstrip(" \t\r\n"))
    except ValueError:
        return None
    if not (isinstance(value, tuple) and value and value[0] == "OBJ"):
        return None
    return value[1]


def _is_container(v):
    """A nested object (kept as tagged pairs by the decoder) or array."""
    return isinstance(v, list) or (isinstance(v, tuple) and bool(v) and v[0] == "OBJ")


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool) and INT64[0] <= v <= INT64[1]


def _is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _numeric_text(v):
    """A coordinate written as a decimal number in quotes, which the lenient mode reads."""
    return isinstance(v, str) and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?", v) is not None


def flags(line: str):
    pairs = _object(line)
    open_ok = exact_ok = False
    if pairs is not None:
        rec = dict(pairs)
        open_ok = (
            all(k in KEYS for k, _ in pairs)
            and all(rec.get(k) is None or isinstance(rec[k], str) for k in TEXT)
            and all(rec.get(k) is None or _is_number(rec[k]) for k in COORDS)
            and all(rec.get(k) is None or _is_int(rec[k]) for k in INTS)
        )
        exact_ok = open_ok and all(k in rec for k in KEYS) and all(rec[k] is not None for k in KEYS if k not in COORDS)
    lenient_ok = False
    lenient_pairs = pairs if pairs is not None else (_object(line.replace("'", '"')) if '"' not in line else None)
    if lenient_pairs is not None:
        rec = dict(lenient_pairs)

        def int_like(v):
            return _is_int(v) or (isinstance(v, str) and re.fullmatch(r"-?[0-9]+", v) is not None and _is_int(int(v)))

        lenient_ok = (
            all(rec.get(k) is not None and not _is_container(rec[k]) for k in TEXT)
            and all(int_like(rec.get(k)) for k in INTS)
            and all(rec.get(k) is None or _is_number(rec[k]) or _numeric_text(rec[k]) for k in COORDS)
        )
    width_ok = exact_ok and FIXED.fullmatch(dict(pairs)["timestamp"]) is not None
    return open_ok, exact_ok, lenient_ok, width_ok


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_flags_match_bruteforce_on_odd_lines(spark, data_root, scale):
    odd = spark.read.parquet(str(data_root / scale / "odd_lines.parquet"))
    report = validate.validate_lines(odd, keep=("file_name", "line_no", "value")).collect()
    assert len(report) == odd.count()
    mismatches = [
        (r.value, (r.open_ok, r.exact_ok, r.lenient_ok, r.width_ok), flags(r.value))
        for r in report
        if (r.open_ok, r.exact_ok, r.lenient_ok, r.width_ok) != flags(r.value)
    ]
    assert mismatches == []
    kinds = {flags(r.value) for r in report}
    assert len(kinds) >= 4


def _render(pairs, quote='"', trailing=""):
    parts = []
    for key, value in pairs:
        text = json.dumps(value)
        if quote == "'":
            text = text.replace('"', "'")
        parts.append(f"{quote}{key}{quote}:{text}")
    return "{" + ",".join(parts) + "}" + trailing


VALUES = {
    "text": ["192.0.2.7", "anonymous", "2025-03-01T00:00:01.000001Z", "GET / HTTP/1.1", "", "tab\tand é"],
    "number": [0, 7, -3, 1.5, 3000000000, 2**63, 1e3],
    "other": [None, True, [1], {"a": 1}, "200", "1.5"],
}


def _generated_lines(seed: int, count: int) -> list[str]:
    # Made-up records: random key subsets, value kinds, repeats, quoting and trailing text.
    import random

    rng = random.Random(seed)
    lines = []
    for _ in range(count):
        keys = [k for k in KEYS if rng.random() < 0.9]
        if rng.random() < 0.15:
            keys.append("extra")
        rng.shuffle(keys)
        pairs = []
        for key in keys:
            if key in TEXT:
                pool = VALUES["text"] if rng.random() < 0.85 else VALUES["other"] + VALUES["number"]
            elif key in INTS:
                pool = [200, 404, 0, 120, 3000000000] if rng.random() < 0.8 else VALUES["other"] + VALUES["number"]
            else:
                pool = [1.25, -33.5, 0.0, None] if rng.random() < 0.8 else VALUES["other"] + VALUES["number"]
            pairs.append((key, rng.choice(pool)))
        if pairs and rng.random() < 0.1:
            pairs.insert(0, (pairs[-1][0], rng.choice(VALUES["text"] + VALUES["number"])))
        quote = "'" if rng.random() < 0.1 else '"'
        trailing = rng.choice(["", "", "", " x", "}"])
        line = _render(pairs, quote, trailing)
        if rng.random() < 0.05:
            line = line[: rng.randrange(1, len(line))]
        lines.append(line)
    return lines


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_flags_match_bruteforce_on_generated_lines(spark, seed):
    lines = _generated_lines(seed, 400)
    df = spark.createDataFrame(list(enumerate(lines)), "n long, value string")
    report = {r.n: (r.open_ok, r.exact_ok, r.lenient_ok, r.width_ok) for r in validate.validate_lines(df, keep=("n",)).collect()}
    mismatches = [(lines[n], got, flags(lines[n])) for n, got in report.items() if got != flags(lines[n])]
    assert mismatches == []
    assert any(f[0] for f in report.values()) and not all(f[0] for f in report.values())


@pytest.mark.parametrize("mode", ["open", "exact", "lenient"])
def test_parsed_values_match_python_on_accepted_generated_lines(spark, mode):
    position = {"open": 0, "exact": 1, "lenient": 2}[mode]
    lines = [line for line in _generated_lines(7, 600) if flags(line)[position]]
    assert len(lines) > 20
    frame = spark.createDataFrame(list(enumerate(lines)), "n long, value string")
    rows = {r[0]: tuple(r)[1:] for r in parse.parse_lines(frame, mode, keep=("n",)).collect()}

    def expected(line, got):
        pairs = _object(line)
        if pairs is None:
            pairs = _object(line.replace("'", '"'))
        rec = dict(pairs)
        want, seen = [], []
        for key, value in zip(KEYS, got):
            v = rec.get(key)
            if v is None:
                want.append(None)
            elif key in TEXT and isinstance(v, (int, float)) and not isinstance(v, bool):
                # A number read as text keeps its value; its spelling may be normalised.
                want.append(float(v))
                value = float(value)
            elif key in TEXT:
                want.append(v if isinstance(v, str) else json.dumps(v))
            elif key in INTS:
                want.append(int(v))
            else:
                want.append(float(v))
            seen.append(value)
        return tuple(want), tuple(seen)

    for n, line in enumerate(lines):
        want, got = expected(line, rows[n])
        assert got == want, line
