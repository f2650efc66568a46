"""Property checks of the text rules against plain Python definitions."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from adpulse.functions.text import nonblank
from adpulse.operators.parse import split_pipe_events
from adpulse.schemas import PIPE_POSITIONS

_ALPHABET = st.sampled_from(["", " ", "\t", "\r", "\x00", "\x1f", "　", " ", "a", "|", "中", "[", "]"])
_TEXT = st.lists(_ALPHABET, max_size=30).map("".join)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), _TEXT), min_size=1, max_size=200))
def test_nonblank_matches_definition(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r["i"]: r["b"] for r in df.select("i", nonblank("v").alias("b")).collect()}
    for i, v in enumerate(values):
        assert got[i] == (v is not None and any(ord(ch) > 0x20 for ch in v))


@settings(max_examples=5, deadline=None)
@given(st.lists(_TEXT, min_size=1, max_size=200), st.integers(min_value=1, max_value=25))
def test_pipe_split_matches_python(spark, values, min_fields):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id bigint, value string")
    got = {r["line_id"]: tuple(r)[1:] for r in split_pipe_events(df, min_fields).collect()}
    expected = {}
    for i, v in enumerate(values):
        parts = v.split("|")
        if len(parts) >= min_fields:
            expected[i] = tuple(parts[pos] if pos < len(parts) else None for _, pos in PIPE_POSITIONS)
    assert got == expected


_KEYS = ("date", "hour", "action", "ad_id", "extra")
_VALUE = st.one_of(st.none(), st.integers(min_value=-10 ** 12, max_value=10 ** 12),
                   st.text(alphabet=st.characters(min_codepoint=0, max_codepoint=0x3100), max_size=12))


def _python_fields(text):
    """Plain-Python reading of the rules: a JSON object's keys as text, ints as digits."""
    import json

    def no_constants(name):
        raise ValueError(name)

    try:
        obj = json.loads(text, parse_constant=no_constants)
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict):
        return "not_object", None
    return "object", {k: (None if obj.get(k) is None else str(obj[k])) for k in _KEYS}


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.dictionaries(st.sampled_from(_KEYS), _VALUE, max_size=5),
                          st.booleans(), st.integers(min_value=0, max_value=60), st.booleans()),
                min_size=1, max_size=150))
def test_json_fields_match_python(spark, cases):
    import json

    from adpulse.functions.jsontext import CORRUPT_COLUMN
    from adpulse.operators.parse import expand_json
    from adpulse.functions.text import nonblank

    texts = []
    for obj, ascii_only, cut, truncate in cases:
        text = json.dumps(obj, ensure_ascii=ascii_only)
        texts.append(text[:cut] if truncate else text)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, value string")
    got = {r["i"]: r for r in expand_json(df, _KEYS, carry=["i", "value"])
           .withColumn("_nb", nonblank("value")).collect()}
    for i, text in enumerate(texts):
        kind, fields = _python_fields(text)
        row = got[i]
        if not row["_nb"]:
            assert not text.strip(" \t\r\n")
            continue
        assert (row[CORRUPT_COLUMN] is None) == (kind == "object"), text
        if kind == "object":
            assert {k: row[k] for k in _KEYS} == fields, text
