"""Tests that parsing of user-entered text matches a strict pure Python reference parser."""

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from rangebook.functions.literals import parse_literal
from rangebook.functions.periods import whole_seconds
from rangebook.model import DATE, DURATION, MARK, TIMESTAMP
from tests.support import messy, serial
from tests.support.tables import make_df, collect_tuples

# Generated strings that match, or nearly match, a supported format.
NEAR_VALID_LITERALS = st.one_of(
    st.from_regex(r" ?[+-]?[0-9]{0,3}([.,][0459]{0,5})?\s?", fullmatch=True),
    st.from_regex(
        r" ?[02]0[02][04]-[01][02]-[0-3][019]( [0-2][034](:[056]9){0,2})?",
        fullmatch=True,
    ),
)


def reference_parse(text: str | None, kind: str) -> object:
    try:
        return serial.read(text, kind)
    except serial.ValidationError:
        return None


@pytest.mark.parametrize("kind", [DATE, TIMESTAMP, MARK])
@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(NEAR_VALID_LITERALS, min_size=30, max_size=30))
@example(texts=[None, *messy.BAD_NUMBERS, *messy.BAD_DAYS, *messy.BAD_TIMES])
@example(
    texts=["2026-03-08 02:30", " 2024-02-29 ", "1582-10-10", "+007.125", "-99.994"]
)
def test_parse_literal_matches_reference_parser(spark, kind, texts):
    df = make_df(spark, "text string", [(text,) for text in texts])
    parsed_rows = collect_tuples(df.select("text", parse_literal("text", kind)))
    assert dict(parsed_rows) == {text: reference_parse(text, kind) for text in texts}


def test_time_budgets_parse_as_durations_up_to_24_hours(spark):
    expected_seconds = dict.fromkeys(messy.BAD_BUDGETS)
    expected_seconds |= {"0:00": 0, "1:05": 3900, " 01:00:01 ": 3601, "24:00": 86_400}
    df = make_df(spark, "text string", [(text,) for text in expected_seconds])
    parsed_df = df.select("text", whole_seconds(parse_literal("text", DURATION)))
    assert dict(collect_tuples(parsed_df)) == expected_seconds
