"""Pseudonyms keep formats and links, and the key undoes them. All personal data here is made up."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from newslens.llm.pseudonyms import check_digit, permute, pseudonymise, replace_personal_data

KEY = b"test"
VALUES = ["4111111111111111", "4111 1111 1111 1111", "10.0.200.7", "2024-02-29", "29.02.2024", "12/11/1999", "+1 (555) 555-0100",
          "+44 20 7946 0018", "078-05-1120", "Ann.Lee42@mail.example.com"]


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_permutation_reaches_every_value_once(size):
    assert sorted(permute(v, size, KEY) for v in range(size)) == list(range(size))
    assert all(permute(permute(v, size, KEY), size, KEY, inverse=True) == v for v in range(size))


@settings(max_examples=60, deadline=None)
@given(st.integers(0, 10**40), st.integers(1, 10**41))
def test_permutation_is_undone(value, size):
    assert permute(permute(value % size, size, KEY), size, KEY, inverse=True) == value % size


@pytest.mark.parametrize("value", VALUES)
def test_format_link_and_inverse(value):
    text, n = pseudonymise(f"Write {value}, or ({value}).", KEY)
    new = re.fullmatch(r"Write (.*), or \((.*)\)\.", text)
    assert n == 2 and new[1] == new[2] != value
    if value != "10.0.200.7":
        assert re.sub("[a-z]", "a", re.sub(r"\d", "9", new[1].lower())) == re.sub("[a-z]", "a", re.sub(r"\d", "9", value.lower()))
    assert pseudonymise(text, KEY, inverse=True)[0] == f"Write {value}, or ({value})."
    assert pseudonymise(f"{value}", b"other")[0] != new[1]


@pytest.mark.parametrize("ways", [
    ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111"], ["+442079460018", "+44 20 7946 0018", "+44-20-7946-0018", "+44 (20) 7946 0018"],
    ["+15555550100", "+1 (555) 555-0100", "+1.555.555.0100"], ["(555) 555-0100", "555-555-0100", "555.555.0100", "555 555 0100"]])
def test_one_number_written_in_several_ways_stays_one(ways):
    new = [pseudonymise(f"Call {w}.", KEY)[0] for w in ways]
    assert len({re.sub(r"\D", "", t) for t in new}) == 1 and len(set(new)) == len(ways)
    assert [pseudonymise(t, KEY, inverse=True)[0] for t in new] == [f"Call {w}." for w in ways]
    assert not {re.sub(r"\D", "", w) for w in ways} & {re.sub(r"\D", "", t) for t in new}


def test_card_stays_valid():
    digits = re.sub(r"\D", "", pseudonymise(VALUES[1], KEY)[0])
    assert check_digit(digits[:-1]) == digits[-1]


@pytest.mark.parametrize("card", ["4111 1111 1111 1111", "4111-1111-1111-1111", "4111111111111111", "3782 822463 10005"])
@pytest.mark.parametrize("around", ["{} 12/27", "{} 123", "{}-123", "{} 12/27 123", "{} 1227", "12 {}", "No 12345 {}", "7 {} 12 345", "{0} {0}", "1 {0} 123 {0} 9"])
def test_card_among_other_digits(card, around):
    text, n = pseudonymise(around.format(card), KEY)
    assert text == around.format(pseudonymise(card, KEY)[0]) and n == around.count("{")
    assert pseudonymise(text, KEY, inverse=True)[0] == around.format(card)


def test_other_values_beside_a_card():
    values = ["078-05-1120", "4111 1111 1111 1111", "2024-02-29"]
    assert pseudonymise(" ".join(values), KEY) == (" ".join(pseudonymise(v, KEY)[0] for v in values), 3)
    assert pseudonymise("078-05-1120 1234 5678", KEY)[1] == 1


@pytest.mark.parametrize("text", ["4111111111111112", "300.1.2.3", "2023-02-29", "version 1.2.3", "Call 555 now", "a@b", "1.2.3.4.5", "0000000000000000"])
def test_invalid_values_stay(text):
    assert pseudonymise(text, KEY) == (text, 0)


def test_table_with_odd_rows(spark):
    rows = [(1, f"é {VALUES[0]}"), (2, VALUES[0]), (2, VALUES[0]), (None, None), (3, ""), (4, "x " * 50_000 + VALUES[2])]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as n_replaced", "0 as may_have")
    got = [tuple(r) for r in replace_personal_data(frame, KEY).collect()]
    assert got == [(i, t and pseudonymise(t, KEY)[0], int(bool(t))) for i, t in rows]
    assert replace_personal_data(frame.where("false"), KEY).collect() == []
