"""Masking of personal data. All names, numbers and addresses here are made up for the test."""

import re

import pytest

from terrace.operators.masking import mask_text, masked

CARD = "4111111111111111"


@pytest.mark.parametrize(
    "text,expected",
    [
        ("write to A.b+c@mail.Example.org.", "write to [email]."),
        ("a@b.c1 a@b a@b.co.u x@y-z.info5", "a@b.c1 a@b [email].u [email]5"),
        (f"{CARD} 4111-1111 1111-1111, 4111111111111112", "[card] [card], 4111111111111112"),
        ("1234 4111 1111 1111 1111", "1234 [card]"),
        (f"x{CARD} {CARD}9 é{CARD} _{CARD}_", f"x{CARD} {CARD}9 é{CARD} _[card]_"),
        ("+1 (555) 010-9999 +15550109999 +1555010999 a+15550109999", "[phone] [phone] +1555010999 a+15550109999"),
        ("10.0.0.255 256.1.1.1 1.2.3.4.5 v1.2.3.4", "[ip] 256.1.1.1 [ip].5 v1.2.3.4"),
        (f"{CARD}@x.org 4111 1111 1111 1111@x.org", "[email] 4111 1111 1111 [email]"),
        ("", ""),
    ],
)
def test_values_are_found_and_look_alikes_left(text, expected):
    assert re.sub(r"\[(\w+):[0-9a-f]{32}\]", r"[\1]", mask_text(text, b"k")[0]) == expected


def test_codes_match_across_tables_and_depend_on_the_key(spark):
    rows = [("Me@x.org +1 555 010 9999 4111 1111 1111 1111",), (None,), (f"me@X.ORG +1(555)010-9999 {CARD}",), ("you@x.org",)]
    texts = spark.createDataFrame(rows, "t string")
    got = [r.m for r in texts.select(masked("t", "one").alias("m")).collect()]
    assert got[0] == got[2] and got[0].text != got[3].text
    assert tuple(got[0])[1:] == (1, 1, 1, 0) and tuple(got[1]) == (None, 0, 0, 0, 0)
    other = [r.m for r in texts.select(masked("t", "two").alias("m")).collect()]
    assert other[0].text != got[0].text and other[0].text == other[2].text
