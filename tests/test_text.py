import re
import string
import time
import unicodedata

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from starsift.functions import text
from tests.odd_tables import TEXTS
from tests.support import evaluate

_TEXT_FRAGMENTS = [
    *"aZ9_ '.,!<>&#;-\t\n\v\r\x1c\x85\xa0 　​́éÉßİΣ½茶\N{COOKIE}\N{KELVIN SIGN}",
    *[
        "http",
        "www",
        "HTTP",
        "&amp;",
        "&lt",
        "&#65;",
        "&nbsp;",
        "<br />",
        "<>",
        "  ",
        "good",
    ],
]
_TEXT_LISTS = st.lists(
    st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=12).map("".join), min_size=150
)


def _extract_alphabetic_words(value):
    valid_chars = [
        c
        for c in value.lower()
        if unicodedata.category(c)[0] in "LN" or c == "_" or c.isspace()
    ]
    return [word for word in "".join(valid_chars).split() if word.isalpha()]


def _split_and_strip_punctuation(value):
    return [
        stripped
        for word in value.split()
        if (stripped := word.strip(string.punctuation))
    ]


_REFERENCE_IMPLEMENTATIONS = {
    text.strip: str.strip,
    text.is_blank: lambda value: not value.strip(),
    text.is_ascii_blank: lambda value: not value.strip(string.whitespace),
    text.collapse_ascii_space: lambda value: b" ".join(value.encode().split()).decode(),
    text.word_count: lambda value: len(value.split()),
    text.bare_words: _split_and_strip_punctuation,
    text.ascii_words: lambda value: [
        word.lower() for word in re.findall("[A-Za-z]+", value)
    ],
    text.letter_words: _extract_alphabetic_words,
    text.clean_for_model: text.clean_one_for_model,
}


@pytest.mark.parametrize("function", _REFERENCE_IMPLEMENTATIONS)
@given(values=_TEXT_LISTS)
@example(values=[value for value in TEXTS if value is not None])
def test_function_matches_python_reference(spark, function, values):
    assert evaluate(spark, function, values) == list(
        map(_REFERENCE_IMPLEMENTATIONS[function], values)
    )


@pytest.mark.parametrize("function", _REFERENCE_IMPLEMENTATIONS)
def test_null_propagates_except_in_blank_checks(spark, function):
    is_blank_check = function in (text.is_blank, text.is_ascii_blank)
    assert evaluate(spark, function, [None]) == [True if is_blank_check else None]


def test_cleaning_unescapes_html_once_before_stripping_tags(spark):
    cases = {
        "I LOVE it!<br />See http://x.example &amp; don't wait": "i love it see don t wait",
        "a &lt; b and c &gt; d": "a d",
        "Awwww so cute": "a so cute",
        "www&nbsp;stays, HTTP://too": "www stays http too",
        "caf&eacute; &copy &#x41;&#98": "caf ab",
        "&amp;amp;": "amp",
        "<>a<\n>b": "a b",
        "5/5 !!!": "",
    }
    assert evaluate(spark, text.clean_for_model, list(cases)) == list(cases.values())


def test_pathological_inputs_complete_within_time_limit(spark):
    # Synthetic inputs targeting quadratic regex matching and Python's int conversion digit limit.
    size = 500_000
    cases = {
        "<b>" + "<" * size + "a": "a",
        "<>" * size + "<b>a": "a",
        "&#" + "9" * size + ";a": "a",
        "&#" + "0" * size + "98;": "b",
        "a" + "!" * size + " " * size + "b": "a b",
    }
    start_time = time.monotonic()
    assert evaluate(spark, text.clean_for_model, list(cases)) == list(cases.values())
    for function in _REFERENCE_IMPLEMENTATIONS:
        evaluate(spark, function, list(cases))
    assert time.monotonic() - start_time < 120


def test_cleaning_removes_invalid_utf8(spark):
    def clean(value):
        return text.clean_for_model(value.cast("string"))

    assert evaluate(spark, clean, [b"tea \xff&amp; jam"], "binary") == ["tea jam"]
