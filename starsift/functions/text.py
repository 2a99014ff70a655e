"""Text cleaning and splitting.

"White space" means Unicode white space, as in `str.isspace`, unless a function says ASCII.
"""

import html
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_WHITE_SPACE = "".join(
    filter(str.isspace, map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1)))
)

# Patterns use named classes where they can. On Java 17 a negated class of several ranges,
# such as [^A-Za-z ], is many times slower once several threads match it.
_SPACES = r"\p{IsWhite_Space}\x1c-\x1f"
_NON_SPACE = rf"[^{_SPACES}]"
_WORD_EDGE = rf"[^{_SPACES}\p{{Punct}}]"

# What the served model never sees: markup tags, and links from these prefixes on.
_TAG = r"<[^>]++>"
_LINK_PREFIXES = ("http", "www")
_LINK_START = f"(?:{'|'.join(_LINK_PREFIXES)})"


def strip(text: Column) -> Column:
    """Remove white space from both ends."""
    return F.when(_is_printable_ascii(text), F.trim(text)).otherwise(
        F.btrim(text, F.lit(_WHITE_SPACE))
    )


def is_blank(text: Column) -> Column:
    """Whether the text is null, empty or only white space. Never null."""
    return text.isNull() | (F.ltrim(text, F.lit(_WHITE_SPACE)) == "")


def is_ascii_blank(text: Column) -> Column:
    """Whether `collapse_ascii_space` would leave nothing of the text. Never null."""
    return text.isNull() | (F.ltrim(text, F.lit(" \t\n\v\f\r")) == "")


def collapse_ascii_space(text: Column) -> Column:
    """Turn every run of ASCII white space into one space and trim the ends."""
    collapsed = _is_printable_ascii(text) & ~text.contains("  ")
    return F.trim(
        F.when(collapsed, text).otherwise(F.regexp_replace(text, r"\s+", " "))
    )


def word_count(text: Column) -> Column:
    """The number of runs of characters other than white space."""
    return F.regexp_count(text, F.lit(f"{_NON_SPACE}+"))


def bare_words(text: Column) -> Column:
    """The words between white space, less the ASCII punctuation at their ends; none is empty."""
    return _matches(text, f"{_WORD_EDGE}(?:{_NON_SPACE}*{_WORD_EDGE})?")


def ascii_words(text: Column) -> Column:
    """The runs of ASCII letters, in lower case."""
    return F.array_remove(F.split(_ascii_letters(text), " "), "")


def letter_words(text: Column) -> Column:
    """Lower-case words made only of letters, once punctuation is deleted: "Don't" gives dont."""
    joined = F.regexp_replace(F.lower(text), rf"[^\p{{L}}{_SPACES}\p{{N}}_]", "")
    return _matches(joined, rf"(?<!{_NON_SPACE})\p{{L}}+(?!{_NON_SPACE})")


def decode_entities(text: Column) -> Column:
    """Decode HTML5 character entities once. Only texts with an ampersand are sent to Python."""
    decode = F.arrow_udf(_unescape, StringType())
    return F.coalesce(decode(F.when(text.contains("&"), F.make_valid_utf8(text))), text)


def clean_for_model(text: Column) -> Column:
    """Reduce a text to lower-case ASCII words, without entities, tags, links or digits."""
    decoded = decode_entities(text)
    has_markup = decoded.contains("<")
    for prefix in _LINK_PREFIXES:
        has_markup |= decoded.contains(prefix)
    # Each match starts where the last one ended, so a '<' that is never closed is tried only once.
    untagged = F.regexp_replace(decoded, rf"\G((?:[^<]++|<>)*+){_TAG}", "$1 ")
    unlinked = F.regexp_replace(untagged, f"{_LINK_START}{_NON_SPACE}+", " ")
    return _ascii_letters(F.when(has_markup, unlinked).otherwise(decoded))


def clean_one_for_model(text: str) -> str:
    """`clean_for_model` for a single text, for services that run outside a query."""
    unlinked = re.sub(rf"{_LINK_START}\S+", " ", re.sub(_TAG, " ", _unescape_one(text)))
    return " ".join(re.findall("[A-Za-z]+", unlinked)).lower()


def _is_printable_ascii(text: Column) -> Column:
    """Whether the text is printable ASCII, as most are. The check is cheap and opens fast paths."""
    return text.rlike(r"\A[ -~]*+\z")


def _matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _ascii_letters(text: Column) -> Column:
    return F.lower(F.trim(F.regexp_replace(text, r"\P{Alpha}+", " ")))


def _unescape(texts: pa.Array) -> pa.Array:
    return pa.array(
        [text and _unescape_one(text) for text in texts.to_pylist()], pa.string()
    )


def _unescape_one(text: str) -> str:
    # Python refuses to parse thousands of digits, and eight are beyond any code point already.
    return html.unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))
