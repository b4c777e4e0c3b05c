"""Text expressions: tokenizers, file-name handling and posting lists.

Tokens are ASCII-only.  The alphanumeric tokenizer lower-cases first, with the
JVM's full Unicode mapping (so U+0130 becomes ``i`` plus a combining dot and the
Kelvin sign becomes ``k``), and then takes maximal runs of ``a-z0-9``.  The
letter-only tokenizer matches ``A-Za-z`` runs on the original text and
lower-cases afterwards, so digits and every non-ASCII character separate.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximal runs of ASCII letters and digits, matched after lower-casing.
ALNUM_TOKEN_PATTERN = "[a-z0-9]+"
# Maximal runs of ASCII letters, matched before lower-casing.
ALPHA_TOKEN_PATTERN = "[A-Za-z]+"
# White space stripped around raw key/value lines: space, tab, CR, LF, VT, FF.
EDGE_WHITESPACE = " \\t\\r\\n\\x0B\\f"
# The narrower set a line-oriented mapper output is stripped of: space, tab, CR, LF.
LINE_WHITESPACE = " \\t\\r\\n"
# A line counts as blank when it holds only space, tab, CR or LF.
BLANK_LINE_PATTERN = "^[ \\t\\r\\n]*\\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def alnum_tokens(line: Column | str) -> Column:
    """``array<string>`` of lower-case alphanumeric tokens of ``line``."""
    return F.regexp_extract_all(F.lower(_col(line)), F.lit(ALNUM_TOKEN_PATTERN), 0)


def alpha_tokens(line: Column | str) -> Column:
    """``array<string>`` of letter-only tokens, lower-cased after matching."""
    runs = F.regexp_extract_all(_col(line), F.lit(ALPHA_TOKEN_PATTERN), 0)
    return F.transform(runs, F.lower)


def tokenize_query(text: str) -> list[str]:
    """Tokenize a short query string on the client exactly like :func:`alnum_tokens`.

    Python's ``str.lower`` applies the same full Unicode mapping as the JVM, so
    a query matches the indexed tokens.  Repeated words are kept once, in
    first-seen order.
    """
    seen: dict[str, None] = {}
    for tok in re.findall(ALNUM_TOKEN_PATTERN, (text or "").lower()):
        seen.setdefault(tok, None)
    return list(seen)


def phrase_tokens(text: str) -> list[str]:
    """Tokenize a short phrase on the client like :func:`alnum_tokens`, keeping repeats and order."""
    return re.findall(ALNUM_TOKEN_PATTERN, (text or "").lower())


def base_name(uri: Column | str) -> Column:
    """Text after the last ``/`` of a file URI."""
    return F.substring_index(_col(uri), "/", -1)


def strip_whitespace(c: Column | str, chars: str = EDGE_WHITESPACE) -> Column:
    """Strip leading and trailing characters of the regex class ``chars``.

    The default removes spaces, tabs, carriage returns, line feeds, vertical
    tabs and form feeds (``trim`` alone would remove only spaces).
    """
    return F.regexp_replace(_col(c), f"^[{chars}]+|[{chars}]+\\z", "")


def is_blank(line: Column | str) -> Column:
    """True when the line is empty or only space, tab, CR or LF."""
    return _col(line).rlike(BLANK_LINE_PATTERN)


def utf8_weight(line: Column | str) -> Column:
    """UTF-8 bytes of the line plus one for its newline."""
    return F.octet_length(_col(line)).cast("long") + F.lit(1)


def posting_list(values: Column | str, sep: str = ",") -> Column:
    """Sort an array of strings ascending by code point and join it with ``sep``."""
    return F.array_join(F.sort_array(_col(values)), sep)
