"""String, token and number-format expressions built from Spark SQL functions.

All of them are plain ``Column`` expressions, so Catalyst can push, prune and
generate code around them; none evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space as the tokenizer understands it: space, TAB, LF, VT, FF, CR.  In patterns that is ``\s``,
# and ``\w`` is an ASCII letter, digit or underscore.
ASCII_SPACE = " \t\n\x0b\f\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_line(line: Column | str) -> Column:
    """The line without its trailing CR and LF characters."""
    return F.rtrim(_col(line), F.lit("\r\n"))


def is_blank(text: Column | str) -> Column:
    """True when the text is empty or holds only ASCII white space."""
    return F.ltrim(_col(text), F.lit(ASCII_SPACE)) == F.lit("")


def trim_ws(text: Column | str) -> Column:
    """The text without leading and trailing ASCII white space."""
    return F.btrim(_col(text), F.lit(ASCII_SPACE))


def ascii_tokens(text: Column | str) -> Column:
    """Array of tokens: delete every character that is neither an ASCII word
    character nor ASCII white space, split on runs of white space and drop empty
    pieces.  Case and repeats are kept, so ``don't`` gives ``dont`` and ``café``
    gives ``caf``."""
    kept = F.regexp_replace(_col(text), r"[^\w\s]+", "")
    return F.array_remove(F.split(kept, r"\s+"), "")


def java_string_hash(token: Column | str) -> Column:
    """The 32-bit string hash ``h = 31 * h + code(c)`` read as a signed int.

    Tokens are ASCII, so each character's code is its byte value.  The sum is
    kept modulo 2^32 in a 64-bit accumulator and then re-signed.
    """
    unsigned = F.aggregate(
        F.split(_col(token), ""),
        F.lit(0).cast("bigint"),
        lambda h, c: (h * 31 + F.ascii(c)) % F.lit(4294967296),
    )
    return F.when(unsigned >= F.lit(2147483648), unsigned - F.lit(4294967296)).otherwise(
        unsigned
    )


def hash_bucket(token: Column | str, n_buckets: int) -> Column:
    """Non-negative bucket ``floorMod(hash(token), n_buckets)`` as an int."""
    return F.pmod(java_string_hash(token), F.lit(n_buckets)).cast("int")


def fixed6(x: Column | str) -> Column:
    """The number rounded half away from zero and written with exactly six decimals."""
    return F.format_string("%.6f", F.round(_col(x), 6))


def sig12(x: Column | str) -> Column:
    """The number written with 12 significant digits in ``%g`` style, trailing zeros
    of the fraction and a bare trailing point removed (``62.401028``, ``1.5e-05``)."""
    raw = F.format_string("%.12g", _col(x))
    no_zeros = F.regexp_replace(raw, r"(\.[0-9]*?)0+(e|$)", "$1$2")
    return F.regexp_replace(no_zeros, r"\.(e|$)", "$1")
