"""Token tables and hashed binary features."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import ASCII_SPACE, ascii_tokens
from tessera.operators.relational import portable

DEFAULT_BUCKETS = 1_000_000


def tokenize_corpus(docs: DataFrame) -> DataFrame:
    """One row per token occurrence: ``line_id, pos, token`` (``pos`` 0-based)."""
    return docs.select("line_id", F.posexplode(ascii_tokens("text")).alias("pos", "token"))


#: What a byte is to the tokenizer: 2 in a word, 1 white space, 0 deleted, as are all bytes of other characters.
BYTE_KINDS = np.array([2 if chr(b).isalnum() or b == ord("_") else int(chr(b) in ASCII_SPACE) for b in range(128)] + [0] * 128, np.uint8)


def _letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens of some texts: their bytes without a gap, where each token starts in them, and the text of each token."""
    texts = texts.cast(pa.binary())
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int32)[texts.offset : texts.offset + len(texts) + 1] if ends else np.zeros(1, np.int32)
    data = np.frombuffer(data or b"", np.uint8)[ends[0] : ends[-1]]
    kinds = BYTE_KINDS[data]
    kept = np.flatnonzero(kinds)
    word = kinds[kept] == 2
    lines = np.searchsorted(kept, ends - ends[0])
    opens = word.copy()
    opens[1:] &= ~word[:-1]
    heads = lines[lines < len(kept)]
    opens[heads] = word[heads]
    return data[kept[word]], np.flatnonzero(opens[word]), np.searchsorted(lines, np.flatnonzero(opens), "right") - 1


def tokens_of(text: Column | str) -> Column:
    """The same array as :func:`~tessera.functions.text.ascii_tokens`, by array operations on batches of texts."""

    @F.arrow_udf("array<string>")
    @portable
    def tokens(texts: pa.Array) -> pa.Array:
        letters, starts, line = _letters(texts)
        ends = np.append(starts, len(letters)).astype(np.int32)
        words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(letters))
        return pa.ListArray.from_arrays(np.searchsorted(line, np.arange(len(texts) + 1)).astype(np.int32), words)

    column = F.col(text) if isinstance(text, str) else text
    return F.when(column.isNotNull(), tokens(column))


def with_tokens(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``tokens``, the array of ASCII word tokens of ``text_col``."""
    return docs.withColumn("tokens", tokens_of(text_col))


def each_token(docs: DataFrame, *keep: str, name: str = "word") -> DataFrame:
    """One row per token of ``tokens``, with the columns ``keep``.

    For a plain ``explode``, Spark adds a filter on the array's size below it, which would tokenize the texts twice.
    """
    return docs.select(*keep, F.explode_outer("tokens").alias(name)).where(F.col(name).isNotNull())


def token_buckets(text: Column | str, n_buckets: int) -> Column:
    """The ascending distinct :func:`~tessera.functions.text.hash_bucket` of the tokens of each text."""

    @F.arrow_udf("array<int>")
    @portable
    def buckets(texts: pa.Array) -> pa.Array:
        letters, starts, line = _letters(texts)
        letters = letters.astype(np.uint32)
        sizes = np.diff(np.append(starts, len(letters)))
        powers = np.cumprod(np.append(1, np.full(sizes.max(initial=0), 31)), dtype=np.uint32)
        after = np.repeat(starts + sizes - 1, sizes) - np.arange(len(letters))
        hashes = np.add.reduceat(letters * powers[after], starts, dtype=np.uint32) if len(starts) else letters
        found = np.sort(line * n_buckets + hashes.view(np.int32).astype(np.int64) % n_buckets)
        found = found[np.diff(found, prepend=-1) > 0]
        offsets = np.searchsorted(found, np.arange(len(texts) + 1) * n_buckets)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), (found % n_buckets).astype(np.int32))

    column = F.col(text) if isinstance(text, str) else text
    return F.when(column.isNotNull(), buckets(column))


def hashed_features(docs: DataFrame, n_buckets: int = DEFAULT_BUCKETS, *keep: str) -> DataFrame:
    """``line_id, features`` and the columns ``keep``: the ascending distinct hash buckets of a line's tokens.

    A line is hashed inside its own task, so no shuffle is needed; a line without tokens gets an empty array.
    """
    return docs.select("line_id", token_buckets("text", n_buckets).alias("features"), *keep)
