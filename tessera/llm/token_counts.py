"""Token counts of whole texts under a SentencePiece model, however long a text is.

A long text is encoded in overlapping chunks.  Two chunks are joined where both have a token boundary
that no merge can cross; if their overlap has none, it is widened.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tessera.llm.labelled import numbered
from tessera.session import load_table

MODEL = "piece_bpe_32k.model"
#: Characters of a chunk, and those that it shares with the next one at first.
CHUNK, OVERLAP = 16_384, 64
#: Longest sequence that counts as within the limit.
LIMIT = 4096
#: Words whose token counts a task remembers, and characters that it works on at a time.
REMEMBERED, SLICE = 300_000, 1_000_000
#: Longer words are cut between characters that no token holds side by side.
LONG_WORD = 64

_SPACE = "▁"
_PART = re.compile(" *[^ ]+| +")


def _neighbours(text: str) -> np.ndarray:
    """Each character with the next one, as a number."""
    codes = np.frombuffer(text.replace(" ", _SPACE).encode("utf-32-le"), np.uint32).astype(np.uint64)
    return codes[:-1] << np.uint64(32) | codes[1:]


class TokenCounter:
    """Counts tokens with one model file, without begin, end or special tokens.

    The model writes a space before each text and merges neighbouring characters into tokens.  If no
    token holds a space behind another character, no merge crosses the start of the spaces before a
    word.  Nor does one cross the place between two characters that stand side by side in no token, which
    cuts texts of scripts without spaces.  Such boundaries are stable whatever surrounds them, and the
    counts of the parts between them can be remembered.
    """

    def __init__(self, path: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model, self.chunk, self.overlap = SentencePieceProcessor(model_file=path), chunk, overlap
        tokens = [self.model.id_to_piece(k) for k in range(self.model.get_piece_size())]
        self.stable = not any(_SPACE in token.lstrip(_SPACE) for token in tokens)
        self.neighbours = np.unique(_neighbours(" ".join(tokens)))
        # no token holds this character, so it shields what follows from the space that the model puts before a text
        self.shield = next(c for c in map(chr, range(1, 1 << 16)) if not any(c in token for token in tokens))
        self.shield_tokens = len(self.model.encode(self.shield))
        self.known: dict[str, int] = {}

    def _learn(self, parts: list[str]) -> None:
        if len(self.known) > REMEMBERED:
            self.known = {}
        known, shield = self.known, self.shield
        new = [part for part in set(parts) if part not in known]
        whole = [part[1:] if part[0] == " " else shield + part for part in new]
        for part, ids in zip(new, self.model.encode(whole, num_threads=1), strict=True):
            known[part] = len(ids) - (0 if part[0] == " " else self.shield_tokens)
        self.known[" "] = 1  # an empty text gets no space before it

    def _parts(self, text: str) -> list[str]:
        """The text cut at stable boundaries: before words, and within long ones."""
        parts = _PART.findall(text)
        if max(map(len, parts), default=0) <= LONG_WORD:
            return parts
        out: list[str] = []
        for part in parts:
            if len(part) > LONG_WORD:
                cuts = [0, *(np.flatnonzero(~np.isin(_neighbours(part), self.neighbours)) + 1).tolist(), len(part)]
                out += [part[a:b] for a, b in zip(cuts, cuts[1:])]
            else:
                out.append(part)
        return out

    def _encode(self, chunk: str) -> tuple[np.ndarray, np.ndarray]:
        """Start of each part of a chunk, and the number of tokens before it; last the end and the total."""
        parts = self._parts(chunk)
        self._learn(parts)
        sizes = [self.known[part] for part in parts]
        return np.append(0, np.cumsum([len(part) for part in parts])), np.append(0, np.cumsum(sizes))

    def _count_long(self, text: str) -> int:
        """Tokens of a text by overlapping chunks.

        ``start`` is always a stable boundary.  The chunk from there and the one that begins ``overlap``
        characters before its end are joined at their last common boundary.  The second chunk's own
        start and the ends of both may lie within a word and don't count.
        """
        total, start, size, overlap = 0, 0, self.chunk, self.overlap
        while start + size < len(text):
            end = start + size
            places, counts = self._encode(text[start:end])
            after = max(start, end - overlap)
            others, _ = self._encode(text[after : end + overlap])
            common = np.intersect1d(places[1:-1] + start, others[1:-1] + after)
            if len(common):
                total += int(counts[np.searchsorted(places, common[-1] - start)])
                start, size, overlap = int(common[-1]), self.chunk, self.overlap
            elif overlap < size:
                overlap *= 4
            else:
                size *= 4
        return total + int(self._encode(text[start:])[1][-1])

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        if not self.stable:
            return [len(ids) for ids in self.model.encode(texts, num_threads=1)]
        texts = [" " + text.replace(_SPACE, " ") if text else "" for text in texts]
        short = [self._parts(text) if len(text) <= self.chunk else [] for text in texts]
        self._learn([part for parts in short for part in parts])
        known = self.known
        counts = [sum([known[part] for part in parts]) for parts in short]
        return [n if len(text) <= self.chunk else self._count_long(text) for text, n in zip(texts, counts)]


def count_tokens(docs: DataFrame, path: str) -> DataFrame:
    """All columns of ``docs`` but ``text``, with ``n_bytes`` and ``n_tokens`` of the whole text.

    ``path`` names the model file, which every executor must have.  A null text counts as empty.
    """
    kept = [c for c in docs.columns if c not in ("text", "n_bytes", "n_tokens")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(path)
        for batch in batches:
            texts, counts, first = batch.column(0), [], 0
            ends = np.cumsum(pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False))
            while first < len(batch):
                done = ends[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(ends, done + SLICE, "right")))
                counts += counter.count([text or "" for text in texts[first:last].to_pylist()])
                first = last
            yield pa.record_batch([*batch.columns[1:], pa.array(counts, pa.int64())], [*kept, "n_bytes", "n_tokens"])

    schema = StructType([docs.schema[c] for c in kept]).add("n_bytes", LongType()).add("n_tokens", LongType())
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return docs.select("text", *numbered(kept), n_bytes).mapInArrow(run, schema)


def document_tokens(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Token count of every document, and whether it exceeds the longest sequence.

    ``folder`` holds the model file; by default the environment variable TOKENIZER_DIR names it.
    """
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL)
    counted = count_tokens(load_table(spark, root, "documents").select("doc_id", "text"), path)
    return counted.withColumn("over_limit", F.col("n_tokens") > LIMIT)
