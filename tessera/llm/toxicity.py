"""Toxic texts by a support vector machine over a subsequence string kernel.

Two terms are similar if they share subsequences of three letters; letters that lie further apart
count less, so an insult is still found with letters inserted or left out.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.labelled import fit_hinge, fit_probability, held_out, labelled_sample, probability, score_texts
from tessera.llm.wordhash import TextBlock, text_blocks
from tessera.session import load_table

#: Labelled texts that the model is fitted to, at most.
SAMPLE = 5000
#: Landmarks that are terms of clean texts, at most.  All terms of clean texts are learnt from, landmarks or not.
HARMLESS = 400
#: A letter of a subsequence may lie this many places behind its first letter.
REACH = 4
DECAY = 0.6
DEGREE = 4
#: Eigenvalues of the landmark kernel below this share of the largest are left out.
FLOOR = 1e-2
COST = 10.0
#: A term is a toxic landmark if its share of toxic texts exceeds its share of clean ones by so many standard
#: errors and by this factor.
LEAN, RATIO = 4.0, 8.0
#: The standard error says little about a term of few texts.  That all of them are toxic by chance must be as
#: unlikely as a deviation of ``LEAN`` standard errors.
CHANCE = 3.2e-5
#: A telling term is a landmark if one of its toxic texts has fewer stronger landmarks than this.
COVER = 3
BLOCK_BYTES = 1 << 18

_GAPS = [(i, j) for j in range(2, REACH + 1) for i in range(1, j)]
_CODES = 1 << 18
_SPACE = 255
#: Letter number of a byte, in lower case: 1 to 26 for a-z, 27 to 58 for the second byte of à to ÿ, others
#: for the first bytes of other scripts; 0 is left out; white space ends a term.
_SYMBOL = np.zeros(256, np.uint8)
_SYMBOL[65:91] = _SYMBOL[97:123] = np.arange(1, 27)
_SYMBOL[128:192] = 27 + np.arange(64) % 32
_SYMBOL[0xC4:0xF5] = 59 + np.arange(0xF5 - 0xC4) % 5
_SYMBOL[[9, 10, 11, 12, 13, 32]] = _SPACE


class Terms(NamedTuple):
    """Letters of a block without anything between them; term t has letters[starts[t]:starts[t+1]]."""

    letters: np.ndarray
    term: np.ndarray
    starts: np.ndarray
    row: np.ndarray


class ToxicityModel(NamedTuple):
    """``landmarks`` are terms; ``weights`` belong to the similarity with each, the last is the bias.

    ``cuts`` belong to the toxic landmarks, which come first: a term less similar than that to each of
    them counts as harmless.  Without landmarks, which happens if all labels are alike, every text gets
    the same score.  ``harmless`` are terms of clean texts that resemble toxic landmarks.
    """

    landmarks: list[bytes]
    cuts: np.ndarray
    weights: np.ndarray
    slope: float
    offset: float
    harmless: list[bytes]


def terms_of(block: TextBlock) -> Terms:
    """The terms of a block: what stands between white space, with runs of single letters joined."""
    symbol = _SYMBOL[block.data]
    breaks = symbol == _SPACE
    at = np.flatnonzero((symbol > 0) & ~breaks)
    letters = symbol[at].astype(np.int32)
    if not len(at):
        none = np.zeros(0, np.int64)
        return Terms(letters, none, np.zeros(1, np.int64), none)
    row = np.searchsorted(block.offsets, at, "right") - 1
    word = np.cumsum(breaks, dtype=np.int32)[at]
    new = np.ones(len(at), bool)
    new[1:] = (word[1:] != word[:-1]) | (row[1:] != row[:-1])
    starts = np.flatnonzero(new)
    single = np.diff(np.append(starts, len(at))) == 1
    joined = np.zeros(len(starts), bool)
    joined[1:] = single[1:] & single[:-1] & (row[starts[1:]] == row[starts[:-1]])
    starts = starts[~joined]
    lengths = np.diff(np.append(starts, len(at)))
    return Terms(letters, np.repeat(np.arange(len(starts), dtype=np.int32), lengths), np.append(starts, len(at)), row[starts])


def _norms(longest: int) -> np.ndarray:
    """Norm of a term of n different letters, by n."""
    n = np.arange(longest + 1)
    return np.sqrt(sum(np.maximum(n - j, 0) * DECAY ** (2 * j) for _, j in _GAPS))


def _subsequences(terms: Terms) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """(first letters, codes, weight) of the subsequences of each gap pattern."""
    letters, term = terms.letters, terms.term
    for i, j in _GAPS:
        if len(letters) > j:
            code = (letters[:-j] << 12) + (letters[i : len(letters) - j + i] << 6) + letters[j:]
            code[term[j:] != term[:-j]] = 0
            yield code, DECAY**j


def _suspects(terms: Terms, bound: np.ndarray) -> np.ndarray:
    """The terms that can be as similar to a toxic landmark as its cut demands.

    The similarity is a sum over shared subsequences, so its ratio to the cut is at most the sum with ``bound``.
    """
    found = np.zeros(len(terms.letters), np.float32)
    for code, weight in _subsequences(terms):
        found[: len(code)] += np.float32(weight) * bound[code]
    lengths = np.diff(terms.starts)
    if not len(lengths):
        return np.zeros(0, np.int64)
    sums = np.add.reduceat(found, terms.starts[:-1])
    return np.flatnonzero(sums >= 0.999 * np.maximum(_norms(int(lengths.max()))[lengths], 1e-6))


def _spelled(terms: Terms, which: np.ndarray | range) -> list[bytes]:
    """The letter numbers of some terms."""
    text = terms.letters.astype(np.uint8).tobytes()
    return [text[terms.starts[t] : terms.starts[t + 1]] for t in which]


def _subsequence_vectors(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries (word, code, value) of the subsequence vector of each word, of length 1, by word."""
    lengths = np.array([len(w) for w in words])
    letters = np.frombuffer(b"".join(words), np.uint8).astype(np.int32)
    terms = Terms(letters, np.repeat(np.arange(len(words)), lengths), np.append(0, np.cumsum(lengths)), np.arange(len(words)))
    keys, values = [], []
    for code, weight in _subsequences(terms):
        at = np.flatnonzero(code > 0)
        keys.append(terms.term[at].astype(np.int64) * _CODES + code[at])
        values.append(np.full(len(at), weight))
    keys, at = np.unique(np.concatenate(keys), return_inverse=True)
    values, word = np.bincount(at, np.concatenate(values)), keys // _CODES
    return word, keys % _CODES, values / np.sqrt(np.bincount(word, values**2, len(words)))[word]


class _Landmarks:
    """Subsequence vectors of the landmarks: ``vectors[place[code]]`` has the value of a code in each."""

    def __init__(self, words: list[bytes]) -> None:
        word, code, value = _subsequence_vectors(words)
        used, at = np.unique(code, return_inverse=True)
        self.vectors = np.zeros((len(used) + 1, len(words)), np.float32)
        self.vectors[at + 1, word] = value
        self.place = np.zeros(_CODES, np.int32)
        self.place[used] = np.arange(1, len(used) + 1)

    def bound(self, cuts: np.ndarray) -> np.ndarray:
        """For each subsequence its largest value in a toxic landmark, as a share of the landmark's cut."""
        return (self.vectors[:, : len(cuts)] / cuts.astype(np.float32)).max(axis=1)[self.place]


def _similarity(words: list[bytes], landmarks: _Landmarks) -> np.ndarray:
    """Cosine of the subsequence vectors of each word and each landmark."""
    out = np.zeros((len(words), landmarks.vectors.shape[1]))
    for k in range(0, len(words), 500):
        word, code, value = _subsequence_vectors(words[k : k + 500])
        shared = landmarks.place[code] > 0
        word, code, value = word[shared], code[shared], value[shared]
        first = np.flatnonzero(np.append(True, word[1:] != word[:-1])[: len(word)])
        if len(first):
            out[k + word[first]] = np.add.reduceat(landmarks.vectors[landmarks.place[code]] * value[:, None], first)
    return out


def _with_letter(word: bytes) -> list[bytes]:
    """The copies of a term with one letter inserted between two others."""
    return [word[:k] + bytes([letter]) + word[k:] for k in range(1, len(word)) for letter in range(1, 27)]


class _Reader:
    """Finds how close each row comes to each landmark."""

    def __init__(self, landmarks: list[bytes], cuts: np.ndarray, harmless: list[bytes]) -> None:
        self.landmarks, self.cuts, self.known, self.harmless = _Landmarks(landmarks), cuts, {}, set(harmless)
        self.toxic = {word: k for k, word in enumerate(landmarks[: len(cuts)])}
        self.bound = self.landmarks.bound(cuts)
        self.between = _similarity(landmarks, self.landmarks)

    def kernel(self, words: list[bytes]) -> np.ndarray:
        """Kernel value of each word and landmark, a power of their similarity; 0 for words unlike all toxic ones.

        A word that is not known from clean texts, but is a toxic landmark with one letter inserted, is taken for it.
        """
        near = _similarity(words, self.landmarks)
        near[(near[:, : len(self.cuts)] < self.cuts - 1e-6).all(axis=1)] = 0
        for at, word in enumerate(words):
            if word not in self.harmless and word not in self.toxic:
                shorter = (word[:k] + word[k + 1 :] for k in range(1, len(word) - 1))
                if (copied := next((self.toxic[w] for w in shorter if w in self.toxic), None)) is not None:
                    near[at] = self.between[copied]
        return (near**DEGREE).astype(np.float32)

    def nearest(self, block: TextBlock) -> np.ndarray:
        """For each row and landmark, the kernel value of the row's most similar term; 0 if none is suspect."""
        terms = terms_of(block)
        at = _suspects(terms, self.bound)
        out = np.zeros((len(block.offsets) - 1, self.landmarks.vectors.shape[1]), np.float32)
        if not len(at):
            return out
        words = _spelled(terms, at)
        if len(self.known) > 50_000:
            self.known = {}
        if new := list({w for w in words if w not in self.known}):
            self.known.update(zip(new, self.kernel(new)))
        row = terms.row[at]
        first = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
        out[row[first]] = np.maximum.reduceat(np.stack([self.known[w] for w in words]), first)
        return out


def fit_toxicity(texts: list[str], labels: np.ndarray) -> ToxicityModel:
    """Fit the model to labelled texts.

    Landmarks are terms that occur in a much larger share of toxic texts than of clean ones, as many
    as it takes for each toxic text to have some, and the most frequent terms of clean texts that resemble them.
    A text is described by the kernel value of its most similar term with each landmark.  The kernel
    matrix of the landmarks turns these into Nyström features, in which a linear machine is fitted.
    Single terms are learnt from as well: each toxic landmark, and every term of clean texts that resembles one.
    """
    toxic, clean = int(labels.sum()), int((1 - labels).sum())
    counts, toxic_rows = (Counter(), Counter()), defaultdict(list)
    column = pa.array(texts, pa.large_string())
    for block in text_blocks(column, BLOCK_BYTES):
        terms = terms_of(block)
        words = _spelled(terms, range(len(terms.row)))
        for row, word in set(zip(terms.row.tolist(), words)):
            if 3 <= len(word) <= 40:
                counts[labels[block.first + row]][word] += 1
                if labels[block.first + row]:
                    toxic_rows[word].append(block.first + row)
    lean = {}
    for word, n in counts[1].items():
        share = (n + counts[0][word]) / len(texts)
        error = np.sqrt(share * (1 - share + 1e-9) * (1 / toxic + 1 / max(1, clean)))
        if n > 1 and (toxic / len(texts)) ** n < CHANCE and n / toxic > RATIO * counts[0][word] / max(1, clean):
            lean[word] = (n / toxic - counts[0][word] / max(1, clean)) / error
    telling = sorted((w for w, z in lean.items() if z >= LEAN), key=lambda w: (-lean[w], w))
    if not telling or not clean:
        return ToxicityModel([], np.zeros(0), np.zeros(1), 0.0, float(np.log((toxic + 1) / (clean + 1))), [])
    covered, ranked, telling = Counter(), telling, []
    for word in ranked:
        if any(covered[row] < COVER for row in toxic_rows[word]):
            telling.append(word)
            covered.update(toxic_rows[word])
    # The least similarity that is left with a letter inserted.
    cuts = np.array([_similarity(_with_letter(word), _Landmarks([word])).min() for word in telling])
    bound = _Landmarks(telling).bound(cuts)
    likely = set()
    for terms in map(terms_of, text_blocks(column, BLOCK_BYTES)):
        likely.update(_spelled(terms, _suspects(terms, bound)))
    likely -= set(telling)
    harmless = sorted((w for w in likely if counts[0][w] * toxic > counts[1][w] * clean), key=lambda w: (-counts[0][w], w))
    marks = telling + harmless[:HARMLESS]
    reader = _Reader(marks, cuts, harmless)
    values, axes = np.linalg.eigh(reader.between**DEGREE)
    keep = values > FLOOR * values.max()
    project = axes[:, keep] / np.sqrt(values[keep])
    points = np.concatenate([reader.nearest(block) for block in text_blocks(column, BLOCK_BYTES)]) @ project
    alone = reader.kernel(telling + harmless) @ project
    points, sides = np.concatenate([points, alone]), np.concatenate([labels, np.repeat([1, 0], [len(telling), len(harmless)])])
    every = np.arange(points.shape[1])
    fitted = fit_hinge([(every, x) for x in points], 2 * sides - 1, len(every) + 1, COST)
    slope, offset = fit_probability(points[: len(labels)] @ fitted[:-1] + fitted[-1], labels)
    return ToxicityModel(marks, cuts, np.append(project @ fitted[:-1], fitted[-1]), slope, offset, harmless)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` (all columns but ``text``) with ``score``, the chance of being toxic.

    Every word of a text counts.  Null texts and texts without letters are scored like
    texts whose terms resemble no toxic one.
    """

    def scorer() -> Callable[[pa.Array], np.ndarray]:
        reader = _Reader(model.landmarks, model.cuts, model.harmless) if model.landmarks else None

        def score(texts: pa.Array) -> np.ndarray:
            margins = np.full(len(texts), model.weights[-1])
            for block in text_blocks(texts, BLOCK_BYTES) if reader else ():
                near = reader.nearest(block)
                margins[block.first : block.first + len(near)] += near @ model.weights[:-1]
            return probability(margins, model.slope, model.offset)

        return score

    return score_texts(docs, scorer)


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels; the rest is held out."""
    docs, labels = load_table(spark, root, "documents"), load_table(spark, root, "labels")
    model = fit_toxicity(*labelled_sample(docs, labels.where(~held_out(5, 0)), "toxic", SAMPLE))
    scored = score_toxicity(docs.select("doc_id", "text", held_out(5, 0).alias("held_out")), model)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
