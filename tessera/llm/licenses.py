"""Licence notices and texts in documents, found by their rarest words.

Passages of public licences form a positional index: each word of a passage is posted with its places.
The words of a document with the highest inverse document frequency are looked up; each of their places,
less a posted one, is where the passage would begin.  Where several words agree, the passage's key phrases
are verified and its other words are compared.
"""

from __future__ import annotations

import json
import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.licence_texts import PASSAGES
from tessera.session import load_table

#: Phrases that mark a licence by themselves, wherever their words stand consecutively.
BASE_PHRASES = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}
#: Share of a passage's weight that must stand at the right places.
SCORE = 0.5
#: Words of a document that are looked up for each passage, besides the rarest one of each key phrase.
RAREST = 4
#: Words that may be put into a passage or left out of it before its other parts count as another copy.
DRIFT = 10

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_INDEX = (
    "array<struct<label: string, words: array<struct<word: string, before: string, after: string, share: double>>, needed: array<string>, "
    "keys: array<struct<at: int, words: array<string>>>, postings: array<struct<word: string, places: array<int>, key: boolean>>>>"
)


def words_of(text: Column) -> Column:
    """Words of a text with A-Z in lower case: runs of digits, a-z and non-ASCII characters."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), _BETWEEN_WORDS), "")


def _words(text: str) -> list[str]:
    return [word for word in re.split(_BETWEEN_WORDS, text.lower()) if word]


def licence_word_weights(docs: DataFrame) -> dict[str, float]:
    """Inverse document frequency of each word of the licence texts, over all documents."""
    words = sorted({word for text in [*BASE_PHRASES.values(), *(text for _, _, text in PASSAGES)] for word in _words(text)})
    held = F.explode(F.array_append(F.array_intersect(words_of(F.col("text")), F.array(*map(F.lit, words))), F.lit("")))
    counts = {row["word"]: row["n"] for row in docs.select(held.alias("word")).groupBy("word").agg(F.count("*").alias("n")).collect()}
    total = counts.get("", 0)  # every document holds the empty word once
    return {word: 1 + math.log((total + 1) / (counts.get(word, 0) + 1)) for word in words}


def _rarest(phrase: list[str], weights: dict[str, float]) -> int:
    """Place of the rarest word of a phrase."""
    return max(range(len(phrase)), key=lambda k: (weights[phrase[k]], -k))


def passage_index(weights: dict[str, float]) -> list[dict]:
    """Each passage with its words' shares of its weight, its key phrases and its postings, rarest words first."""
    index = []
    for label, phrases, text in PASSAGES:
        words, keys = _words(text), [phrase.split() for phrase in phrases]
        total = sum(weights[word] for word in words)
        lookups = {key[_rarest(key, weights)] for key in keys}
        index.append({
            "label": label,
            "words": [
                {"word": word, "before": before, "after": after, "share": weights[word] / total}
                for before, word, after in zip([None, *words], words, [*words[1:], None])
            ],
            "needed": sorted({word for key in keys for word in key}),
            "keys": [{"at": next(k for k in range(len(words)) if words[k : k + len(key)] == key), "words": key} for key in keys],
            "postings": [
                {"word": word, "places": [k for k, other in enumerate(words) if other == word], "key": word in lookups}
                for word in sorted(set(words), key=lambda w: (-weights[w], w))
            ],
        })
    return index


def _stands(words: Column, phrase: Column, at: Column) -> Column:
    """Whether the words of a phrase stand consecutively from a place on."""
    return (at >= 0) & (F.slice(words, F.greatest(at, F.lit(0)) + 1, F.size(phrase)) == phrase)


def _share(words: Column, passage: Column, starts: Column) -> Column:
    """The largest share of a passage's weight that stands around one of its starts with all key phrases.

    A word counts if it stands beside one of its neighbours, at most ``DRIFT`` places from where it should.
    """

    def beside(place: Column, x: Column) -> Column:
        neighbour = F.coalesce(F.get(words, place - 1) == x["before"], F.lit(False)) | F.coalesce(F.get(words, place + 1) == x["after"], F.lit(False))
        return F.coalesce(F.get(words, place) == x["word"], F.lit(False)) & neighbour

    def around(start: Column) -> Column:
        near = F.sequence(start - DRIFT, start + DRIFT)
        whole = F.forall(passage["keys"], lambda key: F.exists(near, lambda s: _stands(words, key["words"], s + key["at"])))
        shares = F.transform(passage["words"], lambda x, k: F.when(F.exists(near, lambda s: beside(s + k, x)), x["share"]).otherwise(0.0))
        return F.when(whole, F.aggregate(shares, F.lit(0.0), lambda total, x: total + x)).otherwise(0.0)

    return F.coalesce(F.array_max(F.transform(starts, around)), F.lit(0.0))


def scan_licences(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` but ``text``, with what its whole text says about licences.

    ``n_words``: number of words.  ``n_base``, ``first_word``, ``last_word``: number, first and last start
    of the places of base phrases, the latter null without any.  ``base_labels``: their labels.
    ``labels``: with those of the licence passages found, too.  ``score``: the largest share of a passage, by word
    weights, that stands at one place; 1 with a base phrase.  A null text counts as empty.
    """
    weights = licence_word_weights(docs)
    index = passage_index(weights)
    base = {label: phrase.split() for label, phrase in BASE_PHRASES.items()}
    rare = {label: _rarest(phrase, weights) for label, phrase in base.items()}
    anchors = {base[label][at] for label, at in rare.items()}
    # A passage can only be found in a text that holds the rarest word of its first key phrase.
    telling = anchors | {p["keys"][0]["words"][_rarest(p["keys"][0]["words"], weights)] for p in index}

    def literal(words: set[str]) -> Column:
        return F.array(*map(F.lit, sorted(words)))

    word = F.col("_words")
    new = {"text", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"}
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in new]
    read = docs.select(*kept, words_of(F.col("text")).alias("_words"))
    read = read.select(
        *kept, F.size("_words").cast("long").alias("n_words"), F.when(F.arrays_overlap(word, literal(telling)), word).alias("_words")
    )
    read = read.withColumn("_held", F.array_intersect(word, literal(set(weights))))

    def looked_up(passage: Column) -> Column:
        shared = F.filter(passage["postings"], lambda x: F.array_contains("_held", x["word"]))
        return F.struct(passage.alias("passage"), F.filter(shared, lambda x, rank: x["key"] | (rank < RAREST)).alias("rare"))

    possible = F.filter(F.from_json(F.lit(json.dumps(index)), _INDEX), lambda p: F.forall(p["needed"], lambda w: F.array_contains("_held", w)))
    read = read.withColumn("_passages", F.when(word.isNotNull(), F.transform(possible, looked_up)))
    sought = F.array_union(F.flatten(F.transform("_passages", lambda p: p["rare"]["word"])), literal(anchors))
    read = read.withColumn("_sought", sought)
    hit = F.transform(word, lambda w, i: F.when(F.array_contains("_sought", w), F.struct(w.alias("word"), i.alias("at"))))
    read = read.withColumn("_hits", F.array_compact(hit))

    def places(phrase: list[str], anchor: int) -> Column:
        """Where all words of a phrase stand, by the places of its rarest one."""
        own = F.filter("_hits", lambda x: (x["word"] == phrase[anchor]) & (x["at"] >= anchor))
        starts = F.transform(own, lambda x: x["at"] - anchor)
        return F.coalesce(F.filter(starts, lambda s: _stands(word, F.array(*map(F.lit, phrase)), s)), F.array().cast("array<int>"))

    def implied(passage: Column) -> Column:
        """Where the passage would begin by each place of each word looked up, in order."""
        starts = F.transform(passage["rare"], lambda x: F.flatten(F.transform(
            F.filter("_hits", lambda h: h["word"] == x["word"]), lambda h: F.transform(x["places"], lambda k: h["at"] - k)
        )))
        return F.struct(passage["passage"].alias("passage"), F.array_sort(F.flatten(starts)).alias("starts"))

    def agreed(found: Column) -> Column:
        """Keeps the starts that two words or more imply."""
        twice = F.filter(found["starts"], lambda s, i: F.coalesce(F.get(found["starts"], i + 1) == s, F.lit(False)))
        return F.struct(found["passage"].alias("passage"), F.array_distinct(twice).alias("starts"))

    found = read.select(
        *kept, "n_words", "_words",
        F.transform(F.transform("_passages", implied), agreed).alias("_passages"),
        *(places(phrase, rare[label]).alias(f"_base {label}") for label, phrase in base.items()),
    )
    found = found.select(
        *kept, "n_words",
        F.concat(*(F.col(f"`_base {label}`") for label in base)).alias("_starts"),
        F.array_compact(F.array(*(F.when(F.size(f"`_base {label}`") > 0, label) for label in base))).alias("_base"),
        F.coalesce(
            F.transform("_passages", lambda p: F.struct(p["passage"]["label"].alias("label"), _share(word, p["passage"], p["starts"]).alias("share"))),
            F.array().cast("array<struct<label: string, share: double>>"),
        ).alias("_found"),
    )
    more = F.transform(F.filter("_found", lambda x: x["share"] >= SCORE), lambda x: x["label"])
    best = F.least(F.lit(1.0), F.coalesce(F.array_max(F.transform("_found", lambda x: x["share"])), F.lit(0.0)))
    return found.select(
        *kept, "n_words",
        F.size("_starts").cast("long").alias("n_base"),
        F.array_min("_starts").cast("long").alias("first_word"),
        F.array_max("_starts").cast("long").alias("last_word"),
        F.array_join(F.array_sort("_base"), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("_base", more)), ",").alias("labels"),
        F.when(F.size("_base") > 0, 1.0).otherwise(best).alias("score"),
    )


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """The licence notices of every document."""
    return scan_licences(load_table(spark, root, "documents").select("doc_id", "text"))
