"""Readers that turn raw lines and count rows into typed tables, and writers for text output."""

from tessera.sources.documents import (
    classify_doc_lines,
    doc_line_rejects,
    read_labeled_docs,
    read_lines,
)
from tessera.sources.ngrams import read_bigram_counts, read_stopwords, read_unigram_counts
from tessera.sources.sinks import read_phrase_scores, write_keyed_lines, write_text_lines
from tessera.sources.store import load_or_compute

__all__ = [
    "classify_doc_lines",
    "doc_line_rejects",
    "load_or_compute",
    "read_bigram_counts",
    "read_labeled_docs",
    "read_lines",
    "read_phrase_scores",
    "read_stopwords",
    "read_unigram_counts",
    "write_keyed_lines",
    "write_text_lines",
]
