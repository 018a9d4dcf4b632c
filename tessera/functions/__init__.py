"""Column expressions shared by the jobs; all run inside the JVM."""

from tessera.functions.text import (
    ascii_tokens,
    clean_line,
    fixed6,
    is_blank,
    java_string_hash,
    hash_bucket,
    sig12,
    trim_ws,
)

__all__ = [
    "ascii_tokens",
    "clean_line",
    "fixed6",
    "is_blank",
    "java_string_hash",
    "hash_bucket",
    "sig12",
    "trim_ws",
]
