"""Structured Streaming jobs over landing folders of document lines.

Each job reads a folder of Parquet files with the ``doc_lines`` columns, one
micro-batch per file (oldest first), and writes results keyed by the batch id,
so a batch replayed after a stop overwrites its own output and nothing is
counted twice.
"""
