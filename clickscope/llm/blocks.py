"""Blocks of documents, for jobs that look up corpus-wide figures for every word of every text.

A corpus has too many different words to send them all to every task, and too many words to
join each with its figure. A block needs the figures of its own different words only, each once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 16 << 20


def in_blocks(documents: DataFrame, size_of_block: int = BLOCK_BYTES) -> DataFrame:
    """Add ``block``: documents with the same number have about ``size_of_block`` bytes of text in total."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return documents.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(size // size_of_block + 1)).cast("int"))
