"""Token counts of documents, for budgeting and length limits."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from immostar.llm.encoding import DEFAULT_TOKENIZER, encoder
from immostar.llm.tables import documents


def token_counts(docs: DataFrame, tokenizer: str = DEFAULT_TOKENIZER, limit: int = 1024) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` for
    every row of ``docs`` (``doc_id``, ``text``); a null text counts as empty.

    One pass without a shuffle. The tokenizer returns lengths only; ids never
    leave the task. Repeated rows give repeated results."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer, True)
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "")
            n = pa.array(encode(texts.to_pylist()), pa.int64())
            size = pc.binary_length(texts).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), size, n, pc.greater(n, limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds 1,024 of them."""
    return token_counts(documents(spark, data_dir))
