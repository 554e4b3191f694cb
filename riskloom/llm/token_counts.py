"""Per-document token counts, computed without a shuffle. Only the counts are returned from the Python workers."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.documents import text_or_empty
from riskloom.llm.spans import BATCH_BYTES
from riskloom.llm.tokenizer_files import broadcast_encoder


def with_token_counts(
    documents: DataFrame, tokenizer_path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` to every row; both are 0 for a null or empty text.

    Texts are encoded in batches of about ``batch_bytes``. Long texts are split at safe boundaries, which does not
    affect the counts. If the tokenizer has no known safe boundaries, texts are encoded unsplit.
    """
    get_encoder = broadcast_encoder(documents.sparkSession, tokenizer_path, batch_bytes)

    @F.arrow_udf("bigint")
    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(get_encoder().lengths(texts))

    text = text_or_empty()
    return documents.withColumns(
        {"n_bytes": F.octet_length(text).cast("bigint"), "n_tokens": count_tokens(text)}
    )
