"""Column expressions for embeddings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import forall, size

EMBEDDING_WIDTH = 64


def is_valid_embedding(
    embedding: Column | str, embedding_dim: int = EMBEDDING_WIDTH
) -> Column:
    """Check that an embedding has exactly ``embedding_dim`` values, all finite and non-null."""
    all_finite = forall(
        embedding, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    return (size(embedding) == embedding_dim) & all_finite
