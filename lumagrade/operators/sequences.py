"""Validate token sequences and mean-pool their frozen word embeddings."""

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    array_repeat,
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    size,
    when,
)

from lumagrade.operators.joins import lookup_join
from lumagrade.settings import SEQUENCE_LENGTH, VOCABULARY_SIZE

_MAX_BROADCAST_BYTES = 256 << 20


def token_validation_error(
    sequence_length: int = SEQUENCE_LENGTH, vocab_size: int = VOCABULARY_SIZE
) -> Column:
    """Return an error code if ``tokens`` is not a valid fixed-length sequence, or null otherwise."""
    in_range = (array_min("tokens") >= 0) & (array_max("tokens") < vocab_size)
    # For a missing value, array_contains returns null rather than false if the array contains a null.
    has_no_nulls = array_contains("tokens", -1).isNotNull()
    return (
        when(isnull("tokens"), "no_tokens")
        .when(size("tokens") != sequence_length, "bad_length")
        .when(in_range & has_no_nulls, None)
        .otherwise("bad_token")
    )


def filter_binary_labels(df: DataFrame) -> DataFrame:
    """Keep rows whose ``label`` is exactly 0 or 1, and cast it to an integer."""
    return df.filter("label IN (0, 1)").withColumn("label", expr("int(label = 1)"))


class WordVectors:
    """A ``token`` to ``embedding`` lookup table, broadcast if it fits the size limit and joined otherwise."""

    def __init__(
        self,
        embeddings_df: DataFrame,
        vocab_size: int = VOCABULARY_SIZE,
        max_broadcast_bytes: int = _MAX_BROADCAST_BYTES,
    ):
        vocab_df = embeddings_df.filter(col("token").between(1, vocab_size - 1))
        self._width = vocab_df.agg(F.max(size("embedding"))).first()[0] or 1
        padded_sql = f"transform(sequence(0, {self._width - 1}), i -> coalesce(double(get(embedding, i)), 0D))"
        self._words = vocab_df.select("token", expr(padded_sql).alias("embedding"))
        can_broadcast = 8 * vocab_size * (self._width + 1) <= max_broadcast_bytes
        self._table = self._broadcast(vocab_size) if can_broadcast else None

    def embed(self, df: DataFrame) -> DataFrame:
        """Replace valid ``tokens`` with ``n_words`` and ``features``, the mean word embedding.

        Padding (token 0) and tokens without an embedding are ignored. If none remain, the mean is a zero vector.
        """
        return (
            self._embed_by_join(df)
            if self._table is None
            else self._embed_by_broadcast(df)
        )

    def _broadcast(self, vocab_size: int) -> Broadcast:
        """Broadcast a matrix with one row per token. The last column is 1 for known words, so summing counts them."""
        arrow_table = self._words.toArrow()
        embeddings = (
            arrow_table["embedding"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, self._width)
        )
        matrix = np.zeros((vocab_size, self._width + 1))
        matrix[arrow_table["token"].to_numpy()] = np.c_[
            embeddings, np.ones(len(embeddings))
        ]
        return self._words.sparkSession.sparkContext.broadcast(matrix)

    def _embed_by_broadcast(self, df: DataFrame) -> DataFrame:
        broadcast_matrix = self._table
        dim = self._width

        @arrow_udf("struct<n_words: int, features: array<double>>")
        def mean_pool(tokens: pa.Array) -> pa.Array:
            totals = np.zeros((len(tokens), dim + 1))
            # Sort the tokens so that the floating-point sum is bit-identical for any word order.
            for token_ids in np.sort(
                tokens.flatten().to_numpy().reshape(len(tokens), -1)
            ).T:
                totals += broadcast_matrix.value.take(token_ids, axis=0)
            means = totals[:, :dim] / np.maximum(totals[:, dim:], 1)
            features = pa.ListArray.from_arrays(
                np.arange(len(tokens) + 1, dtype=np.int32) * dim, means.ravel()
            )
            return pa.StructArray.from_arrays(
                [totals[:, dim].astype(np.int32), features], ["n_words", "features"]
            )

        return (
            df.withColumn("_mean", mean_pool("tokens"))
            .select("*", "_mean.*")
            .drop("_mean", "tokens")
        )

    def _embed_by_join(self, df: DataFrame) -> DataFrame:
        """Look up embeddings with a join, deduplicating first so that each distinct text is embedded once."""
        keyed_df = df.withColumn(
            "_text", expr("unhex(sha2(string(sort_array(tokens)), 256))")
        )
        tokens_df = keyed_df.dropDuplicates(["_text"]).selectExpr(
            "_text", "explode(array_remove(tokens, 0)) AS token"
        )
        mean_embedding = array(
            *(avg(col("embedding")[index]) for index in range(self._width))
        )
        pooled_df = (
            lookup_join(tokens_df, self._words, "token")
            .groupBy("_text")
            .agg(
                count("*").cast("int").alias("n_words"),
                mean_embedding.alias("features"),
            )
        )
        null_defaults = {
            "n_words": coalesce("n_words", lit(0)),
            "features": coalesce("features", array_repeat(lit(0.0), self._width)),
        }
        return (
            lookup_join(keyed_df, pooled_df, "_text", "left")
            .drop("_text", "tokens")
            .withColumns(null_defaults)
        )
