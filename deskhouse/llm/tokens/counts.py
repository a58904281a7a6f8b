"""Cache token counts to avoid re-encoding a text with the same tokenizer."""

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, sha2, unhex

from deskhouse.llm.batches import Kernel, add_columns, text_or_empty
from deskhouse.llm.tables import salted_join, store
from deskhouse.llm.tokens.vocabulary import Vocabulary
from deskhouse.storage import files

_CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens bigint"


@dataclass(frozen=True)
class TokenCountCache:
    """A file-backed token count cache, keyed by normalised text digest and tokenizer version.

    Each run appends its cache misses as one atomic batch. Concurrent runs may write the same entry;
    it is deduplicated on read. Several tokenizers can share the folder.

    By default, normalisation only replaces null with an empty string, as anything more would change
    some counts. If ``normalise`` is set, its output is hashed and counted instead.
    """

    folder: str
    vocabulary: Vocabulary
    normalise: Callable[[Column], Column] | None = None

    def count(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and the ``n_bytes`` and ``n_tokens`` of its normalised text.

        Both are zero for null and empty texts, and texts are never truncated. Every input row
        produces one output row, even with a null or duplicate id. Other columns are ignored. Empty
        input gives empty output and adds nothing to the cache.
        """
        content = self.normalise(text_or_empty()) if self.normalise else text_or_empty()
        digest = unhex(sha2("content", 256))
        texts = docs.select("doc_id", content.alias("content")).withColumn(
            "digest", digest
        )
        n_bytes = octet_length("content").cast("bigint").alias("n_bytes")
        doc_digests = store(texts.select("doc_id", "digest", n_bytes))

        digest_counts = store(doc_digests.groupBy("digest").count())
        misses = store(
            digest_counts.join(self.entries(docs.sparkSession), "digest", "left_anti")
        )
        if not misses.isEmpty():
            self._append(texts, misses)

        matching_entries = self.entries(docs.sparkSession).join(
            digest_counts, "digest", "left_semi"
        )
        token_counts = store(
            matching_entries.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
        )
        joined = salted_join(
            doc_digests,
            token_counts,
            "digest",
            spread_by="doc_id",
            counts=digest_counts,
        )
        return joined.select("doc_id", "n_bytes", "n_tokens")

    def entries(self, spark: SparkSession) -> DataFrame:
        """Read the current cache entries for this tokenizer version."""
        cache_dir = self._home()
        batch_paths = [
            files.join(cache_dir, name) for name in files.list_names(spark, cache_dir)
        ]
        return spark.read.schema(_CACHE_SCHEMA).parquet(*batch_paths)

    def _home(self) -> str:
        return files.join(self.folder, f"tokenizer-{self.vocabulary.version}")

    def _append(self, texts: DataFrame, misses: DataFrame) -> None:
        vocabulary = self.vocabulary

        def create_count_kernel() -> Kernel:
            encode = vocabulary.open()

            def count_tokens(block: pa.Array) -> list:
                segments = vocabulary.cut(block)
                return [
                    segments.total(segments.encode(encode).value_lengths().to_numpy())
                ]

            return count_tokens

        # Deduplicate map-side before the shuffle. Spark pushes the join down if misses are few.
        distinct_texts = texts.select("digest", "content").dropDuplicates(["digest"])
        uncached = distinct_texts.join(misses, "digest", "left_semi")
        key_columns = [lit(vocabulary.version).alias("tokenizer"), "digest"]
        batch_path = files.join(self._home(), files.unique_name("batch"))
        with files.drafted(
            texts.sparkSession, self._home(), batch_path
        ) as staging_path:
            new_entries = add_columns(
                uncached,
                col("content"),
                "n_tokens bigint",
                create_count_kernel,
                key_columns,
            )
            new_entries.write.parquet(staging_path)
