"""Queries that run each corpus operator over a full corpus table with production settings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from deskhouse.llm import secret_scan
from deskhouse.llm.batches import text_or_empty
from deskhouse.llm.decontamination import find_contamination
from deskhouse.llm.line_dedup import remove_repeated_lines
from deskhouse.llm.matches import format_spans
from deskhouse.llm.near_dedup.groups import NearDuplicates
from deskhouse.llm.personal_data.detection import find_personal_data
from deskhouse.llm.personal_data.kinds import BASE_KIND_NAMES, KIND_NAMES
from deskhouse.llm.quality import evaluate_quality
from deskhouse.llm.sharding import ExternalShuffle
from deskhouse.llm.tokens.counts import TokenCountCache
from deskhouse.llm.tokens.pieces import PieceCodec
from deskhouse.llm.tokens.vocabulary import Vocabulary
from deskhouse.llm.web.templates import TemplateRemoval
from deskhouse.operators.frames import repartition_if_small
from deskhouse.sources.archive import read_table
from deskhouse.storage import files
from deskhouse.storage.scratch import scratch_folder

# Files in the tokenizer folder.
COUNTING_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
FERTILITY_VOCABULARIES = (PIECE_MODEL, "byte_bpe_multi_50k.tiktoken")

CONTEXT_TOKENS = 512


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest of the high-confidence ones."""
    findings = find_personal_data(_read_documents(spark, data_dir))
    return findings.select(
        "doc_id", *_span_summary(KIND_NAMES, BASE_KIND_NAMES, kind_first=True)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share 80 percent of their word bigrams, and flag the one to keep."""
    groups = NearDuplicates(shingle_words=2).groups(_read_documents(spark, data_dir))
    return groups.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in benchmark 10-grams, and summarise the items they match."""
    benchmark = read_table(spark, data_dir, "benchmark")
    contamination = find_contamination(_read_documents(spark, data_dir), benchmark)
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, removing the site template and other boilerplate."""
    texts = TemplateRemoval().extract(
        repartition_if_small(read_table(spark, data_dir, "pages"))
    )
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as 16 shuffled shards of equal row counts, and return a manifest."""
    output_dir = files.join(scratch_folder(spark, "shards"), "documents")
    return (
        ExternalShuffle(shards=16)
        .write(_read_documents(spark, data_dir), output_dir)
        .select(
            "doc_id",
            (octet_length(text_or_empty()).cast("bigint") + 1).alias("size"),
            crc32(text_or_empty()).alias("text_crc32"),
            lit("rows").alias("law"),
            "shard",
            "slot",
            lit(None).cast("int").alias("grown_shard"),
        )
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document, starting from an empty cache."""
    cache = TokenCountCache(
        scratch_folder(spark, "counts"), Vocabulary.load(COUNTING_VOCABULARY)
    )
    counts = cache.count(_read_documents(spark, data_dir))
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode documents as SentencePiece ids, checked by the reference library and by decoding."""
    texts = _read_documents(spark, data_dir).select("doc_id", "text")
    return PieceCodec(Vocabulary.load(PIECE_MODEL)).encode(texts)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is fit for training, by repetition and tokenizer fertility."""
    vocabularies = [Vocabulary.load(name) for name in FERTILITY_VOCABULARIES]
    return evaluate_quality(_read_documents(spark, data_dir), vocabularies).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "reason",
        "script",
        array_min("fertility.chars_per_token").alias("min_chars_per_token"),
        array_max("fertility.fallback_share").alias("max_fallback_share"),
        array_min("fertility.entropy_bits").alias("min_entropy_bits"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credential spans, counting live secrets and widely copied examples.

    The corpus has no repository column, so each document counts as one, with its source as owner.
    """
    docs = _read_documents(spark, data_dir)
    return secret_scan.scan_secrets(docs, repository="doc_id", owner="source").select(
        "doc_id",
        *_span_summary(secret_scan.KINDS, secret_scan.BASE_KINDS, kind_first=False),
        _count_spans("verdict", "live"),
        _count_spans("verdict", "example"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the three-line spans that occur earlier in the corpus."""
    return remove_repeated_lines(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def _count_spans(field: str, value: str) -> Column:
    matching_spans = F.filter("spans", lambda span: span[field] == value)
    return size(matching_spans).cast("bigint").alias(f"n_{value}")


def _span_summary(
    kinds: Sequence[str], base_kinds: Sequence[str], kind_first: bool
) -> list[Column]:
    base_spans = F.filter("spans", lambda span: span["is_base"])
    return [
        *[_count_spans("kind", kind) for kind in base_kinds],
        sha2(format_spans(base_spans, kinds, kind_first), 256).alias("base_sha256"),
        format_spans(col("spans"), kinds, kind_first).alias("spans"),
    ]
