"""Convert a raw corpus to token ids: quality filtering, deduplication, decontamination, encoding.

Each stage takes a Spark session, the output of the previous stage, and the corpus directory.

Any stage can also run standalone. A null or empty text fails the quality rules, passes through the
next three stages and produces no token ids. Null ids sort last, and ties are broken by the lowest
text hash. Duplicate rows are kept or dropped together until near-duplicate removal keeps only one.
Texts are never truncated, extra columns pass through unless their names collide with those added by
encoding, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from deskhouse.llm.decontamination import drop_contaminated
from deskhouse.llm.line_dedup import remove_repeated_lines
from deskhouse.llm.near_dedup.groups import NearDuplicates
from deskhouse.llm.quality import drop_low_quality
from deskhouse.llm.queries import FERTILITY_VOCABULARIES, PIECE_MODEL
from deskhouse.llm.tables import store
from deskhouse.llm.tokens.pieces import PieceCodec
from deskhouse.llm.tokens.vocabulary import Vocabulary
from deskhouse.operators.frames import repartition_if_small
from deskhouse.sources.archive import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or outside the language's fertility range."""
    return drop_low_quality(
        docs, [Vocabulary.load(name) for name in FERTILITY_VOCABULARIES]
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line spans, update ``n_chars``, and drop documents left blank.

    A document with no lines removed passes through unchanged, even if it is null or empty.
    """
    deduped = remove_repeated_lines(
        docs.select("doc_id", "text", struct("*").alias("original"))
    )
    is_unchanged = col("n_lines_removed") == 0
    original = col("original")
    updated = original.withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated = updated.withField("n_chars", length)
    row = when(is_unchanged, original).otherwise(updated).alias("row")
    return (
        deduped.filter(is_unchanged | col("text").rlike(r"\S"))
        .select(row)
        .select("row.*")
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group (80 percent overlap in five-word shingles)."""
    return NearDuplicates().drop(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with an item in the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token ids, with parity and round-trip checks."""
    return PieceCodec(Vocabulary.load(PIECE_MODEL)).encode(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, repartition_if_small(docs), sf_dir))
    return docs
