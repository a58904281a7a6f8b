"""Helpers for document keys, materializing intermediate tables and joining on skewed keys."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from deskhouse.operators.frames import core_count
from deskhouse.session import defaults
from deskhouse.storage import files
from deskhouse.storage.scratch import materialize

# Once a table is materialized, its upstream shuffle files are never read again.
_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
_SOURCE_BYTES_PER_FILE = 8 * 1024 * 1024
_MAX_PARTITIONS = 2**31 - 1

# A key outside the 10,000 most frequent has less than 1/10,000 of the rows and needs no salt.
_MAX_HOT_KEYS = 10_000
_ROWS_PER_SALT = 256
_MAX_SALTS = 65_536

# These Bloom filter settings give a 5 percent false positive rate at ten million keys.
_BLOOM_WORDS = 2**20
_BLOOM_BITS_PER_KEY = 3


def document_key() -> Column:
    """Build the ``doc`` key, which identifies documents even if ``doc_id`` is null or duplicated.

    It sorts by id, nulls last. Rows with the same id and text are duplicates of one document.
    """
    doc_id = col("doc_id")
    fields = (
        doc_id.isNull().alias("has_no_id"),
        doc_id,
        xxhash64("text").alias("text_hash"),
    )
    return struct(*fields).alias("doc")


def pack_documents(docs: DataFrame) -> DataFrame:
    """Add the ``doc`` key and nest the input in ``row`` to avoid clashes with working columns."""
    return docs.select(document_key(), struct("*").alias("row"))


def store(rows: DataFrame) -> DataFrame:
    """Write the rows to the shared scratch folder, free their shuffle files, and read them back.

    The session's partition count is tuned for text data. Tables of ids and hashes are far smaller,
    so the number of files scales with the size of the source tables.
    """
    n_partitions = max(
        core_count(rows.sparkSession),
        _estimate_source_bytes(rows) // _SOURCE_BYTES_PER_FILE,
    )
    with defaults(rows.sparkSession, _MATERIALIZE_CONF):
        return materialize(rows.coalesce(min(n_partitions, _MAX_PARTITIONS)))


def join_by_document(
    docs: DataFrame, findings: DataFrame, how: str = "inner"
) -> DataFrame:
    """Sort-merge join on ``doc``. Findings grow with the corpus, so they are never broadcast."""
    return docs.join(findings.hint("merge"), "doc", how)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join with a materialized table that is unique on ``key``, salting hot keys to avoid skew.

    Rows with a hot key are salted by a hash of ``spread_by``, and the matching table row is
    replicated for each salt. ``counts`` has the ``count`` of rows per key; omitting it costs an
    extra scan of the rows. A table whose files are within Spark's broadcast threshold is broadcast.
    """
    if files.input_bytes(table, rows.sparkSession._jconf.autoBroadcastJoinThreshold()):
        return rows.join(broadcast(table), key, how)

    counts = rows.groupBy(key).count() if counts is None else counts
    required_salts = least(ceil(col("count") / _ROWS_PER_SALT), lit(_MAX_SALTS))
    hot_keys = (
        counts.filter(required_salts > 1)
        .orderBy(desc("count"), key)
        .limit(_MAX_HOT_KEYS)
    )
    salt_counts = broadcast(hot_keys.select(key, required_salts.alias("_salts")))
    n_salts = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(salt_counts, key, "left").withColumn("_salt", salt).drop("_salts")
        )

    salted_rows = add_salt(rows, pmod(xxhash64(spread_by), n_salts))
    replicated_table = add_salt(table, explode(sequence(lit(0), n_salts - 1)))
    return salted_rows.join(replicated_table, [key, "_salt"], how).drop("_salt")


def screened(
    rows: DataFrame, table: DataFrame, key: str, words: int = _BLOOM_WORDS
) -> DataFrame:
    """Null out most keys that are missing from the table, without shuffling the rows.

    Keys present in the table are always preserved. Only a Bloom filter of at most ``words`` 64-bit
    rows is broadcast, regardless of the table's size.
    """
    key_hash = xxhash64(key)

    def get_bit_mask(index: int) -> Column:
        position = shiftright(key_hash, 58 - 6 * index).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("bigint"), position)

    word_index = pmod(key_hash, words)
    key_mask = reduce(
        lambda acc, mask: acc.bitwiseOR(mask),
        map(get_bit_mask, range(_BLOOM_BITS_PER_KEY)),
    )
    bloom_filter = table.groupBy(word_index.alias("_word")).agg(
        bit_or(key_mask).alias("_bits")
    )
    return (
        rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
        .withColumn(key, when(key_mask.bitwiseAND(bitwise_not("_bits")) == 0, col(key)))
        .drop("_word", "_bits")
    )


def _estimate_source_bytes(rows: DataFrame) -> int:
    """Sum the distinct sizes of the plan's source tables. Spark reports unknown sizes as huge."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        {int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())}
    )
