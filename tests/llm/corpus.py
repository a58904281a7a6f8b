"""Builders for small synthetic test corpora."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import table

Doc = tuple[int | None, str | None]

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = """
    doc row digest count start end spans node bucket copy content candidates registers blocks host
    removed first length _salt n_words reason owner
""".split() + ["a.b", "odd `name`"]

_SYLLABLES = (
    "an ble con de er for ing ly ma ne or pre re sa st ta ter tion un ve".split()
)
_CORPUS_SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
}


def generate_words(num_words: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: object, words_per_line: int = 12) -> str:
    words = generate_words(num_words, seed)
    return "\n".join(
        " ".join(words[i : i + words_per_line])
        for i in range(0, num_words, words_per_line)
    )


def replace_random_words(text: str, num_edits: int, seed: object) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    indices = random.Random(str(seed)).sample(range(len(words)), num_edits)
    for i, word in zip(indices, generate_words(num_edits, seed)):
        words[i] = word + "x"
    return " ".join(words)


def make_edge_case_docs() -> list[Doc]:
    """Build docs covering nulls, blanks, unusual characters, long text, duplicate rows and IDs."""
    duplicate_text = generate_text(60, "twice")
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c\n\n\n"),
        (9004, "one"),
        (
            9005,
            "ÉCOLE école İı ß\u00a0no\u2003break 😀 中文 \x00 ▁ <s> <|endoftext|>  end ",
        ),
        (9006, generate_text(60_000, "long")),
        (9007, duplicate_text),
        (9007, duplicate_text),
        (9007, generate_text(40, "same id")),
        (None, generate_text(50, "no id")),
        (None, duplicate_text),
        (None, None),
        (-(2**63), generate_text(30, "least id")),
    ]


def create_docs_df(spark: SparkSession, docs: Iterable[Doc]) -> DataFrame:
    return table(spark, "doc_id bigint, text string", docs)


def add_internal_name_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could collide with an operator's internal columns."""
    return df.select("*", *[lit(name).alias(name) for name in INTERNAL_COLUMN_NAMES])


def write_corpus(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write every corpus table as Parquet. Omitted tables are empty and missing values are null."""
    for name, columns in _CORPUS_SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, ())]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_corpus_table(data_dir: str, table_name: str, width: int = 2) -> list[tuple]:
    """Read the first ``width`` columns of a table as row tuples."""
    columns = pq.read_table(Path(data_dir) / f"{table_name}.parquet").columns[:width]
    return list(zip(*(column.to_pylist() for column in columns)))
