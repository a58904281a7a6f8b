"""Token counts and IDs match the reference tokenizer libraries run on whole texts."""

import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from pyspark.sql.functions import lit, lower, trim

from deskhouse.llm import queries
from deskhouse.llm.tokens import piece_model
from deskhouse.llm.tokens.counts import TokenCountCache
from deskhouse.llm.tokens.piece_model import PieceModel
from deskhouse.llm.tokens.pieces import PieceCodec
from deskhouse.llm.tokens.vocabulary import (
    TOKENIZER_DIR_ENV_VAR,
    Vocabulary,
    create_batch_encoder,
)
from tests.builders import table
from tests.comparison import assert_rows
from tests.llm.corpus import (
    INTERNAL_COLUMN_NAMES,
    create_docs_df,
    make_edge_case_docs,
    read_corpus_table,
    add_internal_name_columns,
)

TOKENIZER_DIR = Path(os.environ[TOKENIZER_DIR_ENV_VAR])
TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    " " * 17,
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\u3000",
    "\u0085",
    "▁",
]
TEXT_FRAGMENTS += ["'s", "a", "ab", "the", "=", "12", "é", "я", "中", "😀"]
TEXT_FRAGMENTS += ["<s>", "<unk>", "<0x41>", "<|endoftext|>"]


def generate_edge_case_texts(count: int = 3000) -> list[str]:
    rng = random.Random(7)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 12))) for _ in range(count)
    ]


@pytest.fixture(scope="module")
def processor():
    return sentencepiece.SentencePieceProcessor(
        model_file=str(TOKENIZER_DIR / queries.PIECE_MODEL)
    )


@pytest.fixture(scope="module")
def counted():
    tokenizer = tokenizers.Tokenizer.from_file(
        str(TOKENIZER_DIR / queries.COUNTING_VOCABULARY)
    )

    def compute_expected_counts(docs):
        texts = [text or "" for _, text in docs]
        encodings = tokenizer.encode_batch(texts, add_special_tokens=False)
        return [
            (doc[0], len(text.encode()), len(encoding))
            for doc, text, encoding in zip(docs, texts, encodings)
        ]

    return compute_expected_counts


@pytest.mark.parametrize(
    "name",
    [queries.COUNTING_VOCABULARY, *queries.FERTILITY_VOCABULARIES, "word_bpe_49k.json"],
)
def test_segmented_encoding_matches_whole_text_encoding(name):
    vocabulary = Vocabulary.load(name)
    texts = generate_edge_case_texts()
    encode = vocabulary.open()
    for start, end in (5, len(texts)), (texts.index(""), texts.index("") + 1):
        segments = vocabulary.cut(pa.array(texts)[start:end])
        assert segments.assemble(segments.encode(encode)).to_pylist() == encode(
            texts[start:end]
        )


def test_token_counts_match_reference_on_sample_corpus(spark, archives, counted):
    expected = [
        (*row, row[2] > 512)
        for row in counted(read_corpus_table(archives["sf0.01"], "documents"))
    ]
    assert_rows(queries.token_counts(spark, archives["sf0.01"]), expected)


def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, tmp_path, counted, as_if_large
):
    cache = TokenCountCache(str(tmp_path), Vocabulary.load(queries.COUNTING_VOCABULARY))
    first_batch = make_edge_case_docs() + [(doc_id, "a copy") for doc_id in range(600)]
    second_batch = [(1, "a copy"), (2, "new"), (3, "new"), (4, None)]
    n_distinct = len({text or "" for _, text in first_batch})
    for docs, n_added in (first_batch, 0), (second_batch, 1), (second_batch, 1):
        assert_rows(
            cache.count(add_internal_name_columns(create_docs_df(spark, docs))),
            counted(docs),
        )
        assert cache.entries(spark).count() == n_distinct + n_added
        assert len(list(tmp_path.glob("*/batch-*"))) == 1 + n_added


def test_cache_entries_are_isolated_per_tokenizer(spark, tmp_path, processor):
    docs_df = create_docs_df(spark, [(1, "été 12345"), (2, " ÉTÉ 12345 ")])
    TokenCountCache(str(tmp_path), Vocabulary.load(queries.COUNTING_VOCABULARY)).count(
        docs_df
    )
    piece_vocabulary = Vocabulary.load(queries.PIECE_MODEL)
    cache = TokenCountCache(
        str(tmp_path), piece_vocabulary, normalise=lambda text: lower(trim(text))
    )
    n_tokens = len(processor.encode("été 12345"))
    assert_rows(cache.count(docs_df), [(1, 13, n_tokens), (2, 13, n_tokens)])
    assert cache.entries(spark).count() == 1


def test_token_ids_match_sentencepiece_on_sample_corpus(spark, archives, processor):
    encoded_docs = [
        (doc_id, processor.encode(text))
        for doc_id, text in read_corpus_table(archives["sf0.01"], "documents")
    ]
    expected = [(doc_id, ids, len(ids), True, True) for doc_id, ids in encoded_docs]
    assert_rows(queries.piece_encoding(spark, archives["sf0.01"]), expected)


def test_encode_and_decode_match_sentencepiece_on_edge_cases(spark, processor):
    docs = [*enumerate(generate_edge_case_texts()), *make_edge_case_docs()]
    codec = PieceCodec(Vocabulary.load(queries.PIECE_MODEL))
    docs_df = add_internal_name_columns(create_docs_df(spark, docs)).withColumn(
        "N_TOKENS", lit("old")
    )
    expected = []
    for doc_id, text in docs:
        ids = processor.encode(text or "")
        decoded_text = processor.decode(ids)
        expected.append(
            (
                doc_id,
                *INTERNAL_COLUMN_NAMES,
                ids,
                len(ids),
                True,
                decoded_text == (text or ""),
                decoded_text,
            )
        )
    assert_rows(codec.decode(codec.encode(docs_df)), expected)


def test_decode_handles_null_special_and_invalid_ids(spark, processor):
    word_ids = processor.encode("word")
    id_sequences = [
        None,
        [],
        [1, *word_ids, 2],
        [-1, None, *word_ids, 10**6],
        [0],
        [processor["<0xE2>"]],
    ]
    encoded_df = table(spark, "at int, token_ids array<int>", enumerate(id_sequences))
    decoded_df = (
        PieceCodec(Vocabulary.load(queries.PIECE_MODEL))
        .decode(encoded_df)
        .drop("token_ids")
    )
    assert_rows(decoded_df, enumerate(["", "", "word", "word", " ⁇ ", "�"]))


def make_synthetic_model(
    algorithm: int, byte_fallback: bool, remove_extra_whitespaces: bool
) -> bytes:
    """Build a serialized SentencePiece model from hard-coded pieces and scores, without training."""

    def encode_varint(number: int) -> bytes:
        high, low = divmod(number, 128)
        return bytes([low + 128]) + encode_varint(high) if high else bytes([low])

    def encode_field(field_number: int, value: int | bytes) -> bytes:
        if isinstance(value, int):
            return encode_varint(field_number * 8) + encode_varint(value)
        return encode_varint(field_number * 8 + 2) + encode_varint(len(value)) + value

    pieces = [("<unk>", 0, piece_model.UNKNOWN), ("<s>", 0, piece_model.CONTROL)]
    pieces += [
        ("</s>", 0, piece_model.CONTROL),
        ("<|endoftext|>", 0, piece_model.USER_DEFINED),
    ]
    pieces += [
        (f"<0x{byte:02X}>", 0, piece_model.BYTE) for byte in range(256 * byte_fallback)
    ]
    texts = "▁a ab he ▁t ▁the ba th ▁ a b t h e é".split()
    pieces += [
        (text, -(1.3**rank), piece_model.NORMAL) for rank, text in enumerate(texts)
    ]
    serialized_pieces = (
        encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + encode_field(3, piece_type),
        )
        for text, score, piece_type in pieces
    )
    trainer_spec = encode_field(
        2, encode_field(3, algorithm) + encode_field(35, byte_fallback)
    )
    return (
        b"".join(serialized_pieces)
        + trainer_spec
        + encode_field(
            3, encode_field(1, b"identity") + encode_field(4, remove_extra_whitespaces)
        )
    )


@pytest.mark.parametrize("algorithm", [piece_model.UNIGRAM, piece_model.BPE])
@pytest.mark.parametrize("byte_fallback", [True, False])
@pytest.mark.parametrize("squeezes_spaces", [True, False])
def test_parsed_model_variants_match_sentencepiece(
    algorithm, byte_fallback, squeezes_spaces
):
    model_proto = make_synthetic_model(algorithm, byte_fallback, squeezes_spaces)
    texts = generate_edge_case_texts()
    reference = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
    model = PieceModel.parse(model_proto)
    id_sequences = reference.encode(texts)
    assert create_batch_encoder(model.encoder(), threads=1)(texts) == id_sequences
    assert model.decoder().decode_batch(id_sequences) == [
        reference.decode(ids) for ids in id_sequences
    ]
