"""SentencePiece encoding and decoding with tokenizers, validated against the reference library."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col
from tokenizers import Tokenizer

from deskhouse.llm.batches import Kernel, add_columns, split_lists, text_or_empty
from deskhouse.llm.tokens.piece_model import PieceModel
from deskhouse.llm.tokens.vocabulary import Vocabulary, create_batch_encoder


class PieceCodec:
    """Encode and decode text with a SentencePiece model, using ``threads`` threads per batch.

    The model is converted once and serialized with the tasks. Both operators work row by row
    without a shuffle, so each input row yields one output row, even with null or duplicate ids,
    and empty input yields empty output. Texts are never truncated. Other columns pass through
    unless their names collide with an output column.
    """

    def __init__(self, vocabulary: Vocabulary, threads: int = 2) -> None:
        if vocabulary.library != "sentencepiece":
            raise ValueError("the vocabulary must be a SentencePiece model")
        model = PieceModel.parse(vocabulary.content)
        self._vocabulary = vocabulary
        self._threads = threads
        self._size = len(model.pieces)
        self._encoder = model.encoder().to_str()
        self._decoder = model.decoder().to_str()

    def encode(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with ``token_ids``, and add ``n_tokens`` and two validation flags.

        ``has_parity`` is true if the SentencePiece library returns the same ids for every segment
        of the text. ``round_trips`` is true if the ids decode to the original text, which fails if
        the model normalises the text or it contains the space marker. Null text is treated as
        empty and has no ids. No BOS or EOS token is added.
        """
        vocabulary = self._vocabulary
        threads = self._threads
        encoder_json = self._encoder
        decoder_json = self._decoder

        def create_encode_kernel() -> Kernel:
            encoder = create_batch_encoder(Tokenizer.from_str(encoder_json), threads)
            reference_encoder = vocabulary.open(threads)
            decoder = Tokenizer.from_str(decoder_json)

            def encode(texts: pa.Array) -> list:
                segments = vocabulary.cut(texts)
                segment_tokens = segments.encode(encoder)
                mismatch = _mismatch_mask(
                    segment_tokens, segments.encode(reference_encoder)
                )
                ids = segments.assemble(segment_tokens)
                round_trips = pc.equal(_decode_batch(decoder, ids), texts)
                return [
                    ids,
                    pc.list_value_length(ids),
                    segments.total(mismatch) == 0,
                    round_trips,
                ]

            return encode

        schema = "token_ids array<int>, n_tokens bigint, has_parity boolean, round_trips boolean"
        texts = docs.withColumn("token_ids", text_or_empty()).drop("text")
        return add_columns(texts, col("token_ids"), schema, create_encode_kernel)

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into a ``text`` column.

        A null array decodes to an empty string. Null, control and out-of-vocabulary ids are
        skipped, and invalid UTF-8 byte sequences become replacement characters.
        """
        decoder_json = self._decoder

        def create_decode_kernel() -> Kernel:
            decoder = Tokenizer.from_str(decoder_json)
            return lambda ids: [_decode_batch(decoder, ids)]

        ids = F.filter(
            coalesce("token_ids", array()), lambda id: id.between(0, self._size - 1)
        )
        return add_columns(encoded, ids, "text string", create_decode_kernel)


def _mismatch_mask(actual: pa.ListArray, expected: pa.ListArray) -> np.ndarray:
    if actual.equals(expected):
        return np.zeros(len(actual), bool)
    return np.array([left != right for left, right in zip(actual, expected)])


def _decode_batch(decoder: Tokenizer, ids: pa.ListArray) -> pa.Array:
    return pa.array(
        [decoder.decode(row.tolist()) for row in split_lists(ids)], pa.string()
    )
