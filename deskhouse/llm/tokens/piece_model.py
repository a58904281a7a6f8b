"""Parse a SentencePiece model file and convert it to a Hugging Face ``Tokenizer``."""

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

WORD_BOUNDARY_MARKER = "▁"

# Values of the piece type and model type enums in the model's protobuf message.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """The model fields needed for encoding. A piece's id is its index in ``pieces``."""

    pieces: list[Piece]
    algorithm: int
    byte_fallback: bool
    marker_is_suffix: bool
    unknown_surface: str
    character_map: bytes
    adds_prefix: bool
    squeezes_spaces: bool
    escapes_spaces: bool

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a model file using the field numbers and defaults of the public ``ModelProto``."""
        fields = list(_iter_fields(content))
        trainer_spec, normaliser_spec = (
            dict(
                _iter_fields(
                    b"".join(value for number, value in fields if number == spec_number)
                )
            )
            for spec_number in (2, 3)
        )
        return cls(
            pieces=[_parse_piece(value) for number, value in fields if number == 1],
            algorithm=trainer_spec.get(3, UNIGRAM),
            byte_fallback=bool(trainer_spec.get(35, False)),
            marker_is_suffix=bool(trainer_spec.get(24, False)),
            unknown_surface=trainer_spec.get(44, " ⁇ ".encode()).decode(),
            character_map=normaliser_spec.get(2, b""),
            adds_prefix=bool(normaliser_spec.get(3, True)),
            squeezes_spaces=bool(normaliser_spec.get(4, True)),
            escapes_spaces=bool(normaliser_spec.get(5, True)),
        )

    @property
    def is_wordwise(self) -> bool:
        """Whether encoding word by word is guaranteed to match encoding the whole text."""
        return (
            self.algorithm == BPE
            and self.adds_prefix
            and self.escapes_spaces
            and self.byte_fallback
            and not (
                self.character_map or self.squeezes_spaces or self.marker_is_suffix
            )
            and not any(
                WORD_BOUNDARY_MARKER in piece.text.lstrip(WORD_BOUNDARY_MARKER)
                for piece in self.pieces
            )
        )

    def encoder(self) -> Tokenizer:
        """Build the encoder. As in SentencePiece, control pieces such as ``<s>`` are plain text."""
        if (
            self.algorithm not in (UNIGRAM, BPE)
            or self.marker_is_suffix
            or not self.escapes_spaces
        ):
            raise ValueError(
                "the model must be unigram or BPE, with a leading space marker"
            )
        tokenizer = Tokenizer(
            self._unigram() if self.algorithm == UNIGRAM else self._bpe()
        )
        tokenizer.normalizer = self._normaliser()
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(self._splitters())
        return tokenizer

    def decoder(self) -> Tokenizer:
        """Build the decoder. It drops control pieces and emits ``unknown_surface`` for unknowns."""
        surfaces = [
            self.unknown_surface if p.kind == UNKNOWN else p.text for p in self.pieces
        ]
        tokenizer = Tokenizer(
            models.WordLevel({text: piece_id for piece_id, text in enumerate(surfaces)})
        )
        tokenizer.add_special_tokens([p.text for p in self.pieces if p.kind == CONTROL])
        steps = [decoders.ByteFallback(), decoders.Fuse()]
        if self.adds_prefix or self.squeezes_spaces:
            steps.append(
                decoders.Replace(
                    Regex(rf"\A{WORD_BOUNDARY_MARKER}" + "+" * self.squeezes_spaces), ""
                )
            )
        tokenizer.decoder = decoders.Sequence(
            [*steps, decoders.Metaspace(WORD_BOUNDARY_MARKER, "never")]
        )
        return tokenizer

    def _normaliser(self) -> normalizers.Normalizer:
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeezes_spaces:
            steps.append(normalizers.Replace(Regex(" {2,}"), " "))
            steps.append(
                normalizers.Replace(Regex(rf"\A |[ {WORD_BOUNDARY_MARKER}]+\z"), "")
            )
        if self.adds_prefix:
            steps.append(normalizers.Prepend(WORD_BOUNDARY_MARKER))
        return normalizers.Sequence(
            [*steps, normalizers.Replace(" ", WORD_BOUNDARY_MARKER)]
        )

    def _symbols(self) -> list[str]:
        """Return the user-defined pieces, longest first. Each always encodes as a single token."""
        symbols = [piece.text for piece in self.pieces if piece.kind == USER_DEFINED]
        return sorted(symbols, key=len, reverse=True)

    def _splitters(self) -> list[pre_tokenizers.PreTokenizer]:
        steps = []
        if symbols := self._symbols():
            steps.append(
                pre_tokenizers.Split(
                    Regex("|".join(map(re.escape, symbols))), "isolated"
                )
            )
        if self.byte_fallback and (symbols or self.algorithm == UNIGRAM):
            # These models look up pieces by text, and would mistake a literal "<0x41>" for a byte.
            byte_piece_pattern = Regex("(?<=<0)x(?=[0-9A-F]{2}>)")
            steps.append(pre_tokenizers.Split(byte_piece_pattern, "merged_with_next"))
        return steps

    def _unknown_id(self) -> int:
        return [piece.kind for piece in self.pieces].index(UNKNOWN)

    def _spellings(self) -> list[str]:
        """Return the piece strings, prefixing reserved pieces with a space.

        Normalised text contains no spaces, so input can never match these pieces.
        """
        reserved_kinds = UNKNOWN, CONTROL, UNUSED
        return [
            f" {piece.text}" if piece.kind in reserved_kinds else piece.text
            for piece in self.pieces
        ]

    def _unigram(self) -> models.Unigram:
        vocabulary = [
            (text, p.score) for text, p in zip(self._spellings(), self.pieces)
        ]
        return models.Unigram(vocabulary, self._unknown_id(), self.byte_fallback)

    def _bpe(self) -> models.BPE:
        """Build the BPE model, inferring the merges because the file doesn't store them.

        Any two pieces that concatenate to a third form a merge, ranked by the third's score.
        """
        tokens = self._spellings()
        token_to_id = {text: piece_id for piece_id, text in enumerate(tokens)}
        merges = [
            (piece.text[:split], piece.text[split:])
            for piece in sorted(
                self.pieces, key=lambda piece: (-piece.score, -len(piece.text))
            )
            if piece.kind == NORMAL
            for split in range(len(piece.text) - 1, 0, -1)
            if piece.text[:split] in token_to_id and piece.text[split:] in token_to_id
        ]
        return models.BPE(
            token_to_id,
            merges,
            unk_token=tokens[self._unknown_id()],
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
            ignore_merges=bool(self._symbols()),
        )


def _parse_piece(message: bytes) -> Piece:
    fields = dict(_iter_fields(message))
    [score] = struct.unpack("<f", fields.get(2, bytes(4)))
    return Piece(fields[1].decode(), score, fields.get(3, NORMAL))


def _iter_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and value of each field in a protobuf message. Only varints are decoded."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            length, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], pos)
            )
            value = message[pos : pos + length]
            pos = pos + length
        yield number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
