"""A common batch encoding interface for tokenizers, SentencePiece and tiktoken files."""

import base64
import hashlib
import json
import os
from dataclasses import dataclass, field
from importlib.metadata import version
from pathlib import Path

import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers

from deskhouse.llm.tokens.piece_model import BYTE, PieceModel
from deskhouse.llm.tokens.segments import Encode, Segments

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_LIBRARY_BY_SUFFIX = {
    ".json": "tokenizers",
    ".model": "sentencepiece",
    ".tiktoken": "tiktoken",
}
# Pre-tokenization regex for byte-level vocabularies. A tiktoken ranks file does not include one.
_TIKTOKEN_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file's contents, serialized with the tasks so executors need no local copy."""

    library: str
    content: bytes = field(repr=False)
    is_wordwise: bool

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Read a ``.json``, ``.model`` or ``.tiktoken`` file, by default from ``TOKENIZER_DIR``."""
        path = Path(folder or os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), name)
        if path.suffix not in _LIBRARY_BY_SUFFIX:
            raise ValueError(f"{name} is none of {', '.join(_LIBRARY_BY_SUFFIX)}")
        library = _LIBRARY_BY_SUFFIX[path.suffix]
        content = path.read_bytes()
        return cls(library, content, _splits_at_word_boundaries(library, content))

    @property
    def version(self) -> str:
        """A SHA-256 digest that changes with the file contents or the library version."""
        library_version = f"{self.library} {version(self.library)}\n"
        return hashlib.sha256(library_version.encode() + self.content).hexdigest()

    def fallback_ids(self) -> list[int]:
        """Return the ids of the byte-fallback tokens for non-ASCII characters, if any."""
        pieces = (
            PieceModel.parse(self.content).pieces
            if self.library == "sentencepiece"
            else []
        )
        return [
            id for id, p in enumerate(pieces) if p.kind == BYTE and p.text >= "<0x80>"
        ]

    def cut(self, texts: pa.Array) -> Segments:
        if not self.is_wordwise:
            return Segments.whole(texts)
        return Segments.at_spaces(texts, keep_space=self.library != "sentencepiece")

    def open(self, threads: int = 1) -> Encode:
        """Create the library's native encoder, with no special tokens, truncation or padding."""
        if self.library == "tokenizers":
            return create_batch_encoder(
                tokenizers.Tokenizer.from_buffer(self.content), threads
            )
        if self.library == "sentencepiece":
            processor = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return lambda texts: processor.encode(texts, num_threads=threads)
        lines = map(bytes.split, self.content.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        encoding = tiktoken.Encoding(
            "ranks",
            pat_str=_TIKTOKEN_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        return lambda texts: list(map(encoding.encode_ordinary, texts))


def create_batch_encoder(tokenizer: tokenizers.Tokenizer, threads: int) -> Encode:
    """Create a batch encoder limited to ``threads`` threads.

    By default, the library would start one thread per machine core in every task.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = str(threads > 1).lower()
    if threads > 1:
        os.environ["RAYON_NUM_THREADS"] = str(threads)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            enc.ids
            for enc in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    return encode


def _splits_at_word_boundaries(library: str, content: bytes) -> bool:
    if library == "sentencepiece":
        return PieceModel.parse(content).is_wordwise
    if library == "tiktoken":
        return True
    config = json.loads(content)
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not any(
            token["rstrip"] or " " in token["content"]
            for token in config["added_tokens"]
        )
    )
