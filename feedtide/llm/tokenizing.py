"""A common interface to pretrained tokenizers, used by the sequence packing tasks."""

import base64
import os
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from feedtide.llm.batches import to_list_array, byte_lengths

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization regex that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# BPE is quadratic in word length, so longer words are split into chunks.
_MAX_WORD_LENGTH = 8192
_SPACE_BYTE = ord(" ")


@dataclass
class Tokenizer(ABC):
    """Base tokenizer. The vocabulary is serialized with each task, so executors don't need the file."""

    vocabulary: bytes = field(repr=False)

    @staticmethod
    def from_file(path: str | None = None) -> "Tokenizer":
        """Load a tokenizer based on the file extension. Defaults to `DEFAULT_VOCABULARY` in ``$TOKENIZER_DIR``."""
        vocab_path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        tokenizer_classes = {
            ".tiktoken": RankTokenizer,
            ".json": JsonTokenizer,
            ".model": PieceTokenizer,
        }
        if vocab_path.suffix not in tokenizer_classes:
            raise ValueError(
                f"The name of a vocabulary file must end in one of {', '.join(tokenizer_classes)}."
            )
        return tokenizer_classes[vocab_path.suffix](vocab_path.read_bytes())

    @property
    @abstractmethod
    def end_id(self) -> int:
        """The EOS token id, appended to every document and also used for padding."""

    @abstractmethod
    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Encode each UTF-8 text without truncation and append `end_id`. Special tokens are treated as plain text."""


@dataclass
class RankTokenizer(Tokenizer):
    """Lossless byte-level BPE tokenizer backed by a tiktoken rank file."""

    pattern: str = SPLIT_PATTERN

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        """The tiktoken encoding, built lazily so that tasks with no rows skip the cost."""
        return tiktoken.Encoding(
            "packing",
            pat_str=self.pattern,
            mergeable_ranks=self._ids,
            special_tokens={},
        )

    @property
    def end_id(self) -> int:
        """The EOS and padding token id. It is the first id past the vocabulary, so no text encodes to it."""
        return self.encoding.n_vocab

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Encode each UTF-8 text and append `end_id`.

        Tokens never span a visible character and a following space, so the texts are split into words
        at those boundaries and each distinct word is encoded only once.
        """
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_ends = np.cumsum([len(text) for text in texts])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = _is_visible_ascii(data[:-1]) & (data[1:] == _SPACE_BYTE)
        is_boundary[[0, *text_ends]] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        dict_array = words.dictionary_encode()
        encoded = self._encode_words(dict_array.dictionary).take(dict_array.indices)
        end_offsets = encoded.offsets.to_numpy()[word_offsets.searchsorted(text_ends)]
        ids_with_eos = np.insert(encoded.values.to_numpy(), end_offsets, self.end_id)
        return np.split(ids_with_eos, (end_offsets + np.arange(1, len(texts) + 1))[:-1])

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words. Those whose boundaries survive concatenation are batched, then split by byte length."""
        lengths = byte_lengths(words)
        batchable = pc.match_substring_regex(words, r"(?s)^ .*[!-~]\z").to_numpy(
            False
        ) & (lengths <= _MAX_WORD_LENGTH)
        (joined,) = pc.binary_join(
            to_list_array(words.filter(batchable), [batchable.sum()]),
            pa.scalar("", words.type),
        )
        ids = self.encoding.encode_to_numpy(joined.as_py()).astype(np.int32)
        end_offsets = np.cumsum(self._token_lengths[ids]).searchsorted(
            np.cumsum(lengths[batchable]), "right"
        )
        unbatched_ids = pa.array(
            map(self._encode_word, words.filter(~batchable).to_pylist()),
            pa.list_(pa.int32()),
        )
        all_ids = pa.concat_arrays(
            [to_list_array(ids, np.diff(end_offsets, prepend=0)), unbatched_ids]
        )
        return all_ids.take(np.argsort(np.argsort(~batchable, kind="stable")))

    def _encode_word(self, word: str) -> list[int]:
        chunks = (
            word[start : start + _MAX_WORD_LENGTH]
            for start in range(0, len(word), _MAX_WORD_LENGTH)
        )
        return [
            token for chunk in chunks for token in self.encoding.encode_ordinary(chunk)
        ]

    @cached_property
    def _ids(self) -> dict[bytes, int]:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self.vocabulary.splitlines())
        }

    @cached_property
    def _token_lengths(self) -> np.ndarray:
        return np.bincount(list(self._ids.values()), list(map(len, self._ids))).astype(
            np.int64
        )


@dataclass
class JsonTokenizer(Tokenizer):
    """Wrapper for the optional ``tokenizers`` package. Applies normalisation, but not truncation or padding."""

    end_token: str = "<|endoftext|>"

    @property
    def end_id(self) -> int:
        """The id of ``end_token``, or the first id past the vocabulary if that token is missing."""
        token_id = self._model.token_to_id(self.end_token)
        return self._model.get_vocab_size() if token_id is None else token_id

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Encode texts sequentially, since batch encoding would compete with other tasks for cores."""
        # This setting is lost on pickling, so set it here rather than when the model is built.
        self._model.encode_special_tokens = True
        encodings = (
            self._model.encode(text.decode(), add_special_tokens=False)
            for text in texts
        )
        eos_id = self.end_id
        return [np.array([*encoding.ids, eos_id], np.int32) for encoding in encodings]

    @cached_property
    def _model(self):
        import tokenizers

        model = tokenizers.Tokenizer.from_buffer(self.vocabulary)
        model.no_truncation()
        model.no_padding()
        return model


class PieceTokenizer(Tokenizer):
    """Wrapper for the optional ``sentencepiece`` package. Applies the model's normalisation."""

    @property
    def end_id(self) -> int:
        """The model's EOS token id, or the first id past the vocabulary if it has none."""
        return (
            self._model.eos_id()
            if self._model.eos_id() >= 0
            else self._model.vocab_size()
        )

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Encode each text and append `end_id`. No BOS token is added."""
        return [
            np.array([*self._model.encode(text.decode()), self.end_id], np.int32)
            for text in texts
        ]

    @cached_property
    def _model(self):
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_proto=self.vocabulary)


def _is_visible_ascii(data: np.ndarray) -> np.ndarray:
    return (data > _SPACE_BYTE) & (data <= ord("~"))
