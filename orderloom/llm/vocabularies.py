"""Pretrained tokenizers, and the boundaries where text can be split without changing its tokens."""

import json
import os
import re
import string
from dataclasses import dataclass, field
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from orderloom.llm.batches import flatten_bytes

# UTF-8 lead bytes that never start a whitespace character.
_NON_SPACE_LEAD_BYTES = frozenset(
    [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
_GAP, _SOLID, _LETTER, _STOP = 1, 2, 4, 8
_WORDS_PER_CALL = 256
_REMEMBERED_BYTES = 8 << 20


class _Encoder:
    #: True if no token or merge spans a non-whitespace character and the whitespace after it.
    stops_at_white_space: bool

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Return each text's token IDs, without added special tokens, truncation or padding."""
        raise NotImplementedError

    def encode_array(self, texts: pa.Array) -> pa.Array:
        """Encode an Arrow array of texts into an Arrow array of token ID lists."""
        return pa.array(self.encode(texts.to_pylist()), pa.list_(pa.uint32()))


class _SentencePieceEncoder(_Encoder):
    def __init__(self, model: bytes):
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = self._processor.id_to_piece(list(range(self._processor.vocab_size())))
        self.stops_at_white_space = not any(map(re.compile("[^▁][▁\n]").search, pieces))

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._processor.encode(texts, num_threads=1)


class _TokenizersEncoder(_Encoder):
    def __init__(self, description: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_buffer(description)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(description)
        self._added = config["added_tokens"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens_exclude_whitespace = not any(
            token["lstrip"] or token["rstrip"] or re.search(r"\s", token["content"])
            for token in self._added
        )
        self._is_byte_level = (
            added_tokens_exclude_whitespace
            and config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
        )
        drops_whitespace = self.encode(["a b"]) == self.encode([" a\n\nb "])
        self.stops_at_white_space = self._is_byte_level or (
            added_tokens_exclude_whitespace and drops_whitespace
        )
        self._known_words = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def encode_array(self, texts: pa.Array) -> pa.Array:
        """Encode texts. For byte-level BPE, deduplicate words first, since most are repeats."""
        data, offsets = flatten_bytes(texts)
        if not self._is_byte_level or not len(data):
            return super().encode_array(texts)
        word_offsets = self._cuts(data, offsets)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        first_word_indices = word_offsets.searchsorted(
            offsets.astype(word_offsets.dtype)
        )
        return pa.ListArray.from_arrays(
            ids.offsets.take(first_word_indices), ids.values
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find where the pre-tokenizer always splits: word starts and trailing punctuation."""
        byte_flags = self._byte_kinds[data]
        is_split = _word_starts(byte_flags)
        punct = np.flatnonzero(byte_flags[1:-1] >= _STOP) + 1
        is_split[
            punct[
                (byte_flags[punct - 1] & _LETTER > 0) & (byte_flags[punct + 1] == _GAP)
            ]
        ] = True
        # A text's last byte must not start a word based on the first byte of the next text.
        is_split[offsets[offsets > 0] - 1] = False
        is_split[offsets] = True
        return np.flatnonzero(is_split).astype(np.int32)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return token IDs for distinct words, caching the first seen to cover the common ones."""
        indices = pc.index_in(words, self._known_words).fill_null(-1).to_numpy()
        is_new = indices < 0
        indices = np.where(
            is_new, len(self._known_words) + np.cumsum(is_new) - 1, indices
        )
        new_words = words.filter(is_new)
        ids = pa.concat_arrays([self._known_ids, self._encode_words(new_words)])
        if (
            self._known_words.nbytes + new_words.nbytes + ids.nbytes
            <= _REMEMBERED_BYTES
        ):
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, new_words]),
                ids,
            )
        return ids.take(indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated chunks, then map tokens back to words by byte offset."""
        data, offsets = flatten_bytes(words)
        can_concat = _word_starts(self._byte_kinds[data])[offsets[:-1]] & (
            np.diff(offsets) > 1
        )
        can_concat[::_WORDS_PER_CALL] = False
        buffer = data.tobytes()
        spans = pairwise([*offsets[:-1][~can_concat].tolist(), len(data)])
        encoded = (self.encode([buffer[start:end].decode()])[0] for start, end in spans)
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        token_offsets = np.append(0, np.cumsum(self._token_bytes[ids]))
        return pa.ListArray.from_arrays(
            token_offsets.searchsorted(offsets).astype(np.int32), ids
        )

    @cached_property
    def _byte_kinds(self) -> np.ndarray:
        """Character class flags for each byte value.

        Added tokens are matched before pre-tokenization, so the flags never split at or inside one.
        """
        added_tokens = [token["content"].encode() for token in self._added]
        byte_flags = np.zeros(256, np.uint8)
        byte_flags[list(b" \n")] = _GAP
        byte_flags[
            list(_NON_SPACE_LEAD_BYTES - {token[0] for token in added_tokens})
        ] = _SOLID
        byte_flags[list(string.ascii_letters.encode())] |= _LETTER
        byte_flags[list(set(b".,;:!?") - set(b"".join(added_tokens)))] |= _STOP
        return byte_flags

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        lengths |= {
            token["id"]: len(token["content"].encode()) for token in self._added
        }
        table = np.zeros(max(lengths) + 1, np.int32)
        table[list(lengths)] = list(lengths.values())
        return table


def _word_starts(byte_flags: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces and newlines that precede a ``_SOLID`` (non-whitespace) byte."""
    is_start = np.zeros(len(byte_flags) + 1, bool)
    np.logical_and(byte_flags[:-1] == _GAP, byte_flags[1:] & _SOLID, out=is_start[:-2])
    return is_start


_ENCODERS = {".json": _TokenizersEncoder, ".model": _SentencePieceEncoder}


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer of a few megabytes, shipped to the executors with each job."""

    suffix: str
    content: bytes = field(repr=False)

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Read a ``tokenizers`` .json or ``sentencepiece`` .model file.

        The folder defaults to the environment variable ``TOKENIZER_DIR``.
        """
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        if path.suffix not in _ENCODERS:
            raise ValueError(f"{name} is neither a .json nor a .model tokenizer")
        return cls(path.suffix, path.read_bytes())

    def encoder(self) -> _Encoder:
        """Build the tokenizer. Initialization is slow, so call this once per task."""
        return _ENCODERS[self.suffix](self.content)
