"""Batch tokenization and sentence boundary detection on token ids."""

from __future__ import annotations

import re
import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from shelfline.llm.arrays import sizes_to_offsets
from shelfline.llm.texts import to_binary_array, chunk_by_bytes

WORD_CACHE_SIZE = 500_000
ENCODE_BATCH_BYTES = 1 << 15
SENTENCE_END_PATTERN = re.compile(r"[.!?…。！？][\"')\]”’»]*$")

OTHER, SPACE, BREAK, SYMBOL, LETTER = range(5)
_CHAR_CLASSES = {
    **dict.fromkeys(string.ascii_letters, LETTER),
    **dict.fromkeys(string.digits + string.punctuation, SYMBOL),
    **dict.fromkeys("\t\n\r", BREAK),
    " ": SPACE,
}
BYTE_CLASS_TABLE = bytes(_CHAR_CLASSES.get(chr(byte), OTHER) for byte in range(256))


class CachingEncoder:
    """Encodes texts with a `tokenizers` model, caching token ids per word where possible.

    A byte-level model never merges across the boundaries from `_find_word_boundaries`, so texts can
    be split there. Other models encode whole texts. Special token strings are treated as plain text.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        if isinstance(self._tokenizer.model, BPE):
            # Disable the model's own cache: it would never get a hit, and its threads never free it.
            self._tokenizer.model._resize_cache(0)
        can_split = _is_byte_level(self._tokenizer)
        self._token_bytes = _token_bytes(self._tokenizer) if can_split else None
        self._forget()

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        texts = [text.decode(errors="replace").encode() for text in texts]
        if self._token_bytes is None:
            ids_per_text = self._encode([text.decode() for text in texts])
            return np.concatenate(ids_per_text), sizes_to_offsets(
                [len(ids) for ids in ids_per_text]
            )
        data = b"".join(texts)
        text_offsets = sizes_to_offsets([len(text) for text in texts])
        boundaries = _find_word_boundaries(data, text_offsets)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        offsets = ids.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)]
        return ids.flatten().to_numpy(), offsets.astype(np.int64)

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        if len(self._words) > WORD_CACHE_SIZE:
            self._forget()
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        encoded = [
            self._encode_words(new_words[chunk])
            for chunk in chunk_by_bytes(new_words, ENCODE_BATCH_BYTES)
        ]
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, *encoded])
        return self._ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode each run of words as one text, then split the ids per word by token byte length."""
        word_offsets = sizes_to_offsets(pc.binary_length(words).to_numpy())
        continues_run = pc.match_substring_regex(words.cast(pa.string()), r"^ \pL")
        run_boundaries = word_offsets[1:-1][
            ~continues_run.to_numpy(zero_copy_only=False)[1:]
        ]
        data = b"".join(words.to_pylist())
        runs = to_binary_array(
            data, np.concatenate(([0], run_boundaries, word_offsets[-1:]))
        )
        ids = np.concatenate(self._encode(runs.cast(pa.string()).to_pylist()))
        offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), word_offsets
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, np.uint32) for encoding in encodings]

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.uint32())
        )


def build_boundary_tables(tokenizer_json: str) -> np.ndarray:
    """Build three lookup tables by token id: ends a sentence, starts with whitespace, ends a line."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    ids = range(max(tokenizer.get_vocab().values()) + 1)
    tokens = [tokenizer.decode([token_id]) for token_id in ids]
    return np.array(
        [
            [bool(SENTENCE_END_PATTERN.search(token)) for token in tokens],
            [token[:1].isspace() for token in tokens],
            [token.endswith("\n") for token in tokens],
        ]
    )


def find_sentence_starts(ids: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Return the positions of the tokens that follow the end of a sentence or line."""
    ends_sentence, starts_with_whitespace, ends_line = tables
    after_sentence = np.flatnonzero(ends_sentence[ids[:-1]]) + 1
    after_line = np.flatnonzero(ends_line[ids[:-1]]) + 1
    return np.concatenate(
        (after_sentence[starts_with_whitespace[ids[after_sentence]]], after_line)
    )


def _is_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's byte length by id. Byte-level vocabularies use one character per byte."""
    vocabulary = tokenizer.get_vocab()
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
    return sizes


def _find_word_boundaries(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets where the byte-level regex is guaranteed to split, using only ASCII bytes."""
    byte_classes = np.frombuffer(data.translate(BYTE_CLASS_TABLE), np.uint8)
    is_visible = byte_classes >= SYMBOL
    is_whitespace = (byte_classes == SPACE) | (byte_classes == BREAK)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    # The last byte of a whitespace run is split off, and joins the next word only if it is a space.
    is_last_whitespace = is_whitespace[:-1] & is_visible[1:] & ~is_boundary[1:-1]
    is_boundary[:-2] |= is_last_whitespace
    is_boundary[1:-1] |= is_last_whitespace & (byte_classes[:-1] == BREAK)
    is_boundary[1:-1] |= is_visible[:-1] & is_whitespace[1:] | (
        byte_classes[:-1] == LETTER
    ) & (byte_classes[1:] == SYMBOL)
    return np.flatnonzero(is_boundary)
