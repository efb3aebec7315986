"""Byte-pair encoding and decoding of a corpus, producing the same token ids as `tokenizers`.

Each task splits the texts in its partition at word boundaries and deduplicates the segments.
Segments containing more than ASCII letters go through the tokenizer's own normaliser and
pre-tokeniser, so Unicode handling matches the library exactly. BPE merges are then applied to all
distinct words using a single pair occurrence index. There is no shuffle, and only the model is
broadcast.
"""

from __future__ import annotations

import json
import os
import re
import string
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import PreTokenizer

from shelfline.llm.arrays import sizes_to_offsets
from shelfline.llm.frames import broadcast_object
from shelfline.llm.pair_index import MergeTable, apply_bpe_merges
from shelfline.llm.texts import (
    to_bytes_list,
    to_binary_array,
    chunk_by_bytes,
    chunk_by_size,
)

TOKENIZER_FILE = "word_bpe_49k.json"
INDEX_BYTES = 24 << 20
CHUNK_BYTES = 1 << 20
CHUNK_TOKENS = 1 << 18
UNKNOWN_ID = -1

# Tokenizer options that this encoder does not support.
MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

# Split pattern for vocabularies with an end-of-word suffix. Matches never contain whitespace.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# UTF-8 lead bytes of non-ASCII whitespace. Word lead bytes are the ASCII letters plus all other
# UTF-8 lead bytes.
WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
ASCII_LETTER_BYTES = string.ascii_letters.encode()
WORD_LEAD_BYTES = ASCII_LETTER_BYTES + bytes(range(0xC0, 0x100)).translate(
    None, WHITESPACE_LEAD_BYTES
)
# Bytes that mark a word boundary when they follow a letter.
DELIMITER_BYTES = b".,;:!?\n"
DELIMITER_LOOKUP = bytes(byte in DELIMITER_BYTES for byte in range(256))
# Bytes that a byte-level vocabulary maps to themselves. The rest map to U+0100 onwards.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def encode_texts(
    docs: DataFrame, tokenizer_path: str | None = None, index_bytes: int = INDEX_BYTES
) -> DataFrame:
    """Add `ids`, the token ids of each `text`, without truncation, padding or BOS/EOS tokens.

    As in `tokenizers`, special tokens in the text are encoded to their ids and out-of-vocabulary
    characters are dropped. Null or empty text produces no ids, and invalid UTF-8 is treated as
    U+FFFD. Duplicate rows are preserved, and empty input returns an empty DataFrame.

    `tokenizer_path` points to a `tokenizers` BPE model file and defaults to `word_bpe_49k.json` in
    `TOKENIZER_DIR`. Partitions larger than `index_bytes` are split across several indexes.
    """
    encoder = broadcast_object(
        docs.sparkSession, Encoder.of(_read_tokenizer_definition(tokenizer_path))
    )

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunks = (
            texts[chunk]
            for texts in batches
            for chunk in chunk_by_bytes(texts, CHUNK_BYTES)
        )
        for batch in _batch_arrays(chunks, index_bytes):
            yield from encoder.value.encode(batch)

    text = F.make_valid_utf8(F.col("text").cast("string"))
    return docs.withColumn("ids", F.arrow_udf(encode, "array<int>")(text))


def decode_ids(df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add `decoded`, the text decoded from each row's `ids`, including special tokens.

    If the tokenizer defines no decoder, the raw tokens are joined with spaces. Null and
    out-of-vocabulary ids are skipped, and a null or empty list decodes to an empty string.
    """
    decoder = broadcast_object(
        df.sparkSession, Decoder.of(_read_tokenizer_definition(tokenizer_path))
    )

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for chunk in chunk_by_size(
                id_lists.value_lengths().fill_null(0).to_numpy(), CHUNK_TOKENS
            ):
                yield decoder.value.decode(id_lists[chunk])

    return df.withColumn("decoded", F.arrow_udf(decode, "string")("ids"))


def _read_tokenizer_definition(tokenizer_path: str | None) -> str:
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return path.read_text(encoding="utf-8")


def _batch_arrays(
    arrays: Iterable[pa.Array], target_bytes: int
) -> Iterator[list[pa.Array]]:
    batch, batch_bytes = [], 0
    for array in arrays:
        batch.append(array)
        batch_bytes += array.nbytes
        if batch_bytes >= target_bytes:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


@dataclass(frozen=True)
class Encoder:
    """BPE encoder built from a tokenizer definition."""

    normalizer: Normalizer | None
    pre_tokenizer: PreTokenizer | None
    added: dict[str, int]
    #: Maps each vocabulary character to its (within-word, end-of-word) token ids.
    characters: dict[str, tuple[int, int]]
    merges: MergeTable
    splits_words: bool

    @classmethod
    def of(cls, definition: str) -> Encoder:
        tokenizer = Tokenizer.from_str(definition)
        config = json.loads(tokenizer.to_str())
        model = config["model"]
        added_tokens = config["added_tokens"]
        unsupported = [name for name in MODEL_OPTIONS if model.get(name)]
        unsupported += [
            name
            for name in ADDED_TOKEN_OPTIONS
            if any(token[name] for token in added_tokens)
        ]
        if model["type"] != "BPE" or unsupported:
            raise ValueError(
                f"not a plain BPE model: {', '.join(unsupported) or model['type']}"
            )
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        alphabet = {token[0] for token in vocab if token and token[1:] in ("", suffix)}
        return cls(
            tokenizer.normalizer,
            tokenizer.pre_tokenizer,
            {token["content"]: token["id"] for token in added_tokens},
            {
                c: (vocab.get(c, UNKNOWN_ID), vocab.get(c + suffix, UNKNOWN_ID))
                for c in alphabet
            },
            MergeTable.of(
                [(vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"]]
            ),
            _supports_chunked_encoding(config),
        )

    def encode(self, chunks: Sequence[pa.Array]) -> Iterator[pa.ListArray]:
        """Yield the token ids for each chunk of texts, sharing one index across all chunks."""
        segments, text_offsets = zip(*map(self._stretches, chunks))
        dict_encoded = pa.chunked_array(segments).dictionary_encode().combine_chunks()
        chunk_starts = sizes_to_offsets([len(chunk) for chunk in segments])
        del segments
        ids = self._ids_of(dict_encoded.dictionary.cast(pa.string()))
        for start, offsets in zip(chunk_starts, text_offsets):
            yield _concat_lists(
                ids.take(dict_encoded.indices[start : start + offsets[-1]]), offsets
            )

    def _stretches(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return independently encodable segments and each text's offset into them."""
        contents = to_bytes_list(texts)
        data = b"".join(contents)
        text_offsets = sizes_to_offsets([len(text) for text in contents])
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.splits_words:
            byte_values = np.frombuffer(data, np.uint8)
            spaces = np.flatnonzero(byte_values[:-1] == ord(" "))
            is_boundary[spaces] = np.isin(
                byte_values[spaces + 1], list(WORD_LEAD_BYTES), kind="table"
            )
            delimiters = (
                np.flatnonzero(
                    np.frombuffer(data.translate(DELIMITER_LOOKUP), bool)[1:]
                )
                + 1
            )
            is_boundary[delimiters] = np.isin(
                byte_values[delimiters - 1], list(ASCII_LETTER_BYTES), kind="table"
            )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(data, boundaries), np.searchsorted(
            boundaries, text_offsets
        )

    def _ids_of(self, segments: pa.Array) -> pa.ListArray:
        """Return each segment's token ids, looking up distinct words and added tokens by index."""
        added_tokens = sorted(self.added, key=len, reverse=True)
        added_pattern = re.compile(
            f"({'|'.join(map(re.escape, added_tokens)) or '(?!)'})"
        )
        is_ascii_word = pc.and_(
            pc.match_substring_regex(segments, r"^ [A-Za-z]+$"), self.splits_words
        )
        other_segments = segments.filter(pc.invert(is_ascii_word))
        added_ids = []
        word_lists = [self._plain_words(segments.filter(is_ascii_word))]
        for chunk in chunk_by_bytes(other_segments, CHUNK_BYTES // 8):
            splits = (
                added_pattern.split(segment)
                for segment in other_segments[chunk].to_pylist()
            )
            word_lists.append(
                pa.array(
                    [self._words(pieces, added_ids) for pieces in splits],
                    word_lists[0].type,
                )
            )
        words = pa.concat_arrays(word_lists)
        dict_encoded = words.flatten().dictionary_encode()
        pa.default_memory_pool().release_unused()
        ids, offsets = apply_bpe_merges(
            *self._symbols(dict_encoded.dictionary), self.merges
        )
        word_indices = dict_encoded.indices.fill_null(UNKNOWN_ID).to_numpy().copy()
        word_indices[word_indices == UNKNOWN_ID] = len(
            dict_encoded.dictionary
        ) + np.arange(len(added_ids))
        offsets = np.append(offsets, len(ids) + 1 + np.arange(len(added_ids))).astype(
            np.int32
        )
        tokens = pa.ListArray.from_arrays(
            offsets, np.append(ids, np.array(added_ids, np.int32))
        )
        original_order = (
            pc.rank(is_ascii_word, "descending", tiebreaker="first").to_numpy() - 1
        )
        return _concat_lists(tokens.take(word_indices), words.offsets.to_numpy()).take(
            original_order
        )

    def _plain_words(self, segments: pa.Array) -> pa.ListArray:
        """Pre-tokenise space-prefixed ASCII words, inferring prefix and casing from a sample."""
        words = pc.utf8_slice_codeunits(segments, 1)
        if len(words):
            (sample,) = self._words([" A"], [])
            normalized = pc.ascii_lower(words) if sample.endswith("a") else words
            words = pc.binary_join_element_wise(sample[:-1], normalized, "")
        return pa.ListArray.from_arrays(
            np.arange(len(words) + 1, dtype=np.int32), words
        )

    def _words(self, pieces: list[str], added_ids: list[int]) -> list[str | None]:
        """Pre-tokenise `pieces`, which alternate between plain text and added tokens.

        Each added token is returned as a `None` placeholder and its id is appended to `added_ids`.
        """
        words = []
        for i, piece in enumerate(pieces):
            if i % 2:
                added_ids.append(self.added[piece])
                words.append(None)
                continue
            if self.normalizer is not None:
                piece = self.normalizer.normalize_str(piece)
            if self.pre_tokenizer is None:
                words.append(piece)
            elif piece:
                words += [
                    word for word, _ in self.pre_tokenizer.pre_tokenize_str(piece)
                ]
        return words

    def _symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of all in-vocabulary characters and each word's offset into them."""
        lookup = np.full((sys.maxunicode + 1, 2), UNKNOWN_ID, np.int32)
        lookup[list(map(ord, self.characters))] = list(self.characters.values())
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "")[
            0
        ].as_py()
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        offsets = sizes_to_offsets(pc.utf8_length(words).to_numpy())
        symbols = lookup[code_points, 0]
        word_ends = offsets[offsets > 0] - 1
        symbols[word_ends] = lookup[code_points[word_ends], 1]
        unknown = np.flatnonzero(symbols == UNKNOWN_ID)
        return np.delete(symbols, unknown), offsets - np.searchsorted(unknown, offsets)


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def _supports_chunked_encoding(config: dict) -> bool:
    """Return whether splitting text at the `Encoder._stretches` boundaries preserves its ids."""

    def get_steps(component: str, steps_key: str) -> list[dict]:
        return (
            config[component].get(steps_key, [config[component]])
            if config[component]
            else []
        )

    def is_byte_level(step: dict) -> bool:
        return step["type"] == "ByteLevel" and not step["add_prefix_space"]

    splitter, *remaining_steps = get_steps("pre_tokenizer", "pretokenizers") or [
        {"type": None}
    ]
    word_split_config = {
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    safe_normalizers = [{"type": name} for name in ("NFC", "NFD", "Lowercase")]
    if splitter in ({"type": "Whitespace"}, {"type": "Split", **word_split_config}):
        safe_normalizers.append(
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
        )
    elif not (is_byte_level(splitter) and splitter["use_regex"]):
        return False
    added_tokens = [token["content"].encode() for token in config["added_tokens"]]
    return (
        all(map(is_byte_level, remaining_steps))
        and all(
            step in safe_normalizers for step in get_steps("normalizer", "normalizers")
        )
        and not any(
            set(token) & set(b" " + DELIMITER_BYTES) or token[0] in WORD_LEAD_BYTES
            for token in added_tokens
        )
    )


@dataclass(frozen=True)
class Decoder:
    """Decoder holding the bytes for each token id (null if unassigned) and the token separator."""

    spellings: pa.Array
    separator: bytes

    @classmethod
    def of(cls, definition: str) -> Decoder:
        config = json.loads(definition)
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        id_to_token |= {
            token["id"]: token["content"] for token in config["added_tokens"]
        }
        if config["decoder"] is None:
            to_bytes, separator = str.encode, b" "
        elif config["decoder"]["type"] == "ByteLevel":
            to_bytes, separator = _make_byte_level_decoder(), b""
        else:
            raise ValueError(f"no support for the decoder {config['decoder']['type']}")
        token_bytes = [
            to_bytes(id_to_token[i]) if i in id_to_token else None
            for i in range(max(id_to_token) + 1)
        ]
        return cls(pa.array([*token_bytes, None], pa.binary()), separator)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(UNKNOWN_ID).to_numpy()
        null_index = len(self.spellings) - 1
        tokens = self.spellings.take(
            np.where((ids < 0) | (ids > null_index), null_index, ids)
        )
        skipped = np.flatnonzero(tokens.is_null().to_numpy(zero_copy_only=False))
        offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        offsets = (offsets - np.searchsorted(skipped, offsets)).astype(np.int32)
        valid_tokens = pa.ListArray.from_arrays(offsets, tokens.drop_null())
        texts = pc.binary_join(valid_tokens, self.separator).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _make_byte_level_decoder() -> Callable[[str], bytes]:
    non_printable = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
    char_to_byte = {chr(byte): byte for byte in PRINTABLE_BYTES}
    char_to_byte |= {chr(256 + i): byte for i, byte in enumerate(non_printable)}

    def token_to_bytes(token: str) -> bytes:
        return (
            bytes(map(char_to_byte.get, token))
            if set(token) <= char_to_byte.keys()
            else token.encode()
        )

    return token_to_bytes
