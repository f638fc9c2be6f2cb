"""Encode texts as token ids, using a cache to avoid re-tokenizing repeated words."""

from __future__ import annotations

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillsight.llm.arrays import (
    lengths_to_offsets,
    get_byte_buffers,
    chunk_slices,
    array_from_bytes,
)

# Maximum size of each worker's cache of words and their token ids.
MEMO_BYTES = 48 * 2**20
# The tokenizer uses on the order of a hundred bytes of memory per input byte.
CALL_BYTES = 2**14

# Tokenizer steps that never cross the start of a word or a letter-to-punctuation boundary.
WORDWISE_SPLITS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)
WORDWISE_MAPPINGS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
)
# Lookup tables for bytes that cannot start or end a whitespace character, and for ASCII letters.
_BYTES = np.arange(256)
_IS_WORD_START = (_BYTES > 0x20) & ~np.isin(_BYTES, (0xC2, 0xE1, 0xE2, 0xE3))
_IS_WORD_END = (_BYTES > 0x20) & (_BYTES < 0x7F)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer JSON file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts using a ``tokenizers`` JSON file, adding no special tokens except a trailing ``end_id``.

    If the tokenizer is known to process words independently, texts are split at word boundaries and
    previously seen words are served from a bounded cache. Other tokenizers receive whole texts. The
    ids are the same either way. The file is read on the driver, so executors need no copy of it.

    Args:
        plain_specials: encode special token strings in the input as ordinary text rather than as special tokens.
    """

    def __init__(self, path: str, end_id: int, plain_specials: bool = False) -> None:
        self.definition = Path(path).read_text("utf-8")
        self.end_id = end_id
        self.plain_specials = plain_specials
        max_token_id = max(
            end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )
        self.id_bytes = 2 if max_token_id < 2**16 else 4
        self.wordwise = _is_wordwise_tokenizer(json.loads(self.definition))
        self._tokenizer = None
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids, packed as little-endian unsigned integers of ``id_bytes`` bytes."""
        data, text_offsets = get_byte_buffers(texts)
        is_boundary = (
            _word_starts(data) if self.wordwise else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        split_points = np.flatnonzero(is_boundary)
        words = array_from_bytes(data, split_points, pa.string()).dictionary_encode()
        payload, word_offsets = get_byte_buffers(
            self._ids_of(words.dictionary).take(words.indices)
        )
        token_offsets = (
            word_offsets[np.searchsorted(split_points, text_offsets)] // self.id_bytes
        )
        ids = np.insert(
            payload.view(f"<u{self.id_bytes}"), token_offsets[1:], self.end_id
        )
        return array_from_bytes(
            ids,
            (token_offsets + np.arange(len(token_offsets))) * self.id_bytes,
            pa.binary(),
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        match_indices = pc.index_in(self._known_words, words)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_ids = self._tokenize(new_words)
        ids = pa.concat_arrays(
            [self._known_ids.filter(match_indices.is_valid()), new_ids]
        )
        if (
            sum(
                array.nbytes
                for array in (self._known_words, self._known_ids, new_words, new_ids)
            )
            <= MEMO_BYTES
        ):
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _tokenize(self, words: pa.Array) -> pa.Array:
        if self._tokenizer is None:
            # Avoid oversubscribing the CPU: Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self.definition)
            self._tokenizer.encode_special_tokens = self.plain_specials
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        id_buffers, lengths = [], []
        for row_slice in chunk_slices(get_byte_buffers(words)[1], CALL_BYTES):
            batch = words[row_slice].to_numpy(zero_copy_only=False).tolist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_lists = pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.uint32())
            )
            id_buffers.append(
                id_lists.values.to_numpy().astype(f"<u{self.id_bytes}").tobytes()
            )
            lengths.extend(id_lists.value_lengths().to_numpy().tolist())
        return array_from_bytes(
            b"".join(id_buffers),
            lengths_to_offsets(np.array(lengths, np.int64)) * self.id_bytes,
            pa.binary(),
        )


def widen_ids(
    payload: np.ndarray, token_offsets: np.ndarray, id_bytes: int
) -> pa.Array:
    """Upcast stored token ids to little-endian uint32 and split them into binary values at ``token_offsets``."""
    return array_from_bytes(
        payload.view(f"<u{id_bytes}").astype("<u4"), 4 * token_offsets, pa.binary()
    )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Mark split points before a single space between words, and before a period or comma that follows a letter."""
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[2:-1] == ord(" ")) + 2
    after_two_byte_letter = (data[spaces - 2] > 0xC2) & (data[spaces - 2] < 0xE0)
    is_boundary[spaces] = (
        _IS_WORD_END[data[spaces - 1]] | after_two_byte_letter
    ) & _IS_WORD_START[data[spaces + 1]]
    punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    is_boundary[punctuation] = _IS_LETTER[data[punctuation - 1]]
    return is_boundary


def _is_wordwise_tokenizer(config: dict) -> bool:
    def get_steps(stage: dict | None, steps_key: str) -> list[dict]:
        return [] if stage is None else stage.get(steps_key, [stage])

    def matches_any(step: dict, patterns: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(name) == value for name, value in pattern.items())
            for pattern in patterns
        )

    pre_tokenizers = get_steps(config["pre_tokenizer"], "pretokenizers")
    mapping_steps = get_steps(config["normalizer"], "normalizers") + pre_tokenizers[1:]
    added_tokens = config["added_tokens"]
    return (
        any(matches_any(step, WORDWISE_SPLITS) for step in pre_tokenizers[:1])
        and all(matches_any(step, WORDWISE_MAPPINGS) for step in mapping_steps)
        and not any(
            set(token["content"]) & set(" .,") or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
        and not config["model"].get("dropout")
    )
