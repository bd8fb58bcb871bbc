"""Load BPE merges, normalisation settings and pre-tokenization rules from a `tokenizer.json` file."""

import json
import os
import re
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.arrays import (
    to_bytes_and_offsets,
    build_character_class_table,
    to_code_points,
    from_bytes_and_offsets,
)
from skyledger.llm.merges import MergeTable

# CLIP's public split pattern. GPT-2's differs by preserving whitespace and runs of digits.
_WORD_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
# Unicode character classes used by the split patterns: whitespace, numbers and letters.
_CHAR_CLASS_PREDICATES = (
    partial(pc.match_substring_regex, pattern=r"[\t-\r\x85\pZ]"),
    pc.utf8_is_numeric,
    pc.utf8_is_alpha,
)
_SPACE, _NUMBER = 1, 2


@dataclass(frozen=True)
class Tokenizer:
    """A byte-level BPE tokenizer. It is a few megabytes in size and is sent to every task."""

    merges: MergeTable
    token_bytes: pa.Array
    special_ids: dict[str, int]
    special_pattern: re.Pattern
    classes: np.ndarray
    keeps_spaces: bool
    composes: bool
    lowers: bool

    def normalise(self, text: str) -> str:
        if self.composes:
            text = unicodedata.normalize("NFC", text)
        # Lowercasing is per character, so a capital sigma never takes its word-final form.
        return text.replace("Σ", "σ").lower() if self.lowers else text


class PreTokenizedBatch:
    """Normalised texts split into pre-tokens, using per-byte character classes to reproduce the split pattern.

    `data` holds the concatenated texts, with text boundaries in `bounds` and pre-token boundaries in `offsets`.
    Pre-token `i` is `distinct[places[i]]`, and `counted[i]` is false if it is whitespace that the tokenizer drops.
    """

    def __init__(self, tokenizer: Tokenizer, texts: Sequence[str]):
        self.data, self.bounds = to_bytes_and_offsets(
            pa.array([text.encode() for text in texts], pa.large_binary())
        )
        self.starts_character = np.append(self.data & 0xC0 != 0x80, True)
        classes = self._byte_classes(tokenizer.classes)
        is_text_boundary = np.zeros(len(self.data) + 1, bool)
        is_text_boundary[self.bounds] = True
        is_split = is_text_boundary.copy()
        is_split[1:-1] |= classes[1:] != classes[:-1]

        last_spaces = space_ends = np.empty(0, np.int64)
        if tokenizer.keeps_spaces:
            # Split off the last whitespace character before a word, and attach it to the word if it is U+0020.
            space_ends = (
                np.flatnonzero(
                    (classes == _SPACE) & is_split[1:] & ~is_text_boundary[1:]
                )
                + 1
            )
            last_spaces = space_ends - 1
            while not (is_char_start := self.starts_character[last_spaces]).all():
                last_spaces -= ~is_char_start
            is_split[space_ends[self.data[last_spaces] == ord(" ")]] = False
            last_spaces, space_ends = (
                last_spaces[~is_split[last_spaces]],
                space_ends[~is_split[last_spaces]],
            )
            is_split[last_spaces] = True
        else:
            is_split[:-1] |= (classes == _NUMBER) & self.starts_character[:-1]
        self.contractions = self._join_contractions(is_split, is_text_boundary)

        self.offsets = np.flatnonzero(is_split)
        self.parted_spaces = np.column_stack(
            [self.offsets[np.searchsorted(self.offsets, last_spaces) - 1], space_ends]
        )
        self.counted = tokenizer.keeps_spaces | (classes[self.offsets[:-1]] != _SPACE)
        encoded = from_bytes_and_offsets(self.data, self.offsets).dictionary_encode()
        self.distinct = encoded.dictionary
        self.places = encoded.indices.to_numpy()

    def _byte_classes(self, class_table: np.ndarray) -> np.ndarray:
        classes = class_table[self.data]
        is_multibyte = self.data >= 0x80
        code_points = to_code_points(self.data[is_multibyte].tobytes().decode())
        classes[is_multibyte] = np.repeat(
            class_table[code_points],
            2 + (code_points >= 0x800) + (code_points >= 0x10000),
        )
        return classes

    def _join_contractions(
        self, is_split: np.ndarray, is_text_boundary: np.ndarray
    ) -> dict[bytes, np.ndarray]:
        """Mark each contraction that begins at a split point as one pre-token, and return the start offsets."""
        apostrophes = np.flatnonzero(is_split[:-1] & (self.data == ord("'")))
        contraction_starts = {}
        for contraction in _CONTRACTIONS:
            starts = apostrophes
            for offset in range(1, len(contraction)):
                starts = starts[~is_text_boundary[starts + offset]]
                starts = starts[self.data[starts + offset] == contraction[offset]]
            is_split[starts + 1], is_split[starts + len(contraction)] = False, True
            contraction_starts[contraction] = starts
        return contraction_starts


def load_tokenizer(name: str, directory: str | None = None) -> Tokenizer:
    """Load a tokenizer file on the submitting machine from `directory`, which defaults to `$TOKENIZER_DIR`.

    Supports GPT-2 and CLIP pre-tokenization. Raises ValueError for options that would make the token IDs
    inexact. Character properties come from the Unicode tables of Python and Arrow, so recently added
    characters may be handled differently than in a library built on another Unicode version.
    """
    return _read_tokenizer_file(Path(directory or os.environ["TOKENIZER_DIR"], name))


@lru_cache(maxsize=4)
def _read_tokenizer_file(path: Path) -> Tokenizer:
    config = json.loads(path.read_text(encoding="utf-8"))
    model = config["model"]
    vocabulary = config["model"]["vocab"]
    keeps_spaces = _preserves_whitespace(
        _get_config_steps(config["pre_tokenizer"], "pretokenizers")
    )
    steps = _get_config_steps(config["normalizer"], "normalizers")
    normalisers = [
        step["type"] for step in steps if keeps_spaces or step != _COLLAPSE_WHITESPACE
    ]
    _validate_config(config, normalisers)

    byte_chars = _build_byte_alphabet()
    suffix = model.get("end_of_word_suffix") or ""
    alphabet = [
        vocabulary[char + ending]
        for ending in dict.fromkeys(("", suffix))
        for char in byte_chars
    ]
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = (
        (vocabulary[left], vocabulary[right], vocabulary[left + right])
        for left, right in pairs
    )
    special_ids = {token["content"]: token["id"] for token in config["added_tokens"]}

    char_to_byte = {char: byte for byte, char in enumerate(byte_chars)}
    id_to_bytes = {
        token_id: content.encode() for content, token_id in special_ids.items()
    }
    for token_text, token_id in vocabulary.items():
        if token_id not in id_to_bytes:
            stem = token_text.removesuffix(suffix)
            id_to_bytes[token_id] = bytes(map(char_to_byte.get, stem)) + b" " * (
                stem != token_text
            )
    vocab_size = max(id_to_bytes) + 1
    special_regex = "|".join(map(re.escape, sorted(special_ids, key=len, reverse=True)))
    return Tokenizer(
        merges=MergeTable(alphabet, merges, vocab_size),
        token_bytes=pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(vocab_size)],
            pa.large_binary(),
        ),
        special_ids=special_ids,
        special_pattern=re.compile(f"({special_regex or '(?!)'})"),
        classes=build_character_class_table(*_CHAR_CLASS_PREDICATES),
        keeps_spaces=keeps_spaces,
        composes="NFC" in normalisers,
        lowers="Lowercase" in normalisers,
    )


def _get_config_steps(section: dict | None, steps_key: str) -> list[dict]:
    return section.get(steps_key, [section]) if section else []


def _preserves_whitespace(steps: list[dict]) -> bool:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False} as step] if step.get(
            "use_regex", True
        ):
            return True
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if (
            pattern == _WORD_LEVEL_PATTERN
        ):
            return False
    raise ValueError(f"unsupported pre-tokenizer: {steps}")


def _validate_config(config: dict, normalisers: list[str]) -> None:
    model = config["model"]
    if model["type"] != "BPE" or any(
        map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    ):
        raise ValueError("unsupported model: only plain BPE is read")
    if normalisers not in ([], ["NFC"], ["Lowercase"], ["NFC", "Lowercase"]):
        raise ValueError(f"unsupported normalisers: {normalisers}")
    for token in config["added_tokens"]:
        if any(map(token.get, ("single_word", "lstrip", "rstrip"))) or (
            token["normalized"] and normalisers
        ):
            raise ValueError(f"unsupported added token: {token}")


def _build_byte_alphabet() -> list[str]:
    """Build the byte-to-Unicode mapping: visible Latin-1 maps to itself, other bytes in order from U+0100."""
    unused_code_points = iter(range(0x100, 0x200))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != 0x20
            else next(unused_code_points)
        )
        for byte in range(0x100)
    ]
