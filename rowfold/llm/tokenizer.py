"""Run a ``tokenizers`` tokenizer in two steps (text to pre-tokens, pre-token to ids) so that ids can be reused."""

from __future__ import annotations

import json
import os
import re
import struct
import unicodedata
from functools import lru_cache
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

ID_BYTES = 4
MAX_REMEMBERED = 340_000
MAX_REMEMBERED_LENGTH = 64
# ASCII whitespace and the printable Latin, Cyrillic and common punctuation characters. All are already in NFC form,
# none combines with another, and their case and category are the same in every Unicode version.
STABLE_RANGES = (
    (0x09, 0x0D),
    (0x20, 0x7E),
    (0xA1, 0x17F),
    (0x400, 0x45F),
    (0x2010, 0x2027),
)
STABLE = re.compile(
    "[" + "".join(f"{chr(low)}-{chr(high)}" for low, high in STABLE_RANGES) + "]*+"
)
SPACES = re.compile(r"\s+", re.ASCII)
# Normalizer and split pattern used by lowercase vocabularies with end-of-word markers.
LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def tokenizer_path(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Validate a ``.json`` tokenizer and broadcast its text for ``load_tokenizer``, so executors need no local file."""
    if not path.endswith(".json"):
        raise ValueError(f"{path} is not a .json file of the tokenizers library")
    definition = Path(path).read_text(encoding="utf-8")
    load_tokenizer(definition)
    return spark.sparkContext.broadcast(definition)


@lru_cache(maxsize=1)
def load_tokenizer(definition: str) -> TwoStepTokenizer:
    return TwoStepTokenizer(definition)


class TwoStepTokenizer:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        tokenizer = Tokenizer.from_str(definition)
        self._model = tokenizer.model
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        added_tokens = config["added_tokens"]
        unsupported = (
            "lstrip",
            "rstrip",
            "single_word",
            *(["normalized"] if self._normalizer is not None else []),
        )
        if self._splitter is None or any(
            token[option] for token in added_tokens for option in unsupported
        ):
            raise ValueError(
                "The vocabulary needs a pre-tokenizer, and added tokens that are matched literally"
            )
        self._added = {token["content"]: token["id"] for token in added_tokens}
        longest_first = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._around_added = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._stable_words = self._speller = None
        normalizers = (config["normalizer"] or {}).get("normalizers")
        if (
            normalizers == LOWERCASE_NORMALIZERS
            and config["pre_tokenizer"].get("pretokenizers") == WORD_PRE_TOKENIZERS
        ):
            self._splitter, self._speller = self._splitter[0], self._splitter[1]
            self._stable_words = _compile_stable_pattern(WORD_PATTERN)

    def pre_tokens(self, text: str) -> list[str]:
        """Split ``text`` into pre-tokens, the spans that no token crosses. Each added token is its own pre-token."""
        result = []
        for index, part in enumerate(self._around_added.split(text)):
            result += [part] if index % 2 else self._split(part)
        return result

    def ids(self, pre_token: str) -> list[int]:
        if pre_token in self._added:
            return [self._added[pre_token]]
        if self._speller is not None and not (
            pre_token.isascii() and pre_token.isprintable()
        ):
            ((pre_token, _),) = self._speller.pre_tokenize_str(pre_token)
        return [token.id for token in self._model.tokenize(pre_token)]

    def _split(self, text: str) -> list[str]:
        """Pre-tokenize with the regex fast path where possible, because the library's offset tracking is slow."""
        if self._stable_words is None:
            return self._split_by_library(text)
        if STABLE.fullmatch(text):
            return self._stable_words.findall(text.lower())
        result = []
        for word in SPACES.split(text):
            result += (
                self._stable_words.findall(word.lower())
                if STABLE.fullmatch(word)
                else self._split_by_library(word)
            )
        return result

    def _split_by_library(self, text: str) -> list[str]:
        normalized = (
            text if self._normalizer is None else self._normalizer.normalize_str(text)
        )
        return [
            pre_token for pre_token, _ in self._splitter.pre_tokenize_str(normalized)
        ]


class Encoder(dict):
    """Encodes whole texts, caching the ids of recently seen pre-tokens. The cache is cleared when it is full."""

    def __init__(self, tokenizer: TwoStepTokenizer):
        super().__init__()
        self._tokenizer = tokenizer

    def encode(self, text: str) -> bytes:
        """Return the token ids of ``text``, packed as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.__getitem__, self._tokenizer.pre_tokens(text)))

    def __missing__(self, pre_token: str) -> bytes:
        ids = self._tokenizer.ids(pre_token)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) >= MAX_REMEMBERED:
            self.clear()
        if len(pre_token) <= MAX_REMEMBERED_LENGTH:
            self[pre_token] = packed
        return packed


def _compile_stable_pattern(pattern: str) -> re.Pattern:
    """Compile ``pattern`` for STABLE_RANGES. Matches consume trailing whitespace to avoid a failed attempt there."""
    stable_chars = [
        chr(code_point)
        for low, high in STABLE_RANGES
        for code_point in range(low, high + 1)
    ]
    for category in "LN":
        category_chars = "".join(
            char for char in stable_chars if unicodedata.category(char)[0] == category
        )
        pattern = pattern.replace(rf"\p{{{category}}}", category_chars)
    return re.compile(rf"({pattern})\s*+", re.ASCII)
