"""Pre-token-level tokenization with caching, so frequent pre-tokens are encoded only once.

A BPE tokenizer splits text with a regex and then encodes each *pre-token* independently. This module
finds the same boundaries in the UTF-8 buffer of a batch of texts, without creating a Python object
per pre-token. It splits only where the adjacent bytes guarantee a boundary. Boundaries that depend on
the class of a non-ASCII character are left to the ``tokenizers`` library, so the token IDs always
match the library's output. Tokenizers with an unsupported pattern receive unsplit texts.
"""

import itertools
import json
import os
import re
import string
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# Maximum entries per cache generation (each worker holds two) and maximum length of a cached pre-token.
CACHE_ENTRIES = 250_000
CACHE_KEY_CHARS = 48

# Split pattern used by lowercasing word tokenizers. It separates ASCII letters, digits and punctuation
# the same way as the byte-level pattern.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_SUPPORTED_PRETOKENIZERS = [
    [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}],
    [
        {
            "type": "Split",
            "pattern": {"Regex": _WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
        {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
    ],
]
_SUPPORTED_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]

# Possible lead bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"

# End of the Latin, Greek and Cyrillic blocks. No two of their letters compose under normalization.
_ALPHABETS_END = 0x530


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    steps = [] if component is None else component.get(steps_key, [component])
    return [
        {key: value for key, value in step.items() if key != "trim_offsets"}
        for step in steps
    ]


def _has_supported_pretokenizer(spec: dict) -> bool:
    options = ("lstrip", "rstrip", "single_word", "normalized")
    return (
        _get_component_steps(spec["pre_tokenizer"], "pretokenizers")
        in _SUPPORTED_PRETOKENIZERS
        and all(
            step in _SUPPORTED_NORMALIZERS
            for step in _get_component_steps(spec["normalizer"], "normalizers")
        )
        and not spec["model"].get("dropout")
        and not any(
            " " in token["content"] or any(map(token.get, options))
            for token in spec["added_tokens"]
        )
    )


class PretokenSplitter:
    """Finds pre-token boundaries using lookup tables indexed by adjacent bytes."""

    def __init__(self, spec: dict) -> None:
        self.between = np.zeros((256, 256), bool)
        self.takes_space = np.zeros(256, bool)
        if not _has_supported_pretokenizer(spec):
            return
        byte_classes = [
            list(chars.encode())
            for chars in (string.ascii_letters, string.digits, string.punctuation)
        ]
        for prev_class, next_class in itertools.product(
            byte_classes, [*byte_classes, list(string.whitespace.encode())]
        ):
            self.between[np.ix_(prev_class, next_class)] = prev_class is not next_class
        self.between[ord("'"), byte_classes[0]] = False
        self.takes_space[:] = True
        self.takes_space[list(_WHITESPACE_LEAD_BYTES)] = False
        for token in spec["added_tokens"]:
            token_bytes = list(token["content"].encode())
            self.between[token_bytes[:-1], token_bytes[1:]] = False
            self.takes_space[token_bytes[0]] = False

    def split(self, texts: pa.Array) -> tuple[pa.LargeStringArray, np.ndarray]:
        """Return all pre-tokens as a zero-copy view of the texts, and each text's offsets into that array."""
        text_offsets, data = string_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self.between.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        space_indices = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[space_indices] |= self.takes_space[data[space_indices + 1]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pretokens = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        return pretokens, np.searchsorted(boundaries, text_offsets)


def string_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets and data buffer of an Arrow string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return offsets - offsets[0], np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]


def _build_translation_table(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each letter, and a word's leading space, to its normalized and pre-tokenized form."""

    def pretokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    pieces_by_code = {
        code: pretokenize(f"a{chr(code)}a")
        for code in range(_ALPHABETS_END)
        if chr(code).isalpha()
    }
    letter_map = {
        code: pieces[0][1:-1]
        for code, pieces in pieces_by_code.items()
        if len(pieces) == 1
    }
    return {ord(" "): pretokenize(" a")[0][:-1]} | letter_map


def _get_tokenizer_settings(spec: str) -> dict:
    """Parse the tokenizer JSON and return its settings without the vocabulary."""
    parsed = json.loads(spec)
    return parsed | {"model": {"dropout": parsed["model"].get("dropout")}}


class CachedEncoder:
    """A tokenizer that caches ``summarize(token_ids)`` for recently seen pre-tokens.

    The cache has two generations. When the newer one fills up it replaces the older one, which retains
    recently used entries while keeping memory bounded.
    """

    def __init__(
        self,
        spec: str,
        summarize: Callable[[list[int]], Any],
        settings: dict | None = None,
    ) -> None:
        self.tokenizer = Tokenizer.from_str(spec)
        settings = settings or _get_tokenizer_settings(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.split, self.model, self.summarize = (
            PretokenSplitter(settings).split,
            self.tokenizer.model,
            summarize,
        )
        self.spelling = (
            _build_translation_table(self.tokenizer)
            if _has_supported_pretokenizer(settings)
            else {}
        )
        letters = "".join(map(chr, self.spelling)).strip()
        self.plain_word = re.compile(f" ?[{letters}]+" if letters else "(?!)")
        self.newer: dict[str, Any] = {}
        self.older: dict[str, Any] = {}

    def encode(self, pretoken: str) -> list[int]:
        """Return the token IDs. Plain words go directly to the BPE model, which is three times as fast."""
        if self.plain_word.fullmatch(pretoken):
            return [
                token.id
                for token in self.model.tokenize(pretoken.translate(self.spelling))
            ]
        return self.tokenizer.encode_batch_fast([pretoken], add_special_tokens=False)[
            0
        ].ids

    def look_up(self, pretokens: Sequence[str]) -> list:
        """Return the summary of each pre-token, encoding it on a cache miss."""
        summaries = list(map(self.newer.get, pretokens))
        for i in [i for i, summary in enumerate(summaries) if summary is None]:
            pretoken = pretokens[i]
            summary = self.older.get(pretoken)
            summaries[i] = (
                self.summarize(self.encode(pretoken)) if summary is None else summary
            )
            if len(pretoken) <= CACHE_KEY_CHARS:
                if len(self.newer) >= CACHE_ENTRIES:
                    self.older, self.newer = self.newer, {}
                self.newer[pretoken] = summaries[i]
        return summaries


def make_encoder_factory(
    spark: SparkSession, tokenizer_path: str, summarize: Callable[[list[int]], Any]
) -> Callable[[], CachedEncoder]:
    """Return a factory that creates one encoder per Python worker and reuses it across tasks.

    The tokenizer file is read on the driver and broadcast, so executors need no local copy. The encoder
    is stored in the broadcast value, which workers cache between tasks.
    """
    spec = Path(tokenizer_path).read_text(encoding="utf-8")
    broadcast_state = spark.sparkContext.broadcast(
        {"spec": spec, "settings": _get_tokenizer_settings(spec)}
    )

    def get_encoder() -> CachedEncoder:
        state = broadcast_state.value
        if "encoder" not in state:
            # Disable tokenizer threads by default, since Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["encoder"] = CachedEncoder(
                state["spec"], summarize, state["settings"]
            )
        return state["encoder"]

    return get_encoder
