"""Encode texts as token ids with the `tokenizers` library, caching per-word results where that is known to be safe."""

import json
import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from operator import attrgetter

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

# Maximum number of words cached per Python worker, at about 120 bytes each.
WORD_CACHE_SIZE = 1_300_000

# Normalizer and pre-tokenizer config of a lowercasing, word-level tokenizer, as it appears in the JSON file. With this
# config no token spans whitespace or the boundary between a letter and a punctuation mark.
_WORD_LEVEL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_LEVEL_SPLITS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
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
# Matches Latin-1 letters, which the normalizers above only lowercase, and any trailing punctuation.
_PLAIN_WORD_PATTERN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@]*)")


class Encoder:
    """Encodes each text in a binary column as the bytes of a `typecode` array of ids, without adding special tokens."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_count = max(self._tokenizer.get_vocab().values()) + 1
        self.typecode = "H" if self.id_count <= 1 << 16 else "I"

    def __call__(self, texts: pa.Array) -> pa.Array:
        return _map_to_binary(self._encode_text, texts)

    def _encode_text(self, text: bytes) -> bytes:
        return array(
            self.typecode,
            self._tokenizer.encode(text.decode(), add_special_tokens=False).ids,
        ).tobytes()


def _map_to_binary(func: Callable[[bytes], bytes], values: pa.Array) -> pa.Array:
    return pa.array(list(map(func, values.to_numpy(zero_copy_only=False))), pa.binary())


class _BoundedCache(dict):
    """Memoizes a single-argument function, evicting all entries when the cache is full."""

    def __init__(self, func):
        super().__init__()
        self._function = func

    def __missing__(self, key: bytes) -> bytes:
        if len(self) >= WORD_CACHE_SIZE:
            self.clear()
        result = self[key] = self._function(key)
        return result


class _WordEncoder(Encoder):
    """Equivalent encoder for word-level tokenizers that caches each word. Plain words go directly to the model."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self._tokens_of = self._tokenizer.model.tokenize
        self._ids_of = _BoundedCache(self._encode_word).__getitem__
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._as_bytes = [
            byte_level.pre_tokenize_str(chr(code_point))[0][0]
            for code_point in range(256)
        ]

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Encode texts, deduplicating words before lookup because the word cache does not fit in the CPU caches."""
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.flatten().cast(pa.binary()).dictionary_encode()
        token_ids = _map_to_binary(self._ids_of, dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, token_ids), b"")

    def _encode_word(self, word: bytes) -> bytes:
        plain_match = _PLAIN_WORD_PATTERN.fullmatch(word.decode())
        if not plain_match:
            return self._encode_text(word)
        letters = plain_match[1].lower()
        if letters != plain_match[0]:
            return self._ids_of(letters.encode()) + self._ids_of(
                plain_match[2].encode()
            )
        tokens = self._tokens_of(
            letters if letters.isascii() else letters.translate(self._as_bytes)
        )
        return array(self.typecode, map(attrgetter("id"), tokens)).tobytes()


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the encoder for a tokenizer JSON string. Each process caches the last one for reuse across tasks."""
    config = json.loads(definition)
    is_word_level = (
        (config["normalizer"] or {}).get("normalizers") == _WORD_LEVEL_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_LEVEL_SPLITS
        and not config["model"].get("dropout")
        and all(
            re.fullmatch(r"<\|[a-z]+\|>", token["content"])
            for token in config["added_tokens"]
        )
    )
    return _WordEncoder(definition) if is_word_level else Encoder(definition)
