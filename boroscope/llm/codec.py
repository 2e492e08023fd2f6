"""Encode and decode batches of texts with a byte-level BPE tokenizer file.

The file uses the JSON format of the ``tokenizers`` library. Normalization and pre-tokenization are
delegated to that library because the results depend on its Unicode tables. This module implements
merging and decoding.
"""

import json
import re
from array import array
from itertools import count
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from boroscope.llm.backtracking import BacktrackingEncoder
from boroscope.llm.spans import WHITE_SPACE, to_binary_array, byte_class, to_byte_buffer
from boroscope.llm.word_cache import WordCache

# Byte-level vocabularies map these bytes to themselves, and all others to U+0100 and above.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_PLACEHOLDER_CODE_POINTS = count(0x100)
_BYTE_SYMBOLS = [
    chr(byte if byte in _PRINTABLE_BYTES else next(_PLACEHOLDER_CODE_POINTS))
    for byte in range(256)
]
# Code point offset for a pre-token's last symbol when the vocabulary has an end-of-word suffix.
_END_OF_WORD_OFFSET = 0x200

_IS_SPACE = np.frombuffer(byte_class(WHITE_SPACE), bool)
# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
_MAY_BE_SPACE = np.frombuffer(byte_class(b"\xc2\x80\x81\x9a"), bool)
_PUNCTUATION = ".,;:!?"
_IS_PUNCTUATION = np.frombuffer(byte_class(_PUNCTUATION.encode()), bool)
_IS_LETTER = np.frombuffer(byte_class(ascii_letters.encode()), bool)
_SPLIT_PROBE = "One, two.\n\nIt's 3 4\tfive!\r\n  six:a;b?c.d "


class Codec:
    """A tokenizer for use inside a task. Added tokens found in a text encode to their own ids."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        vocabulary = spec["model"]["vocab"]
        _require_plain_bpe(spec)
        tokenizer = Tokenizer.from_str(
            json.dumps(
                spec
                | {"added_tokens": [], "model": model | {"vocab": {}, "merges": []}}
            )
        )
        self._normalise = (
            tokenizer.normalizer.normalize_str if spec["normalizer"] else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._require_split_after_words()

        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        added_patterns = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._around_added = re.compile(f"({'|'.join(added_patterns) or '(?!)'})").split

        suffix = model.get("end_of_word_suffix") or ""
        self._final = {
            s: chr(ord(s) + _END_OF_WORD_OFFSET * bool(suffix)) for s in _BYTE_SYMBOLS
        }
        alphabet = {symbol: vocabulary[symbol] for symbol in _BYTE_SYMBOLS}
        alphabet |= {
            final: vocabulary[symbol + suffix] for symbol, final in self._final.items()
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = ((vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs)
        self._encoder = BacktrackingEncoder(alphabet, merges)
        self._word_ids = WordCache()

        self._joins_with_spaces = spec["decoder"] is None
        self._table = self._decoding_table(vocabulary)
        self.token_bytes = pc.binary_length(self._table).to_numpy()
        self.is_lossless = (
            not (spec["normalizer"] or suffix or self._joins_with_spaces)
            and spec["pre_tokenizer"]["type"] == "ByteLevel"
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and per-text offsets. Null text is treated as empty."""
        words, word_offsets = _split_words(texts)
        word_dict = words.dictionary_encode()
        encoded_words = self._word_ids.look_up(word_dict.dictionary, self._encode_word)
        id_bytes, byte_offsets = to_byte_buffer(encoded_words.take(word_dict.indices))
        return id_bytes.view(np.int32), byte_offsets[word_offsets] // 4

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each id sequence delimited by ``offsets``, skipping out-of-vocabulary ids."""
        empty_id = len(self._table) - 1
        lookup_ids = np.where((ids < 0) | (ids > empty_id), empty_id, ids)
        data, byte_offsets = to_byte_buffer(self._table.take(lookup_ids))
        text_bytes = to_binary_array(data, byte_offsets[offsets])
        if self._joins_with_spaces:
            return pc.binary_replace_slice(text_bytes, -1, len(data), b"").cast(
                pa.string()
            )
        return pa.array(
            [text.decode(errors="replace") for text in text_bytes.to_pylist()],
            pa.string(),
        )

    def _pieces(self, text: str) -> list[str]:
        return [pre_token for pre_token, _ in self._split(self._normalise(text))]

    def _encode_word(self, word: str) -> bytes:
        ids = []
        for part in self._around_added(word):
            if part in self._added:
                ids.append(self._added[part])
                continue
            for pre_token in self._pieces(part):
                ids += self._encoder.encode(pre_token[:-1] + self._final[pre_token[-1]])
        return array("i", ids).tobytes()

    def _decoding_table(self, vocabulary: dict[str, int]) -> pa.Array:
        """Build an id-to-bytes lookup table in one buffer, ending with an empty sentinel entry."""
        id_to_token = {
            token_id: token for token, token_id in (vocabulary | self._added).items()
        }
        symbol_to_byte = {symbol: byte for byte, symbol in enumerate(_BYTE_SYMBOLS)}
        entries = [b""] * (max(id_to_token) + 2)
        for token_id, token in id_to_token.items():
            if self._joins_with_spaces:
                entries[token_id] = token.encode() + b" "
            elif all(symbol in symbol_to_byte for symbol in token):
                entries[token_id] = bytes(symbol_to_byte[symbol] for symbol in token)
            else:
                entries[token_id] = token.encode()
        return pa.array(entries, pa.large_binary())

    def _require_split_after_words(self) -> None:
        words = _split_words(pa.array([_SPLIT_PROBE]))[0].to_pylist()
        if self._pieces(_SPLIT_PROBE) != [
            pre_token for word in words for pre_token in self._pieces(word)
        ]:
            raise ValueError("The tokenizer must end a piece wherever a word ends")


def _require_plain_bpe(spec: dict) -> None:
    model = spec["model"]
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip") + ("normalized",) * bool(
        spec["normalizer"]
    )
    unsupported = {name for name in model_options if model.get(name)}
    unsupported |= {
        name for token in spec["added_tokens"] for name in token_options if token[name]
    }
    if any(
        re.search(rf"[\s{_PUNCTUATION}]", token["content"])
        for token in spec["added_tokens"]
    ):
        unsupported.add("added tokens with white space or punctuation")
    if model.get("type") != "BPE" or "ByteLevel" not in json.dumps(
        spec["pre_tokenizer"]
    ):
        unsupported.add("a model other than byte-level BPE")
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        unsupported.add(f"decoder {spec['decoder']['type']}")
    if unsupported:
        raise ValueError(f"The tokenizer uses {', '.join(sorted(unsupported))}")


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of words, each with its leading whitespace, and per-text offsets.

    Punctuation after a letter starts a new word. Pre-tokens never cross these boundaries, so
    each distinct word needs to be encoded only once.
    """
    data, offsets = to_byte_buffer(texts)
    is_space = _IS_SPACE[data]
    space_starts = np.flatnonzero(is_space[1:] > is_space[:-1]) + 1
    punctuation_positions = np.flatnonzero(_IS_PUNCTUATION[data])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_starts[~_MAY_BE_SPACE[data[space_starts - 2]]]] = True
    is_boundary[punctuation_positions[_IS_LETTER[data[punctuation_positions - 1]]]] = (
        True
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )
