import hashlib
import json
import struct
import time
from functools import cache
from itertools import pairwise, product
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from boroscope.llm import bpe, queries
from boroscope.llm.backtracking import BacktrackingEncoder
from boroscope.llm.codec import Codec
from boroscope.llm.word_cache import WordCache
from tests.llm.corpus import CONFLICTING_COLUMNS, ODD_TEXTS, documents
from tests.rows import collect_sorted_tuples

TOKENIZERS = [queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER]
FRAGMENTS = [*" \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u205f\u3000.,!?'<|\u0301ΣİaZ7é😀"]
FRAGMENTS += [
    "'s",
    "'ll",
    "the",
    "</w>",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "\n\n",
    "  ",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join)


@cache
def load_codec_and_reference(name):
    path = bpe.resolve_tokenizer_path(name)
    return Codec(Path(path).read_text(encoding="utf-8")), Tokenizer.from_file(path)


def reference_round_trip(name, text):
    tokenizer = load_codec_and_reference(name)[1]
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_encoder_matches_naive_bpe(seed):
    rng, vocab, merges = Random(seed), ["a", "b"], []
    while len(merges) < 14:
        left, right = rng.choices(
            range(len(vocab)), [1 / len(s) ** 2 for s in vocab], k=2
        )
        if vocab[left] + vocab[right] not in vocab:
            merges.append((left, right, len(vocab)))
            vocab.append(vocab[left] + vocab[right])
    merged_by_pair = {(left, right): merged for left, right, merged in merges}

    def apply_merges(tokens):
        pairs = enumerate(pairwise(tokens))
        candidates = [
            (merged_by_pair[pair], pos) for pos, pair in pairs if pair in merged_by_pair
        ]
        if not candidates:
            return tokens
        merged, pos = min(candidates)
        return apply_merges([*tokens[:pos], merged, *tokens[pos + 2 :]])

    encoder = BacktrackingEncoder({"a": 0, "b": 1}, merges)
    for tokens in (
        tokens for size in range(1, 11) for tokens in product((0, 1), repeat=size)
    ):
        assert encoder.encode("".join("ab"[token] for token in tokens)) == apply_merges(
            list(tokens)
        )


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXTS, min_size=1))
def test_codec_matches_reference_tokenizer(name, texts):
    codec = load_codec_and_reference(name)[0]
    ids, offsets = codec.encode(pa.array(texts))
    actual = zip(np.split(ids, offsets[1:-1]), codec.decode(ids, offsets).to_pylist())
    assert [(row_ids.tolist(), text) for row_ids, text in actual] == [
        reference_round_trip(name, t) for t in texts
    ]


def test_word_cache_handles_overflow_and_hash_collisions(monkeypatch):
    cache, rng = WordCache(max_bytes=2_000), Random(0)
    for batch in range(40):
        if batch == 20:
            colliding_hashes = np.arange(50, dtype=np.uint64) % 3
            monkeypatch.setattr(
                "boroscope.llm.spans.Texts.hashes", lambda *_: colliding_hashes
            )
        words = [str(n) for n in rng.sample(range(200), 50)]
        assert (
            cache.look_up(pa.array(words), str.encode).cast("string").to_pylist()
            == words
        )


def test_long_word_encodes_in_linear_time():
    codec = load_codec_and_reference(queries.WORD_TOKENIZER)[0]
    rng = Random(0)

    def time_encoding(length):
        word = "".join(rng.choices("aehnt", k=length))
        start = time.process_time()
        codec.encode(pa.array([word]))
        return time.process_time() - start

    assert time_encoding(400_000) < 60 * time_encoding(20_000)


@pytest.mark.parametrize("name", TOKENIZERS)
def test_edge_case_rows_round_trip(spark, name):
    rows = [*enumerate(ODD_TEXTS), (3, "one"), (None, "no id")]
    path = bpe.resolve_tokenizer_path(name)
    docs = documents(spark, rows, token_ids=1, **CONFLICTING_COLUMNS)
    decoded = bpe.decode(bpe.encode(docs, path), path)
    assert collect_sorted_tuples(
        decoded.drop("token_ids", "decoded")
    ) == collect_sorted_tuples(docs.drop("token_ids"))
    for text, *actual in collect_sorted_tuples(decoded, "text", "token_ids", "decoded"):
        assert tuple(actual) == reference_round_trip(name, text)
        assert name == queries.WORD_TOKENIZER or actual[1] == (text or "")


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    id_lists = [None, [], [64, None, -5, 999_999, 65], [127]]
    encoded = spark.createDataFrame(enumerate(id_lists), "n int, token_ids array<int>")
    decoded = bpe.decode(
        encoded, bpe.resolve_tokenizer_path(queries.BYTE_TOKENIZER), keep=["n"]
    )
    assert collect_sorted_tuples(decoded) == list(enumerate(["", "", "ab", "\ufffd"]))


def test_rejects_unsupported_tokenizer_config():
    spec = json.loads(load_codec_and_reference(queries.BYTE_TOKENIZER)[1].to_str())
    with pytest.raises(ValueError, match="uses dropout"):
        Codec(json.dumps(spec | {"model": spec["model"] | {"dropout": 0.1}}))
    with pytest.raises(ValueError, match="must end a piece"):
        Codec(
            json.dumps(
                spec | {"pre_tokenizer": spec["pre_tokenizer"] | {"use_regex": False}}
            )
        )


def test_sample_corpus_digests_match_reference(spark, sample_corpus):
    data_dir, texts = sample_corpus
    expected = []
    for doc_id, text in texts.items():
        ids, decoded = reference_round_trip(queries.WORD_TOKENIZER, text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), decoded.encode()
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(b).hexdigest() for b in payloads))
        )
    assert collect_sorted_tuples(queries.token_round_trip(spark, data_dir)) == expected


def test_empty_input(spark):
    path = bpe.resolve_tokenizer_path(queries.WORD_TOKENIZER)
    assert bpe.encode_and_decode(documents(spark, []), path).count() == 0
