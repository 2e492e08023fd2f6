"""Linear-time byte-pair encoding of a pre-token, without applying merges one by one.

Two tokens are compatible if BPE encodes their concatenated text as those same two tokens. The BPE
tokenization of a pre-token is the only one in which all adjacent tokens are compatible (van
Antwerpen and Neubeck, 2024; Berglund and van der Merwe, 2023). The encoder finds it by trying the
longest Aho-Corasick match at each position, then shorter ones, and backtracking when none is
compatible. Each position is reached at most once, so the cost is linear in the input length.
"""

import math
from collections.abc import Iterable, Mapping
from functools import lru_cache

import ahocorasick

PAIR_TABLE_SIZE = 2**18
_NO_TOKEN = -1


class _MergeTable:
    """Tracks the rank of each registered merge and the pair that forms each merged token."""

    def __init__(self, symbol_tokens: Iterable[int]):
        self._rank = dict.fromkeys(symbol_tokens, _NO_TOKEN)
        self._parts: dict[int, tuple[int, int]] = {}
        self._pair_rank: dict[tuple[int, int], int] = {}

    def add(self, left: int, right: int, merged: int) -> None:
        """Register a merge with the next rank."""
        pair, rank = (left, right), len(self._parts)
        if left not in self._rank or right not in self._rank or merged in self._rank:
            raise ValueError(
                f"Merge {rank} does not make a new token of two earlier ones"
            )
        self._rank[merged] = self._pair_rank[pair] = rank
        self._parts[merged] = pair

    def keeps_apart(self, left: int, right: int) -> bool:
        """Return True if no merge crosses the boundary between two tokens.

        Undoing their merges in reverse order yields every pair adjacent at the boundary and the
        rank at which it stops being adjacent. For merges of equal rank, the left one applies first.
        """
        rank = self._rank
        parts = self._parts
        pair_rank = self._pair_rank
        rank_limit = math.inf
        while pair_rank.get((left, right), rank_limit) >= rank_limit:
            if rank[left] > rank[right]:
                rank_limit, left = rank[left], parts[left][1]
            elif rank[right] != _NO_TOKEN:
                rank_limit = rank[right] + 1
                right = parts[right][0]
            else:
                return True
        return False


class BacktrackingEncoder:
    """Encodes symbol strings using a symbol-to-token mapping and merges in priority order.

    Each merge is ``(left, right, merged)`` and must combine existing tokens into a new one.
    """

    def __init__(
        self, alphabet: Mapping[str, int], merges: Iterable[tuple[int, int, int]]
    ):
        token_to_symbols = {token: symbol for symbol, token in alphabet.items()}
        merge_table = _MergeTable(token_to_symbols)
        for left, right, merged in merges:
            # A token is unreachable if BPE would not produce it from the token's own text.
            if (
                left in token_to_symbols
                and right in token_to_symbols
                and merge_table.keeps_apart(left, right)
            ):
                token_to_symbols[merged] = (
                    token_to_symbols[left] + token_to_symbols[right]
                )
            merge_table.add(left, right, merged)

        self._automaton = ahocorasick.Automaton()
        for token, symbols in token_to_symbols.items():
            self._automaton.add_word(symbols, (token, len(symbols) - 1))
        self._automaton.make_automaton()
        self._length = {
            token: len(symbols) for token, symbols in token_to_symbols.items()
        }
        self._shorter = _find_longest_prefixes(token_to_symbols)
        # A full compatibility table would have billions of entries, so cache pairs on demand.
        self._compatible = lru_cache(PAIR_TABLE_SIZE)(merge_table.keeps_apart)

    def encode(self, symbols: str) -> list[int]:
        """Return the token ids for a non-empty string of symbols."""
        lengths = self._length
        prefixes = self._shorter
        is_compatible = self._compatible
        longest_matches = {
            end - offset: token
            for end, (token, offset) in self._automaton.iter(symbols)
        }
        tokens, position, token = [], 0, longest_matches[0]
        while True:
            if not tokens or is_compatible(tokens[-1], token):
                tokens.append(token)
                position += lengths[token]
                if position == len(symbols):
                    return tokens
                token = longest_matches[position]
            else:
                while prefixes[token] == _NO_TOKEN:
                    token = tokens.pop()
                    position -= lengths[token]
                token = prefixes[token]


def _find_longest_prefixes(token_to_symbols: Mapping[int, str]) -> dict[int, int]:
    """Map each token to the longest token that is a proper prefix of it, or to ``_NO_TOKEN``."""
    vocabulary = {symbols: token for token, symbols in token_to_symbols.items()} | {
        "": _NO_TOKEN
    }
    longest_prefixes = {}
    for token, symbols in token_to_symbols.items():
        prefixes = (symbols[:size] for size in reversed(range(len(symbols))))
        longest_prefixes[token] = next(
            vocabulary[prefix] for prefix in prefixes if prefix in vocabulary
        )
    return longest_prefixes
