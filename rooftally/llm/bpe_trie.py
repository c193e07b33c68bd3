"""Batch byte-pair encoding of words by depth-first traversal of a trie.

A token sequence is the BPE encoding of its text if and only if each adjacent pair is the encoding of its own text
(Berglund and van der Merwe, 2023). A prefix's encoding is therefore determined by its *last token*: the unique token
that ends there and is compatible with the last token of the preceding prefix. The traversal finds that token once
per trie node and reuses it for every word in the subtree.
"""

from collections.abc import Iterable
from typing import NamedTuple

# Byte-level vocabularies map these bytes to themselves and all others to code points starting at 256.
_PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
_NON_PRINTABLE_BYTES = [code for code in range(256) if code not in _PRINTABLE_BYTES]
_TO_LATIN_1 = {256 + index: code for index, code in enumerate(_NON_PRINTABLE_BYTES)}
_FROM_LATIN_1 = [
    256 + _NON_PRINTABLE_BYTES.index(code) if code in _NON_PRINTABLE_BYTES else code
    for code in range(256)
]

_WORD_END = 256
_NO_TOKEN = -1
_NO_MERGE_RANK = 1 << 30


def token_to_bytes(token: str) -> bytes:
    """Convert a byte-level vocabulary string to raw bytes."""
    return token.translate(_TO_LATIN_1).encode("latin-1")


def token_spelling(data: bytes) -> str:
    """Convert raw bytes to their byte-level vocabulary string."""
    return data.decode("latin-1").translate(_FROM_LATIN_1)


class Merges(NamedTuple):
    """Lookup tables for a BPE model. Tokens use one character per byte, offset by 256 for a word's last byte."""

    tokens: dict[str, int]
    prefixes: set[str]
    ranks: dict[tuple[int, int], int]
    origins: dict[int, tuple[int, int, int]]
    marks_word_end: bool

    @staticmethod
    def of(model: dict) -> "Merges":
        """Parse a tokenizer file's ``model`` section. ``origins`` maps a merged token to (rank, left id, right id)."""
        if model["type"] != "BPE" or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ):
            raise ValueError("only plain byte-level BPE models are supported")
        suffix = model.get("end_of_word_suffix")
        vocabulary = model["vocab"]
        tokens = {}
        for token, token_id in vocabulary.items():
            token_str = token.translate(_TO_LATIN_1)
            if suffix and token.endswith(suffix) and token != suffix:
                token_str = token_str[: -len(suffix) - 1] + chr(
                    ord(token_str[-len(suffix) - 1]) + _WORD_END
                )
            tokens[token_str] = token_id
        if not all(chr(code) in tokens for code in range(512 if suffix else 256)):
            raise ValueError("the vocabulary must have a token for every byte")

        ranks = {}
        origins = {
            token_id: (-1, _NO_TOKEN, _NO_TOKEN)
            for token_str, token_id in tokens.items()
            if len(token_str) == 1
        }
        for rank, merge in enumerate(model["merges"]):
            left_token, right_token = (
                merge.split(" ") if isinstance(merge, str) else merge
            )
            left_id = vocabulary[left_token]
            right_id = vocabulary[right_token]
            merged_id = vocabulary[left_token + right_token]
            if (
                merged_id in origins
                or left_id not in origins
                or right_id not in origins
            ):
                raise ValueError(
                    "every merge must make a new token out of earlier ones"
                )
            ranks[left_id, right_id], origins[merged_id] = rank, (
                rank,
                left_id,
                right_id,
            )
        prefixes = {
            token_str[:stop]
            for token_str in tokens
            for stop in range(1, len(token_str) + 1)
        }
        return Merges(tokens, prefixes, ranks, origins, bool(suffix))


class _Tail(NamedTuple):
    """Automaton state: the text's longest suffix that is a token prefix, the tokens ending there, and transitions."""

    spelling: str
    endings: list[tuple[int, int, dict[int, bool]]]
    successors: dict[int, "_Tail"]


class TrieEncoder:
    """Trie-based BPE word encoder. Its caches are bounded by the vocabulary size and ``max_pairs``."""

    def __init__(self, merges: Merges, max_pairs: int = 500_000) -> None:
        self._merges, self._max_pairs = merges, max_pairs
        self._forget()

    def encode(self, words: Iterable[bytes]) -> dict[bytes, tuple[int, ...]]:
        """Return the token ids of each word. Words must be non-empty."""
        if self._pairs > self._max_pairs:
            self._forget()
        encodings = {}
        # The encoding of each prefix of the current path, as a linked list of (last token, preceding encoding).
        path = [(_NO_TOKEN, None)]
        stack = [(iter(_build_trie(words).items()), self._tails[""])]
        while stack:
            children, parent_state = stack[-1]
            for symbol, child in children:
                state = parent_state.successors.get(symbol) or self._extend(
                    parent_state, symbol
                )
                for token_id, length, compatibility_cache in state.endings:
                    prefix_encoding = path[-length]
                    is_compatible = compatibility_cache.get(prefix_encoding[0])
                    if is_compatible is None:
                        is_compatible = compatibility_cache[prefix_encoding[0]] = (
                            self._stay_apart(
                                prefix_encoding[0], token_id, _NO_MERGE_RANK
                            )
                        )
                    if is_compatible:
                        break
                if symbol < _WORD_END:
                    path.append((token_id, prefix_encoding))
                    stack.append((iter(child.items()), state))
                    break
                token_ids = [token_id]
                while prefix_encoding[1]:
                    token_id, prefix_encoding = prefix_encoding
                    token_ids.append(token_id)
                encodings[child] = tuple(token_ids[::-1])
            else:
                stack.pop()
                path.pop()
        return encodings

    def _forget(self) -> None:
        self._tails = {"": _Tail("", [], {})}
        self._may_follow: dict[int, dict[int, bool]] = {}
        self._pairs = 0

    def _extend(self, state: _Tail, symbol: int) -> _Tail:
        suffix = state.spelling + chr(
            symbol if self._merges.marks_word_end else symbol % _WORD_END
        )
        while suffix not in self._merges.prefixes:
            suffix = suffix[1:]
        if suffix not in self._tails:
            candidates = (
                (self._merges.tokens.get(suffix[-length:]), length)
                for length in range(len(suffix), 0, -1)
            )
            suffix_tokens = [
                (
                    token_id,
                    length,
                    self._may_follow.setdefault(token_id, {_NO_TOKEN: True}),
                )
                for token_id, length in candidates
                if self._is_own_encoding(token_id)
            ]
            self._tails[suffix] = _Tail(suffix, suffix_tokens, {})
        state.successors[symbol] = self._tails[suffix]
        return self._tails[suffix]

    def _is_own_encoding(self, token_id: int | None) -> bool:
        if token_id not in self._merges.origins:
            return False
        rank, left_id, right_id = self._merges.origins[token_id]
        if rank < 0 or token_id in self._may_follow:
            return True
        return (
            self._stay_apart(left_id, right_id, rank)
            and self._is_own_encoding(left_id)
            and self._is_own_encoding(right_id)
        )

    def _stay_apart(self, left_id: int, right_id: int, rank_limit: int) -> bool:
        """Return True if no merge with a rank below ``rank_limit`` crosses the boundary between two tokens.

        Their merges are undone in reverse order. Every pair that was adjacent at the boundary must rank too late to
        merge before either side is merged into a larger token. On equal ranks, the leftmost merge applies first.
        """
        self._pairs += 1
        ranks = self._merges.ranks
        origins = self._merges.origins
        while ranks.get((left_id, right_id), _NO_MERGE_RANK) >= rank_limit:
            (left_rank, _, left_suffix_id), (right_rank, right_prefix_id, _) = (
                origins[left_id],
                origins[right_id],
            )
            if left_rank > right_rank:
                left_id, rank_limit = left_suffix_id, left_rank
            elif right_rank >= 0:
                right_id = right_prefix_id
                rank_limit = right_rank + 1
            else:
                return True
        return False


def _build_trie(words: Iterable[bytes]) -> dict:
    """Build a trie of nested dicts keyed by byte. A word's last byte, offset by 256, maps to the word itself."""
    root: dict = {}
    for word in words:
        node = root
        for symbol in word[:-1]:
            node = node.get(symbol) or node.setdefault(symbol, {})
        node[word[-1] + _WORD_END] = word
    return root
