"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE produces.

The construction follows Berglund, Martens and van der Merwe (CIAA 2024). It starts from a single
state with an arc for every symbol, and applies one gadget per merge ``left + right -> merged``:

* every state with a ``left`` arc gets a ``merged`` arc to the target of the ``right`` arcs;
* ``left`` arcs are redirected to a new copy of their target that has no ``right`` arc.

All arcs with the same label share a target state, so the transition table stores only that target
and each state's forbidden labels (those with no outgoing arc). If a label is forbidden in a state,
so is every token that later merges derive from it. Labels are indexed so that these tokens form a
contiguous interval, which keeps the table size in the megabytes.
"""

from __future__ import annotations

from array import array
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from windrow.llm.arrays import lengths_to_offsets, concat_ranges

Merge = tuple[int, int, int]

_START_STATE = 0
_TRIE_ROOT = 0
_NO_TOKEN = -1


@dataclass(frozen=True)
class TokenAutomaton:
    """The DFA's transition table, and a trie that maps symbol sequences to tokens.

    Attributes:
        target: The target state of each token's arcs.
        number: The label index of each token.
        closed: Sorted bounds of the forbidden label intervals, as ``state * width + number``.
        trie_arcs: Sorted trie arcs, as ``node * width + symbol``. Arc ``i`` leads to node ``i + 1``.
        trie_token: The token at each trie node, or ``_NO_TOKEN`` if there is none.
    """

    target: np.ndarray
    number: np.ndarray
    closed: np.ndarray
    trie_arcs: np.ndarray
    trie_token: np.ndarray

    @property
    def width(self) -> int:
        """The stride of the flattened tables: the vocabulary size plus one."""
        return len(self.target) + 1

    def has_arc(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return whether each state has an arc for its token. Tokens must be in the trie."""
        keys = (states * self.width + self.number[tokens]).astype(self.closed.dtype)
        return np.searchsorted(self.closed, keys, side="right") % 2 == 0

    def accepts(self, tokens: Sequence[int]) -> bool:
        """Return whether ``tokens`` is the canonical BPE encoding of the word it decodes to."""
        tokens = np.asarray(tokens, np.int64)
        states = np.append(_START_STATE, self.target[tokens])[:-1]
        return bool(
            (np.isin(tokens, self.trie_token) & self.has_arc(states, tokens)).all()
        )

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray, chunk_size: int = 256
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words concatenated in ``symbols``, returning flat tokens and word offsets.

        Words are split into chunks of at most ``chunk_size`` symbols, which are encoded in one
        vectorized pass. If no arc connects two adjacent chunks, a growing window of tokens around
        the boundary is re-encoded. Each word has exactly one accepted tokenization, so the result
        does not depend on ``chunk_size``.
        """
        chunk_counts = -(-np.diff(offsets) // chunk_size)
        chunk_offsets = np.append(
            np.repeat(offsets[:-1], chunk_counts)
            + chunk_size * concat_ranges(0, chunk_counts),
            len(symbols),
        )
        starts = chunk_offsets[:-1]
        stops = chunk_offsets[1:]
        radius = 1
        token_ending_at = np.empty(len(symbols), np.int64)
        while len(starts):
            positions = concat_ranges(starts, stops - starts)
            token_ending_at[positions] = self._walk(
                symbols[positions], lengths_to_offsets(stops - starts)
            )
            if chunk_counts.max() == 1:
                break
            starts, stops = self._around_breaks(
                token_ending_at, offsets, radius := 2 * radius
            )
        is_token_end = token_ending_at != _NO_TOKEN
        return token_ending_at[is_token_end], lengths_to_offsets(is_token_end)[offsets]

    def _around_breaks(
        self, token_ending_at: np.ndarray, offsets: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the spans within ``radius`` tokens of a missing arc, split at word boundaries."""
        token_offsets = np.append(0, np.flatnonzero(token_ending_at != _NO_TOKEN) + 1)
        tokens = token_ending_at[token_offsets[1:] - 1]
        same_word = ~np.isin(token_offsets[1:-1], offsets)
        is_invalid = same_word & ~self.has_arc(self.target[tokens[:-1]], tokens[1:])
        invalid_cumsum = np.pad(lengths_to_offsets(is_invalid), radius, mode="edge")
        in_window = invalid_cumsum[2 * radius :] > invalid_cumsum[: -2 * radius]
        same_span = np.pad(in_window[:-1] & in_window[1:] & same_word, 1)
        return (
            token_offsets[:-1][in_window & ~same_span[:-1]],
            token_offsets[1:][in_window & ~same_span[1:]],
        )

    def _walk(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the token ending at each position, or ``_NO_TOKEN``. Words must be non-empty.

        A *run* is a partial match: a DFA state and the label prefix read since that state. Every
        prefix of a word has exactly one accepted tokenization, so at each position exactly one run
        completes an arc, and a new run starts from that arc's target. The path is then recovered by
        backtracking from the end of the word.
        """
        last_token, last_start = np.empty((2, len(symbols)), np.int64)
        ends = offsets[1:] - 1
        is_word_end = np.zeros(len(symbols), bool)
        is_word_end[ends] = True

        pos = start = offsets[:-1]
        state = np.full(len(pos), _START_STATE)
        node = np.full(len(pos), _TRIE_ROOT)
        while len(pos):
            arc_key = node * self.width + symbols[pos]
            node = np.searchsorted(self.trie_arcs, arc_key, side="right")
            in_trie = self.trie_arcs[node - 1] == arc_key
            token = self.trie_token[node]
            matched = np.flatnonzero(in_trie & (token != _NO_TOKEN))
            matched = matched[self.has_arc(state[matched], token[matched])]
            last_token[pos[matched]], last_start[pos[matched]] = (
                token[matched],
                start[matched],
            )

            active = np.flatnonzero(in_trie & ~is_word_end[pos])
            spawned = matched[~is_word_end[pos[matched]]]
            start = np.concatenate([start[active], pos[spawned] + 1])
            state = np.concatenate([state[active], self.target[token[spawned]]])
            node = np.concatenate([node[active], np.full(len(spawned), _TRIE_ROOT)])
            pos = np.concatenate([pos[active], pos[spawned]]) + 1

        is_token_end = is_word_end.copy()
        while len(ends):
            prev_ends = last_start[ends] - 1
            ends = prev_ends[~is_word_end[prev_ends]]
            is_token_end[ends] = True
        return np.where(is_token_end, last_token, _NO_TOKEN)


def compile_merges(
    vocab_size: int, symbols: Sequence[int], merges: Sequence[Merge]
) -> TokenAutomaton:
    """Build the automaton for token ids below ``vocab_size`` from merges sorted by rank.

    Each merge ``(left, right, merged)`` must create a new token from symbols or earlier tokens.
    """
    token_symbols = {symbol: (symbol,) for symbol in symbols}
    for left, right, merged in merges:
        if (
            left not in token_symbols
            or right not in token_symbols
            or merged in token_symbols
        ):
            raise ValueError(
                f"the merge that makes token {merged} is out of order or repeated"
            )
        token_symbols[merged] = token_symbols[left] + token_symbols[right]

    # A token's interval covers the token and its descendants, with the earliest merges at the end.
    subtree_size = [1] * vocab_size
    for left, _, merged in reversed(merges):
        subtree_size[left] += subtree_size[merged]
    label_index = [0] * vocab_size
    free_end = [0] * vocab_size
    next_index = 0
    for symbol in symbols:
        label_index[symbol], next_index = next_index, next_index + subtree_size[symbol]
        free_end[symbol] = next_index

    # Map each arc label to the sorted bounds of the intervals forbidden in its target state.
    forbidden = dict.fromkeys(symbols, array("i"))
    for left, right, merged in merges:
        interval = array("i", (label_index[right], free_end[right]))
        free_end[merged] = free_end[left]
        label_index[merged] = free_end[left] = free_end[left] - subtree_size[merged]
        if left in forbidden and right in forbidden:
            insert_at = bisect_right(forbidden[left], label_index[right])
            if insert_at % 2 == 0:
                forbidden[merged] = forbidden[right]
                forbidden[left] = (
                    forbidden[left][:insert_at] + interval + forbidden[left][insert_at:]
                )

    target, forbidden_bounds = _build_transition_table(vocab_size, forbidden)
    trie = _build_trie(
        vocab_size + 1, {token_symbols[token]: token for token in forbidden}
    )
    return TokenAutomaton(target, np.array(label_index), forbidden_bounds, *trie)


def _build_transition_table(
    vocab_size: int, forbidden: dict[int, array]
) -> tuple[np.ndarray, np.ndarray]:
    """Build the transition table over reachable states, deduplicating those with identical arcs."""
    state_ids = {b"": _START_STATE}
    target = np.zeros(vocab_size, np.int64)
    for token, bounds in forbidden.items():
        target[token] = state_ids.setdefault(bounds.tobytes(), len(state_ids))
    dtype = np.min_scalar_type(len(state_ids) * (vocab_size + 1))
    rows = [
        np.frombuffer(row, np.intc).astype(dtype) + state * (vocab_size + 1)
        for row, state in state_ids.items()
    ]
    return target, np.concatenate(rows)


def _build_trie(
    width: int, tokens: dict[tuple[int, ...], int]
) -> tuple[np.ndarray, np.ndarray]:
    """Build the trie, numbering nodes breadth-first so that their incoming arcs are sorted."""
    prefixes = {
        symbols[:length] for symbols in tokens for length in range(len(symbols) + 1)
    }
    node_ids = {
        prefix: i
        for i, prefix in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
    }
    arcs = [node_ids[prefix[:-1]] * width + prefix[-1] for prefix in node_ids if prefix]
    return np.array(arcs), np.array(
        [tokens.get(prefix, _NO_TOKEN) for prefix in node_ids]
    )
