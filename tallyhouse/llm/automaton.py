"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE can produce.

See Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024). It starts as
one state with a self-loop for every base symbol. Each merge `(left, right)` then adds a gadget:

- every path `left right` gains a parallel transition on the merged token, to the same state;
- `left` is redirected to a copy of its old target state that has no transition on `right`.

Every word matches exactly one path, whose transitions are the word's tokens.

A dense transition table would have an entry for every pair of tokens. Two properties reduce it to a
few megabytes. First, all transitions on a token lead to the same state. Second, if each token's
column is followed by those of its descendants (tokens formed by appending to it), latest first,
then the transitions a gadget blocks, directly and through later merges, form one contiguous range
of columns. A state is therefore stored as a sorted list of blocked ranges.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Sequence

# The ids of the left, right and merged tokens.
Merge = tuple[int, int, int]

# Blocked range boundaries. A column has a transition if an even number of them are at or below it.
State = array

NO_TOKEN = -1


class TokenAutomaton:
    """Tokenizes words, given as base symbol ids, using only table lookups."""

    def __init__(self, symbols: Iterable[int], merges: Sequence[Merge]):
        """Compile `merges` in rank order. Each must create a new token from existing ones."""
        symbols = list(symbols)
        expansions = _expand_tokens_to_symbols(symbols, merges)
        self._width = max(expansions) + 1
        self._columns, blocked_widths = _assign_token_columns(
            symbols, merges, self._width
        )
        self._start: State = array("I")
        self._targets = dict.fromkeys(symbols, self._start)
        for merge, blocked_width in zip(merges, blocked_widths):
            self._add_gadget(merge, blocked_width)
        self._index_labels({token: expansions[token] for token in self._targets})

    def accepts(self, tokens: Iterable[int]) -> bool:
        """Return whether `tokens` is the BPE tokenization of the word they represent."""
        state = self._start
        for token in tokens:
            if not self._has_arc(state, token):
                return False
            state = self._targets[token]
        return True

    def path(self, word: Sequence[int]) -> list[int]:
        """Return the tokens on the unique path that matches `word`.

        Transitions are tried longest match first. No two paths reach the same position in a word,
        so backtracking never revisits a dead end and the running time is linear in word length.
        """
        columns = self._columns
        targets = self._targets
        fallbacks = self._shorter
        tokens, state, position = [], self._start, 0
        while position < len(word):
            token = self._longest_label(word, position)
            while token == NO_TOKEN or bisect_right(state, columns[token]) & 1:
                if token == NO_TOKEN:
                    token = tokens.pop()
                    position -= self._lengths[token]
                    state = targets[tokens[-1]] if tokens else self._start
                token = fallbacks[token]
            tokens.append(token)
            position += self._lengths[token]
            state = targets[token]
        return tokens

    def _has_arc(self, state: State, token: int) -> bool:
        return (
            token in self._targets and not bisect_right(state, self._columns[token]) & 1
        )

    def _add_gadget(self, merge: Merge, blocked_width: int) -> None:
        left, right, merged = merge
        if left in self._targets and self._has_arc(self._targets[left], right):
            start = self._columns[right]
            self._targets[merged] = self._targets[right]
            self._targets[left] = _remove_transitions(
                self._targets[left], start, start + blocked_width
            )

    def _index_labels(self, expansions: dict[int, tuple[int, ...]]) -> None:
        """Build a trie of transition labels. A node that completes a token uses that token's id."""
        nodes = {expansion: token for token, expansion in expansions.items()}
        self._steps: dict[int, int] = {}
        self._shorter = [NO_TOKEN] * self._width
        self._lengths = [0] * self._width
        for token, expansion in expansions.items():
            self._lengths[token], node = len(expansion), expansion[0]
            for length in range(2, len(expansion) + 1):
                if node < self._width:
                    self._shorter[token] = node
                child = nodes.setdefault(expansion[:length], self._width + len(nodes))
                self._steps[node * self._width + expansion[length - 1]] = child
                node = child

    def _longest_label(self, word: Sequence[int], start: int) -> int:
        get_child, width = self._steps.get, self._width
        token = node = word[start]
        for position in range(start + 1, len(word)):
            node = get_child(node * width + word[position])
            if node is None:
                break
            if node < width:
                token = node
        return token


def _expand_tokens_to_symbols(
    symbols: Sequence[int], merges: Sequence[Merge]
) -> dict[int, tuple[int, ...]]:
    expansions = {symbol: (symbol,) for symbol in symbols}
    for rank, (left, right, merged) in enumerate(merges):
        if left not in expansions or right not in expansions or merged in expansions:
            raise ValueError(
                f"Merge {rank} does not make a new token from earlier ones."
            )
        expansions[merged] = expansions[left] + expansions[right]
    return expansions


def _assign_token_columns(
    symbols: Sequence[int], merges: Sequence[Merge], width: int
) -> tuple[list[int], list[int]]:
    """Return each token's column and the width of the column range that each merge blocks.

    A blocked range starts at the column of the merge's right token. Merges are processed in
    reverse, so `subtree_sizes` counts a token and its descendants from later merges.
    """
    subtree_sizes = [1] * width
    columns = [0] * width
    blocked_widths = []
    for left, right, merged in reversed(merges):
        columns[merged] = subtree_sizes[left]
        subtree_sizes[left] += subtree_sizes[merged]
        blocked_widths.append(subtree_sizes[right])
    next_column = 0
    for symbol in symbols:
        columns[symbol] = next_column
        next_column += subtree_sizes[symbol]
    for left, _, merged in merges:
        columns[merged] += columns[left]
    return columns, blocked_widths[::-1]


def _remove_transitions(state: State, start: int, end: int) -> State:
    """Return a copy of `state` with no transitions in the column range `[start, end)`."""
    start_index = bisect_left(state, start)
    end_index = bisect_right(state, end)
    bounds = [
        bound
        for bound, index in ((start, start_index), (end, end_index))
        if index % 2 == 0
    ]
    return state[:start_index] + array("I", bounds) + state[end_index:]
