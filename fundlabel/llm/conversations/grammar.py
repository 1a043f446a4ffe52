"""Re-Pair compression (Larsson and Moffat, 1999) of many sequences into one shared grammar, for use on executors."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from heapq import heappop, heappush
from itertools import batched, pairwise

_BOUNDARY = -1


@dataclass
class Grammar:
    """A binary grammar. Symbols below ``n_terminals`` are terminals; the rest expand to a pair of earlier symbols."""

    n_terminals: int
    rules: list[tuple[int, int]] = field(default_factory=list)

    def add_rule(self, left: int, right: int) -> int:
        self.rules.append((left, right))
        return self.n_terminals + len(self.rules) - 1

    def add_sequence(self, symbols: Sequence[int]) -> int:
        """Add a balanced tree of rules that expands to the non-empty sequence ``symbols``, and return its root."""
        while len(symbols) > 1:
            symbols = [
                self.add_rule(*pair) if len(pair) == 2 else pair[0]
                for pair in batched(symbols, 2)
            ]
        return symbols[0]

    def levels(self) -> list[list[int]]:
        """Group nonterminals by height, bottom-up, so that each level depends only on terminals and earlier levels."""
        heights = [0] * self.n_terminals
        levels = defaultdict(list)
        for symbol, (left, right) in enumerate(self.rules, self.n_terminals):
            heights.append(max(heights[left], heights[right]) + 1)
            levels[heights[-1]].append(symbol)
        return [levels[height] for height in sorted(levels)]


def build_re_pair_grammar(
    sequences: Iterable[Sequence[int]], n_terminals: int
) -> tuple[Grammar, list[int]]:
    """Return a shared grammar and the root symbol of each sequence. Sequences must be non-empty.

    Repeatedly replaces the most frequent adjacent pair across all sequences with a rule until no pair occurs twice.
    """
    grammar = Grammar(n_terminals)
    linked_list = _LinkedSequences(sequences)
    queue = []

    def enqueue(pairs: Iterable[tuple[int, int]]) -> None:
        for pair in pairs:
            if _BOUNDARY not in pair and len(linked_list.places[pair]) > 1:
                heappush(queue, (-len(linked_list.places[pair]), pair))

    enqueue(linked_list.places)
    while queue:
        neg_count, pair = heappop(queue)
        is_current = len(linked_list.places[pair]) == -neg_count
        enqueue(
            linked_list.replace(pair, grammar.add_rule(*pair)) if is_current else [pair]
        )
    return grammar, [
        grammar.add_sequence(list(linked_list.read(head)))
        for head in linked_list.firsts
    ]


class _LinkedSequences:
    """Sequences stored as one doubly linked list, with an index of the positions of every adjacent pair."""

    def __init__(self, sequences: Iterable[Sequence[int]]) -> None:
        self.symbols, self.firsts = [_BOUNDARY], []
        for sequence in sequences:
            self.firsts.append(len(self.symbols))
            self.symbols += [*sequence, _BOUNDARY]
        self.before, self.after = (
            list(range(offset, len(self.symbols) + offset)) for offset in (-1, 1)
        )
        self.places: dict[tuple[int, int], set[int]] = defaultdict(set)
        for pos, pair in enumerate(pairwise(self.symbols)):
            self.places[pair].add(pos)

    def replace(self, pair: tuple[int, int], symbol: int) -> set[tuple[int, int]]:
        """Replace every occurrence of ``pair`` with ``symbol``, left to right, and return the newly formed pairs."""
        positions, new_pairs = self.places[pair], set()
        for pos in sorted(positions):
            if pos not in positions:
                continue
            left, second = self.before[pos], self.after[pos]
            right = self.after[second]
            for old_pos in (left, pos, second):
                self.places[self._pair_at(old_pos)].discard(old_pos)
            self.symbols[pos], self.after[pos], self.before[right] = symbol, right, pos
            for new_pos in (left, pos):
                self.places[self._pair_at(new_pos)].add(new_pos)
                new_pairs.add(self._pair_at(new_pos))
        return new_pairs

    def read(self, pos: int) -> Iterator[int]:
        while self.symbols[pos] != _BOUNDARY:
            yield self.symbols[pos]
            pos = self.after[pos]

    def _pair_at(self, pos: int) -> tuple[int, int]:
        return self.symbols[pos], self.symbols[self.after[pos]]
