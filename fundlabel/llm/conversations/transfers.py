"""Minimum-cost edits of a row sequence, as a min-plus matrix over the states of a well-formed conversation.

Each row is encoded as a *symbol* that combines its role kind and fault. Entry (p, q) of a sequence's matrix is the
minimum cost of editing the sequence so that it transitions from state p to state q. A grammar rule's matrix is the
min-plus product of its two children's matrices, so a sequence shared by many conversations is solved only once.

The edit script for an entry is its *audit*. It is stored as a rope: the intermediate state identifies the two child
entries to concatenate. Insertions are attached to the following row, so no audit of a sequence is a prefix of
another. Concatenated audits are therefore ordered by their left halves, and a rank per entry is enough to break
ties without traversing any rope.
"""

import string
from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np

from fundlabel.llm.conversations.grammar import Grammar, build_re_pair_grammar

REROLE_COST = 3
DELETE_COST = 4
INSERT_COST = 3
TRUNCATION_COST = 3

ROLE_KINDS = "suax"
"""Role codes: ``s`` for system, ``u`` for user, ``a`` for assistant and ``x`` for any other role."""
FAULTS = ("none", "blank", "duplicate", "truncated")
SYMBOL_ALPHABET = string.ascii_lowercase[: len(FAULTS) * len(ROLE_KINDS) + 1]
"""Text encoding of symbols: one letter per (fault, role kind) pair, plus a final end-of-conversation marker."""

EMPTY, PROMPTED, ASKED, ANSWERED = STATES = range(4)
"""No messages yet, or the last role was system, user or assistant. The end of a conversation resets to EMPTY."""

_TRANSITIONS = {(EMPTY, "s"): PROMPTED, (ASKED, "a"): ANSWERED} | {
    (state, "u"): ASKED for state in (EMPTY, PROMPTED, ANSWERED)
}
_INFINITE_COST = 2**58


class TransferMatrices:
    """``costs`` and ``ranks`` for every grammar rule, computed bottom-up from those of the terminals.

    Both are indexed by (symbol, start state, end state). Ranks give the ASCII order of audits with the same start state.
    """

    def __init__(self, grammar: Grammar, costs: np.ndarray, ranks: np.ndarray) -> None:
        self.grammar, n = grammar, len(STATES)
        rule_matrices = np.zeros((len(grammar.rules), n, n), np.int64)
        self.costs, self.ranks = (
            np.concatenate([values.reshape(-1, n, n), rule_matrices])
            for values in (costs, ranks)
        )
        self._between = np.zeros(self.costs.shape, np.int8)
        for level in grammar.levels():
            left, right = np.array(
                [grammar.rules[symbol - grammar.n_terminals] for symbol in level]
            ).T
            total_costs = self.costs[left][..., None] + self.costs[right][:, None]
            mid_states = (total_costs * n + self.ranks[left][..., None]).argmin(axis=2)
            left_ranks = np.take_along_axis(self.ranks[left], mid_states, axis=2)
            right_ranks = np.take_along_axis(self.ranks[right], mid_states, axis=1)
            self.costs[level] = total_costs.min(axis=2).clip(max=_INFINITE_COST)
            self.ranks[level] = (left_ranks * n + right_ranks).argsort().argsort()
            self._between[level] = mid_states

    def unroll(
        self, symbol: int, start: int, end: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the leaves of an entry's rope in order, as (terminal, start state, end state)."""
        stack = [(symbol, start, end)]
        while stack:
            symbol, start, end = entry = stack.pop()
            if symbol < self.grammar.n_terminals:
                yield entry
            else:
                left, right = self.grammar.rules[symbol - self.grammar.n_terminals]
                mid_state = self._between.item(entry)
                stack += [(right, mid_state, end), (left, start, mid_state)]


class EditSolver:
    """Finds minimum-cost edits for many sequences over ``SYMBOL_ALPHABET`` using a shared grammar."""

    def __init__(self, sequences: Sequence[str]) -> None:
        unique_sequences = list(dict.fromkeys(sequences))
        grammar, roots = build_re_pair_grammar(
            (
                [SYMBOL_ALPHABET.index(letter) for letter in sequence]
                for sequence in unique_sequences
            ),
            len(SYMBOL_ALPHABET),
        )
        costs, self._audits = _build_terminal_matrices()
        self._roots = dict(zip(unique_sequences, roots))
        self.transfers = TransferMatrices(
            grammar, costs, self._audits.argsort().argsort()
        )

    def matrices(self, sequences: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the cost and rank matrices, flattened to one row per sequence."""
        roots = [self._roots[sequence] for sequence in sequences]
        size = len(STATES) ** 2
        return self.transfers.costs[roots].reshape(-1, size), self.transfers.ranks[
            roots
        ].reshape(-1, size)

    def cheapest(
        self, sequence: str, start: int = EMPTY, end: int = EMPTY
    ) -> tuple[int, str]:
        """Return a sequence's minimum edit cost between two states and its audit, breaking ties by ASCII order."""
        entry = self._roots[sequence], start, end
        return self.transfers.costs.item(entry), "".join(
            map(self._audits.item, self.transfers.unroll(*entry))
        )


def replay_audit(
    audit: str, sequence: str, state: int
) -> Iterator[tuple[str, int | None, str | None]]:
    """Apply an audit and yield (edit, source row index, newly assigned role or None) for each output row."""
    rows = enumerate(sequence)
    for edit in audit:
        source_index, letter = (None, None) if edit == "I" else next(rows)
        if edit != "D":
            role = None if edit == "K" else _due(state)
            state = _TRANSITIONS[
                state,
                (
                    role[0]
                    if role
                    else ROLE_KINDS[SYMBOL_ALPHABET.index(letter) % len(ROLE_KINDS)]
                ),
            ]
            yield edit, source_index, role


def _due(state: int) -> str:
    return "assistant" if state == ASKED else "user"


def _build_terminal_matrices() -> tuple[np.ndarray, np.ndarray]:
    """Build the cost and audit matrices of each terminal. More than two preceding insertions would only repeat states."""
    shape = len(SYMBOL_ALPHABET), len(STATES), len(STATES)
    costs = np.full(shape, _INFINITE_COST)
    audits = np.full(shape, "", "U3")
    for symbol, start in product(range(len(SYMBOL_ALPHABET)), STATES):
        state = start
        for n_inserted in range(3):
            for end, cost, edit in _candidate_edits(symbol, state):
                entry = (symbol, start, end)
                candidate = (n_inserted * INSERT_COST + cost, "I" * n_inserted + edit)
                costs[entry], audits[entry] = min(
                    candidate, (costs[entry], audits[entry])
                )
            state = _TRANSITIONS[state, _due(state)[0]]
    return costs, audits


def _candidate_edits(symbol: int, state: int) -> Iterator[tuple[int, int, str]]:
    """Yield (next state, cost, edit) for each way to consume a symbol in the given state."""
    if symbol == len(SYMBOL_ALPHABET) - 1:
        if state in (EMPTY, ANSWERED):
            yield EMPTY, 0, ""
        return
    fault = FAULTS[symbol // len(ROLE_KINDS)]
    role_kind = ROLE_KINDS[symbol % len(ROLE_KINDS)]
    yield state, DELETE_COST, "D"
    if fault not in ("blank", "duplicate"):
        penalty = TRUNCATION_COST if fault == "truncated" else 0
        yield _TRANSITIONS[state, _due(state)[0]], REROLE_COST + penalty, "R"
        if (state, role_kind) in _TRANSITIONS:
            yield _TRANSITIONS[state, role_kind], penalty, "K"
