"""Tests for conversation repair. All chat turns in this file are synthetic."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fundlabel.llm.conversations.grammar import build_re_pair_grammar
from fundlabel.llm.conversations.repair import RepairSettings, repair_conversations
from fundlabel.llm.conversations.transfers import (
    FAULTS,
    SYMBOL_ALPHABET,
    ROLE_KINDS,
    EditSolver,
)
from fundlabel.runtime import create_local_df
from tests.support import collect_dicts, collect_sorted_tuples

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
VALID_ROLES_PATTERN = re.compile("(s?(ua)+)?")
VALID_PREFIX_PATTERN = re.compile("s?(ua)*u?")


def candidate_edits(row):
    """Yield (edit, cost, output rows) for each edit allowed on a (role, text, fault) row."""
    role, text, fault = row
    yield "D", 4, []
    if fault not in ("blank", "duplicate"):
        penalty = 3 * (fault == "truncated")
        yield "K", penalty, [(role, text)]
        yield from (
            ("R", 3 + penalty, [(new_role, text)]) for new_role in ("user", "assistant")
        )


def initials(rows):
    return "".join(row[0][:1] or "?" for row in rows)


def enumerate_repairs(rows, output_rows=(), inserts_left=2):
    """Yield (cost, audit) for every valid repair with at most two consecutive insertions."""
    if not VALID_PREFIX_PATTERN.fullmatch(initials(output_rows)):
        return
    if not rows and VALID_ROLES_PATTERN.fullmatch(initials(output_rows)):
        yield 0, ""
    for role in ("user", "assistant") if inserts_left else ():
        yield from (
            (3 + c, "I" + a)
            for c, a in enumerate_repairs(
                rows, (*output_rows, (role, "")), inserts_left - 1
            )
        )
    for edit, cost, new_rows in candidate_edits(rows[0]) if rows else ():
        yield from (
            (cost + c, edit + a)
            for c, a in enumerate_repairs(rows[1:], (*output_rows, *new_rows))
        )


def reference_repair(rows):
    """Return the minimum-cost (cost, audit, rows) by dynamic programming, keeping the best prefix per last role."""

    def extend_prefixes(prefixes, edits):
        best = {}
        for (cost, audit, output_rows), (edit, edit_cost, new_rows) in product(
            prefixes, edits
        ):
            candidate = cost + edit_cost, audit + edit, output_rows + new_rows
            if VALID_PREFIX_PATTERN.fullmatch(roles := initials(candidate[2])):
                best[roles[-1:]] = min(best.get(roles[-1:], candidate), candidate)
        return list(best.values())

    insertions = [("", 0, []), ("I", 3, [("user", "")]), ("I", 3, [("assistant", "")])]
    prefixes = [(0, "", [])]
    for row in rows:
        prefixes = extend_prefixes(
            extend_prefixes(extend_prefixes(prefixes, insertions), insertions),
            list(candidate_edits(row)),
        )
    repairs = extend_prefixes(extend_prefixes(prefixes, insertions), insertions)
    return min(
        repair
        for repair in repairs
        if VALID_ROLES_PATTERN.fullmatch(initials(repair[2]))
    )


def reference_results(turns):
    """Return each conversation's expected report and repaired (role, text) rows from (conv_id, turn, role, text)."""
    conversations, results = defaultdict(list), {}
    for conv_id, turn, role, text in turns:
        role, text = (" " if value is None else value for value in (role, text))
        conversations[conv_id].append((turn is not None, turn or 0, role, text))
    for conv_id, conv_turns in conversations.items():
        rows, turn_numbers = [], {
            turn for has_number, turn, *_ in conv_turns if has_number
        }
        for *_, role, text in sorted(conv_turns):
            stripped = text.rstrip(" \t\n\v\f\r")
            is_duplicate = any(row[:2] == (role, text) for row in rows)
            fault = (
                "blank"
                if not stripped
                else (
                    "duplicate"
                    if is_duplicate
                    else "none" if stripped[-1] in ".!?" else "truncated"
                )
            )
            rows.append((role, text, fault))
        cost, audit, repaired = reference_repair(rows)
        report = {
            "conv_id": conv_id,
            "gaps": (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            **{name: sum(row[2] == name for row in rows) for name in FAULTS[1:]},
            "illegal": sum(
                a + b not in ("su", "ua", "au") for a, b in pairwise(initials(rows))
            ),
            "cost": cost,
            "audit": audit,
            "repaired_sha256": hashlib.sha256(
                "\n".join(map(":".join, repaired)).encode()
            ).hexdigest(),
        }
        results[conv_id] = report, repaired
    return results


def encode_symbol_run(rows):
    symbols = (
        FAULTS.index(fault) * len(ROLE_KINDS) + ROLE_KINDS.index(role)
        for role, _, fault in rows
    )
    return "".join(SYMBOL_ALPHABET[symbol] for symbol in symbols) + SYMBOL_ALPHABET[-1]


def make_edge_case_turns():
    rng = random.Random(0)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "admin", "User", "", None]
    suffixes = [".", "!", "?\n", ". \t", "", ",", ".\N{NO-BREAK SPACE}", "🙂"]
    turns = [
        (-1, None, "user", "No turn has a number."),
        (-2, 0, "system", "x" * 300_000 + "."),
        (-3, 5, None, None),
    ]
    turns += [(-4, 1, "user", "Again and again.")] * 40
    for conv_id, length in [
        (None, 9),
        (1_000, 150),
        *((i, rng.randint(1, 9)) for i in range(150)),
    ]:
        for _ in range(length):
            text = rng.choice(
                [
                    None,
                    "",
                    " \v",
                    *[f"é {rng.randrange(length)}{rng.choice(suffixes)}"] * 12,
                ]
            )
            turns.append(
                (
                    conv_id,
                    rng.choice([None, *range(-2, length + 3)]),
                    rng.choice(roles),
                    text,
                )
            )
    return turns


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=40), max_size=8))
def test_grammar_expands_to_input_sequences(sequences):
    grammar, roots = build_re_pair_grammar(sequences, 3)
    expansions = [[0], [1], [2]]
    for left, right in grammar.rules:
        expansions.append(expansions[left] + expansions[right])
    assert [expansions[root] for root in roots] == sequences


def test_grammar_merges_most_frequent_pair_first_and_shares_rules_across_conversations():
    assert build_re_pair_grammar([[0, 1, 2], [1, 2, 0], [0, 1, 2]], 3)[0].rules[:2] == [
        (1, 2),
        (0, 3),
    ]
    turn_pair = [("u", "", "none"), ("a", "", "none")]
    solver = EditSolver(
        [encode_symbol_run(turn_pair * length) for length in range(1, 200)]
    )
    assert len(solver.transfers.grammar.rules) < 400
    assert solver.cheapest(encode_symbol_run(turn_pair * 199)) == (0, "K" * 398)


def test_solver_matches_brute_force_on_all_short_conversations():
    row_variants = [
        (role, "", fault) for role in ROLE_KINDS for fault in ("none", "truncated")
    ] + [("u", "", "blank")]
    conversations = [
        rows for length in range(4) for rows in product(row_variants, repeat=length)
    ]
    solver = EditSolver([encode_symbol_run(rows) for rows in conversations])
    for rows in conversations:
        assert (
            solver.cheapest(encode_symbol_run(rows))
            == min(enumerate_repairs(rows))
            == reference_repair(rows)[:2]
        )


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.lists(
            st.tuples(
                *map(st.sampled_from, ["suuaax", [""], ["none"] * 4 + [*FAULTS]])
            ),
            max_size=60,
        )
    )
)
def test_shared_grammar_rules_do_not_change_audit(conversations):
    solver = EditSolver([encode_symbol_run(rows * 2) for rows in conversations])
    for rows in conversations:
        assert (
            solver.cheapest(encode_symbol_run(rows * 2))
            == reference_repair(rows * 2)[:2]
        )


def test_repairs_example_conversation(spark):
    turns = [
        (0, "system", "Be brief."),
        (1, "user", "Hi!"),
        (1, "user", "Hi!"),
        (2, "user", "Yes"),
        (5, "user", "Bye."),
    ]
    repair = repair_conversations(
        create_local_df(spark, [(7, *row) for row in turns], SCHEMA)
    )
    assert collect_sorted_tuples(repair.report()) == [(7, 2, 0, 1, 1, 3, 11, "KKDDR")]
    assert collect_sorted_tuples(repair.turns()) == [
        (7, 0, 0, "system", "Be brief.", "K"),
        (7, 1, 1, "user", "Hi!", "K"),
        (7, 2, 5, "assistant", "Bye.", "R"),
    ]


@pytest.mark.parametrize(
    "bounds", [RepairSettings(), RepairSettings(4, 30, 5)], ids=["whole", "in pieces"]
)
def test_repair_matches_reference_on_edge_case_conversations(spark, bounds):
    turns_df = create_local_df(spark, make_edge_case_turns(), SCHEMA).withColumns(
        dict.fromkeys(["conv", "piece", "cost"], F.lit("mine"))
    )
    repair = repair_conversations(turns_df, bounds)
    expected = reference_results(make_edge_case_turns())
    assert repair.split.isEmpty() == (bounds == RepairSettings())
    reports = collect_dicts(repair.report(digests=True))
    assert len(reports) == len(expected) and all(
        row == expected[row["conv_id"]][0] for row in reports
    )
    repaired = defaultdict(list)
    for conv_id, position, *row in collect_sorted_tuples(
        repair.turns(), "conv_id", "position", "role", "text"
    ):
        assert position == len(repaired[conv_id])
        repaired[conv_id].append(tuple(row))
    assert all(repaired[conv_id] == rows for conv_id, (_, rows) in expected.items())


def test_handles_empty_input_with_custom_column_names(spark):
    turns_df = create_local_df(
        spark, [], "chat string, number int, speaker string, said string"
    )
    repair = repair_conversations(
        turns_df, RepairSettings(), "chat", "number", "speaker", "said"
    )
    assert repair.report(digests=True).collect() == repair.turns().collect() == []
