from collections import Counter, defaultdict
from itertools import product

from fundlabel.operators.tokens import estimate_top_tokens, estimate_vocabulary
from fundlabel.queries.tokens import approx_top_tokens, approx_vocabulary_size
from fundlabel.runtime import create_local_df
from tests.support import (
    collect_dicts,
    read_stored_rows,
    tokenize,
    collect_sorted_tuples,
)


def exact_token_counts(data_dir: str) -> dict[tuple, Counter]:
    counts = defaultdict(Counter)
    for record in read_stored_rows(data_dir, "fund_records"):
        for key in [
            ("all", "all"),
            ("sector", record["sector"]),
            ("territory", record["territory"]),
        ]:
            if key[1] is not None:
                counts[key].update(tokenize(record["description"]))
    return counts


def test_top_token_estimates_are_within_error_bounds(spark, data_dir):
    estimates = collect_dicts(approx_top_tokens(spark, data_dir).orderBy("rank_no"))
    for (target, label), counts in exact_token_counts(data_dir).items():
        if target == "territory":
            top_tokens = {
                row["token"]: row["n_estimate"]
                for row in estimates
                if row["territory"] == label
            }
            assert len(top_tokens) == min(5, len(counts))
            assert list(top_tokens) == sorted(
                top_tokens, key=lambda token: (-top_tokens[token], token)
            )
            max_omitted_count = max(
                (n for token, n in counts.items() if token not in top_tokens), default=0
            )
            for token, estimate in top_tokens.items():
                assert abs(estimate - counts[token]) <= 0.001 * counts.total()
                assert max_omitted_count - counts[token] <= 0.002 * counts.total()


def test_returns_five_tokens_when_vocabulary_exceeds_sketch_capacity(spark):
    rare_words = " ".join(map("".join, product("abcdefghijk", repeat=4)))
    frequent_words = " ".join(
        f"{word} " * (900 - i) for i, word in enumerate(["vv", "ww", "xx", "yy", "zz"])
    )
    rows = [
        ("flat", rare_words),
        ("peaked", f"{frequent_words} {rare_words}"),
        ("short", "bb aa bb"),
        ("empty", None),
    ]
    estimates_df = estimate_top_tokens(
        create_local_df(spark, rows, "territory string, description string"),
        "territory",
    )
    assert [
        token
        for _, _, token in collect_sorted_tuples(
            estimates_df, "territory", "rank_no", "token"
        )
    ] == [
        *["aaaa", "aaab", "aaac", "aaad", "aaae"],
        *["vv", "ww", "xx", "yy", "zz"],
        *["bb", "aa"],
    ]


def test_vocabulary_estimates_are_within_five_percent(spark, data_dir):
    counts = exact_token_counts(data_dir)
    estimates = {
        (row["target_name"], row["label"]): row
        for row in collect_dicts(approx_vocabulary_size(spark, data_dir))
    }
    assert estimates.keys() == counts.keys()
    for key, row in estimates.items():
        assert row["n_tokens"] == counts[key].total()
        assert abs(row["n_distinct_estimate"] - len(counts[key])) <= max(
            0.05 * len(counts[key]), 2
        )


def test_vocabulary_size_is_zero_for_labels_and_tables_without_tokens(spark):
    records_df = create_local_df(
        spark,
        [("S11", None, "12")],
        "sector string, territory string, description string",
    )
    assert collect_sorted_tuples(estimate_vocabulary(records_df)) == [
        ("all", "all", 0, 0),
        ("sector", "S11", 0, 0),
    ]
    assert collect_sorted_tuples(estimate_vocabulary(records_df.limit(0))) == [
        ("all", "all", 0, 0)
    ]
