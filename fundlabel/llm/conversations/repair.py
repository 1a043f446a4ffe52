"""Detect faults in conversations and apply the minimum-cost edits that make them well formed.

A well-formed conversation is either empty, or an optional system row followed by pairs of user and assistant rows.
Roles are identified by their first character. A row gets at most one fault, the first that applies: *blank* if it
contains only ASCII whitespace, *duplicate* if its role and text occurred earlier, and *truncated* if, ignoring
trailing whitespace, it does not end with a full stop, exclamation mark or question mark. The edits are Keep, Rerole,
Delete and Insert, with costs defined in ``transfers``. Blank and duplicate rows are always deleted.

Text stays in Spark; the solver receives only one symbol per row. A conversation too large for one array is split into
chunks (the ``piece`` column) across tasks. A tree reduction of their transfer matrices determines the start and end
state of each chunk, so the result is the same as solving the conversation without chunking.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlabel.functions.matrices import from_matrix, to_matrix
from fundlabel.llm.components import salted_left_join
from fundlabel.llm.conversations.grammar import Grammar
from fundlabel.llm.conversations.transfers import (
    EMPTY,
    FAULTS,
    SYMBOL_ALPHABET,
    ROLE_KINDS,
    EditSolver,
    TransferMatrices,
    replay_audit,
)
from fundlabel.llm.mapping import annotate
from fundlabel.operators.joins import join_lookup
from fundlabel.operators.ranking import number_rows
from fundlabel.runtime import materialize

_WHITESPACE = " \t\n\v\f\r"
_TERMINAL_PUNCTUATION = [".", "!", "?"]
_VALID_TRANSITION_PATTERN = "s(?=u)|u(?=a)|a(?=u)"
_CHUNK_KEYS = ["conv", "piece"]
_MATRIX_SCHEMA = "costs array<long>, ranks array<long>"
_EDITS_SCHEMA = "cost long, audit string, steps array<struct<edit: string, source: int, role: string>>"
_COUNT_COLUMNS = [*FAULTS[1:], "illegal", "cost"]
_DEFAULT_BOUNDARY_STATES = {"start": EMPTY, "end": EMPTY}
_GRAMMAR_BYTES = 2**19
"""Batch size per grammar, at one byte per row: about 4,000 short conversations."""


@dataclass(frozen=True)
class RepairSettings:
    """Limits on how much data a task holds in memory at once. They never affect results."""

    piece_rows: int = 4_096
    piece_bytes: int = 8 * 2**20
    fan_in: int = 4_096


@dataclass(frozen=True)
class RepairResult:
    """Repaired conversations: ``whole`` holds those that fit in one chunk, and ``split`` the chunks of the rest."""

    whole: DataFrame
    split: DataFrame

    def turns(self) -> DataFrame:
        """Return the repaired rows as (conv_id, position, turn, role, text, edit), with 0-based positions.

        ``edit`` is K (Keep), R (Rerole) or I (Insert). Inserted rows have empty text and a null turn.
        """
        window = Window.partitionBy("conv").orderBy("piece")
        sizes = self.split.select(*_CHUNK_KEYS, F.size("repaired").alias("size"))
        offsets = sizes.select(
            *_CHUNK_KEYS, (F.sum("size").over(window) - F.col("size")).alias("offset")
        )
        chunks = self.whole.withColumn("offset", F.lit(0)).unionByName(
            self.split.join(offsets, _CHUNK_KEYS)
        )
        exploded_df = chunks.select(
            "conv.conv_id", "offset", F.posexplode("repaired").alias("place", "row")
        )
        return exploded_df.select(
            "conv_id", (F.col("offset") + F.col("place")).alias("position"), "row.*"
        )

    def report(self, digests: bool = False) -> DataFrame:
        """Return one summary row per conversation, describing its rows before repair.

        ``gaps`` counts missing turn numbers between the first and last turn; ``blank``, ``duplicate`` and
        ``truncated`` count faults; and ``illegal`` counts invalid role transitions between adjacent rows. ``audit``
        lists the initials of the edits and ``cost`` is their total cost. ``digests`` adds ``repaired_sha256``, the
        hash of the repaired rows as ``role:text`` lines. SHA-256 is sequential, so each conversation is then streamed
        through a single task.
        """
        unchunked_df = self.whole.withColumns(
            {
                "illegal": _count_invalid_transitions(F.col("roles")),
                "gaps": _count_missing_turns(),
            }
        )
        chunked_df = _merge_chunk_summaries(self.split).withColumn(
            "gaps", _count_missing_turns()
        )
        columns = ["conv.conv_id", "gaps", *_COUNT_COLUMNS, "audit"]
        if digests:
            unchunked_df = unchunked_df.withColumn(
                "repaired_sha256", F.sha2(_format_transcript(), 256)
            )
            chunked_df = chunked_df.join(_compute_streaming_digests(self.split), "conv")
            columns.append("repaired_sha256")
        return unchunked_df.select(*columns).union(chunked_df.select(*columns))


def repair_conversations(
    turns: DataFrame,
    settings: RepairSettings = RepairSettings(),
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> RepairResult:
    """Repair every conversation, breaking cost ties by the audit string that sorts first in ASCII order.

    Rows are ordered by turn (nulls first), then by role and text. A null role or text is treated as a single space,
    and rows with a null key form one conversation. Repeated rows count as duplicates. Other columns are ignored
    regardless of their names, and empty input produces empty results.
    """
    df = turns.select(
        F.struct(F.col(key).alias("conv_id")).alias("conv"),
        F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(role).cast("string"), F.lit(" ")).alias("role"),
        F.coalesce(F.col(text).cast("string"), F.lit(" ")).alias("text"),
    )
    max_rows_by_bytes = F.floor(
        settings.piece_bytes / (F.max(F.octet_length("text")) + 1)
    )
    rows_per_chunk = F.greatest(
        F.least(max_rows_by_bytes, F.lit(settings.piece_rows)), F.lit(1)
    )
    sizes = df.groupBy("conv").agg(
        F.count("*").alias("n_rows"), rows_per_chunk.alias("piece_rows")
    )
    large_convs = materialize(sizes.filter("n_rows > piece_rows"))
    if large_convs.isEmpty():
        repaired_df = _repair_unchunked(df)
        return RepairResult(repaired_df, repaired_df.limit(0))
    with_sizes = join_lookup(df, large_convs, ["conv"], "left")
    is_large = F.col("n_rows").isNotNull()
    return RepairResult(
        _repair_unchunked(with_sizes.filter(~is_large)),
        _repair_chunked(with_sizes.filter(is_large), settings.fan_in),
    )


def _repair_unchunked(df: DataFrame) -> DataFrame:
    """Repair conversations that fit in one chunk, using one shuffle for both duplicate detection and grouping."""
    occurrence = F.row_number().over(
        Window.partitionBy("conv", "role", "text").orderBy("turn")
    )
    derived_cols = {
        "is_repeat": occurrence > 1,
        "piece": F.lit(0).cast("long"),
        "is_last": F.lit(True),
    }
    chunks = _aggregate_chunks(df.repartition("conv").withColumns(derived_cols))
    return _apply_edits(
        chunks.withColumns(
            {name: F.lit(state) for name, state in _DEFAULT_BOUNDARY_STATES.items()}
        )
    )


def _repair_chunked(df: DataFrame, fan_in: int) -> DataFrame:
    # A unique tiebreaker lets the sort spread even identical rows across partitions.
    df = materialize(df.withColumn("serial", F.monotonically_increasing_id()))
    df = number_rows(df, "place", ["turn", "role", "text", "serial"], ["conv"], start=0)
    df = df.withColumn(
        "content",
        F.struct("conv", "role", F.unhex(F.sha2("text", 256)).alias("digest")),
    )
    first_occurrences = df.groupBy("content").agg(F.min("place").alias("first_place"))
    derived_cols = {
        "is_repeat": "place > first_place",
        "piece": "place DIV piece_rows",
        "is_last": "place = n_rows - 1",
    }
    joined = salted_left_join(df, first_occurrences, "content", F.col("place"))
    chunks = materialize(
        _aggregate_chunks(
            joined.withColumns(
                {name: F.expr(expr) for name, expr in derived_cols.items()}
            )
        )
    )
    matrices = annotate(
        chunks.select(*_CHUNK_KEYS, "run"),
        [F.col("run")],
        lambda: _compute_run_matrices,
        _MATRIX_SCHEMA,
        _GRAMMAR_BYTES,
    )
    n_chunks = chunks.agg(F.max("piece")).first()[0] + 1
    return materialize(
        _apply_edits(
            chunks.join(
                _compute_boundary_states(matrices, n_chunks, fan_in), _CHUNK_KEYS
            )
        )
    )


def _aggregate_chunks(df: DataFrame) -> DataFrame:
    """Aggregate each chunk into sorted ``rows``, their ``roles``, a ``run`` of symbols, and fault and turn stats."""
    last_char = F.right(F.rtrim("text", F.lit(_WHITESPACE)), F.lit(1))
    role_initial = F.left("role", F.lit(1))
    fault = (
        F.when(last_char == "", FAULTS.index("blank"))
        .when(F.col("is_repeat"), FAULTS.index("duplicate"))
        .when(~last_char.isin(_TERMINAL_PUNCTUATION), FAULTS.index("truncated"))
        .otherwise(FAULTS.index("none"))
    )
    role_kind = F.when(role_initial.isin(*ROLE_KINDS), role_initial).otherwise(
        ROLE_KINDS[-1]
    )
    symbol = F.substring(
        F.lit(SYMBOL_ALPHABET),
        F.col("fault") * len(ROLE_KINDS) + F.position("kind", F.lit(ROLE_KINDS)),
        1,
    )
    row = F.struct("turn", "role", "text", "is_repeat", "kind", symbol.alias("letter"))
    chunks = (
        df.withColumns({"fault": fault, "kind": role_kind})
        .groupBy(*_CHUNK_KEYS)
        .agg(
            F.sort_array(F.collect_list(row)).alias("rows"),
            F.bool_or("is_last").alias("is_last"),
            F.min("turn").alias("first_turn"),
            F.max("turn").alias("last_turn"),
            F.size(F.collect_set("turn")).alias("n_turns"),
            *(
                F.count_if(F.col("fault") == FAULTS.index(name)).alias(name)
                for name in FAULTS[1:]
            ),
        )
    )
    run = F.concat_ws("", "rows.letter", F.when(F.col("is_last"), SYMBOL_ALPHABET[-1]))
    return chunks.withColumns({"roles": F.concat_ws("", "rows.kind"), "run": run})


def _compute_boundary_states(
    matrices: DataFrame, n_chunks: int, fan_in: int
) -> DataFrame:
    """Return each chunk's ``start`` and ``end`` state on its conversation's minimum-cost path.

    Up to ``fan_in`` consecutive chunks form a group (a ``stretch``), whose matrix product becomes one chunk at the
    next level of the tree.
    """
    groups = matrices.groupBy(
        "conv", F.expr(f"piece DIV {fan_in}").alias("stretch")
    ).agg(
        F.sort_array(F.collect_list(F.struct("piece", "costs", "ranks"))).alias("parts")
    )
    groups = materialize(groups.withColumnRenamed("stretch", "piece"))
    if n_chunks <= fan_in:
        with_states = groups.withColumns(
            {name: F.lit(state) for name, state in _DEFAULT_BOUNDARY_STATES.items()}
        )
    else:
        products = annotate(
            groups, [F.col("parts")], lambda: _compute_group_matrices, _MATRIX_SCHEMA
        )
        with_states = groups.join(
            _compute_boundary_states(products, -(-n_chunks // fan_in), fan_in),
            _CHUNK_KEYS,
        )
    inputs = [F.col(name) for name in ("parts", "start", "end")]
    backtracked_df = annotate(
        with_states,
        inputs,
        lambda: _backtrack_states,
        "states array<struct<piece: long, start: int, end: int>>",
    )
    return backtracked_df.select("conv", F.inline("states"))


def _apply_edits(chunks: DataFrame) -> DataFrame:
    """Add ``cost`` and ``audit``, and replace the input rows with the ``repaired`` rows."""

    def build_repaired_row(step: Column) -> Column:
        source = F.get("rows", step["source"])
        role = F.coalesce(step["role"], source["role"])
        text = F.coalesce(source["text"], F.lit(""))
        fields = {
            "turn": source["turn"],
            "role": role,
            "text": text,
            "edit": step["edit"],
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    inputs = [F.col(name) for name in ("run", "start", "end")]
    with_edits = annotate(
        chunks, inputs, lambda: _find_min_cost_edits, _EDITS_SCHEMA, _GRAMMAR_BYTES
    )
    return with_edits.withColumn(
        "repaired", F.transform("steps", build_repaired_row)
    ).drop("rows", "steps", "run", *_DEFAULT_BOUNDARY_STATES)


def _find_min_cost_edits(
    runs: pa.Array, starts: pa.Array, ends: pa.Array
) -> dict[str, tuple]:
    problems = list(zip(runs.to_pylist(), starts.to_pylist(), ends.to_pylist()))
    solver = EditSolver([run for run, _, _ in problems])
    solutions = {}
    for run, start, end in set(problems):
        cost, audit = solver.cheapest(run, start, end)
        solutions[run, start, end] = cost, audit, list(replay_audit(audit, run, start))
    return dict(zip(("cost", "audit", "steps"), zip(*map(solutions.get, problems))))


def _compute_run_matrices(runs: pa.Array) -> dict[str, pa.Array]:
    costs, ranks = EditSolver(runs.to_pylist()).matrices(runs.to_pylist())
    return {"costs": from_matrix(costs), "ranks": from_matrix(ranks)}


def _multiply_matrices(chunks: pa.StructArray) -> tuple[TransferMatrices, int]:
    """Return the transfer matrices and root symbol of a grammar whose terminals are consecutive chunks."""
    grammar = Grammar(len(chunks))
    root = grammar.add_sequence(range(len(chunks)))
    return (
        TransferMatrices(
            grammar, to_matrix(chunks.field("costs")), to_matrix(chunks.field("ranks"))
        ),
        root,
    )


def _compute_group_matrices(stretches: pa.Array) -> dict[str, list[np.ndarray]]:
    products = {"costs": [], "ranks": []}
    for group in stretches:
        matrices, root = _multiply_matrices(group.values)
        products["costs"].append(matrices.costs[root].flatten())
        products["ranks"].append(matrices.ranks[root].flatten())
    return products


def _backtrack_states(
    stretches: pa.Array, starts: pa.Array, ends: pa.Array
) -> dict[str, list]:
    states = []
    for group, start, end in zip(stretches, starts.to_pylist(), ends.to_pylist()):
        (matrices, root), chunk_ids = (
            _multiply_matrices(group.values),
            group.values.field("piece").to_pylist(),
        )
        states.append(
            [
                (chunk_ids[idx], *boundary_states)
                for idx, *boundary_states in matrices.unroll(root, start, end)
            ]
        )
    return {"states": states}


def _count_invalid_transitions(roles: Column) -> Column:
    return (
        F.length(roles) - 1 - F.regexp_count(roles, F.lit(_VALID_TRANSITION_PATTERN))
    ).cast("long")


def _count_missing_turns() -> Column:
    return F.coalesce(
        F.col("last_turn") - F.col("first_turn") + 1 - F.col("n_turns"), F.lit(0)
    )


def _format_transcript() -> Column:
    return F.concat_ws(
        "\n",
        F.transform("repaired", lambda row: F.concat_ws(":", row["role"], row["text"])),
    )


def _merge_chunk_summaries(chunks: DataFrame) -> DataFrame:
    """Aggregate chunk summaries per conversation, handling turns and role transitions that span chunk boundaries."""
    window = Window.partitionBy("conv").orderBy("piece")
    roles = F.concat_ws("", F.lag(F.right("roles", F.lit(1))).over(window), "roles")
    continues_prev_turn = F.coalesce(
        F.lag("last_turn").over(window) == F.col("first_turn"), F.lit(False)
    )
    adjusted_df = chunks.withColumns(
        {
            "illegal": _count_invalid_transitions(roles),
            "n_turns": F.col("n_turns") - continues_prev_turn.cast("int"),
        }
    )
    return adjusted_df.groupBy("conv").agg(
        F.min("first_turn").alias("first_turn"),
        F.max("last_turn").alias("last_turn"),
        *(F.sum(name).alias(name) for name in ["n_turns", *_COUNT_COLUMNS]),
        F.concat_ws(
            "", F.sort_array(F.collect_list(F.struct("piece", "audit")))["audit"]
        ).alias("audit"),
    )


def _compute_streaming_digests(chunks: DataFrame) -> DataFrame:
    """Return (conv, repaired_sha256), hashing each conversation incrementally, one chunk at a time."""
    lines = F.when(F.size("repaired") > 0, _format_transcript().cast("binary")).alias(
        "lines"
    )
    sorted_df = (
        chunks.select(*_CHUNK_KEYS, "is_last", lines)
        .repartition("conv")
        .sortWithinPartitions(*_CHUNK_KEYS)
    )

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, separator = hashlib.sha256(), b""
        for batch in batches:
            hex_digests = []
            for chunk_text, is_last in zip(
                batch["lines"], batch["is_last"].to_pylist()
            ):
                if chunk_text.is_valid:
                    hasher.update(separator + chunk_text.as_py())
                    separator = b"\n"
                if is_last:
                    hex_digests.append(hasher.hexdigest())
                    hasher, separator = hashlib.sha256(), b""
            convs = batch["conv"].filter(batch["is_last"])
            yield pa.record_batch(
                {"conv": convs, "repaired_sha256": pa.array(hex_digests, pa.string())}
            )

    return sorted_df.mapInArrow(
        hash_partition,
        sorted_df.select("conv", F.lit("").alias("repaired_sha256")).schema,
    )
