"""Align tokens across a DataFrame, count the linked id pairs, and score each document against those counts.

Token boundaries shared by tokenizers A and B split a text's tokens into *groups*. A *link* is an A token and a
B token whose byte spans overlap. Its *pair* encodes both ids as one integer: ``a_id * b_vocab_size + b_id``.

Texts are tokenized once and never shuffled. Counts are pre-aggregated within tasks, and the size of the counts
table is bounded by the two vocabularies, regardless of corpus size.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlabel.llm.alignment.aligner import Aligner
from fundlabel.llm.alignment.spans import TokenizerPair
from fundlabel.llm.arrays import (
    HashIndex,
    mix64,
    lengths_to_offsets,
    row_sums,
    count_unique,
)
from fundlabel.llm.mapping import annotate, sanitize_text, temp_column_name
from fundlabel.operators.joins import salted_join
from fundlabel.runtime import materialize

CHUNK_BYTES = 2**21
MAX_BROADCAST_PAIRS = 4_000_000
"""Maximum number of pairs to broadcast, at 17 bytes each. Larger tables fall back to a join."""

COLUMN_TYPES = {
    **dict.fromkeys(["n_a", "n_b", "n_groups", "n_links"], "long"),
    **dict.fromkeys(["a_ids", "a_sizes", "b_ids", "b_sizes"], "array<int>"),
    "groups": "string",
    "links": "array<long>",
    "pairs": "array<long>",
    "pair_links": "array<int>",
}
_MAX_BUFFERED_PAIRS = 2**23


def align_tokens(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    columns: Sequence[str] = tuple(COLUMN_TYPES),
    text: str = "text",
) -> DataFrame:
    """Add the requested alignment columns, replacing any existing columns with the same names.

    * ``n_a``, ``n_b``, ``n_groups``, ``n_links``: the number of tokens, groups and links in the text.
    * ``a_ids``, ``b_ids``, ``a_sizes``, ``b_sizes``: each tokenizer's token ids and their lengths in bytes.
    * ``groups``: the ids of each group, formatted as ``a1,a2|b1;a3|b2,b3``.
    * ``links``: the pair of every link, in text order.
    * ``pairs``, ``pair_links``: the distinct pairs and the number of links for each.

    The tokens cover a leading space plus the whole text. Special token strings are treated as plain text. A text that
    is null or empty, or does not round-trip through both tokenizers, yields zero counts and empty values. Identical
    texts produce identical results, and an empty input produces an empty output.
    """
    tokenizers_bc = docs.sparkSession.sparkContext.broadcast(vars(tokenizers))

    def init_task():
        return Aligner(TokenizerPair(**tokenizers_bc.value), columns).align

    schema = ", ".join(f"{name} {COLUMN_TYPES[name]}" for name in columns)
    return annotate(docs, [sanitize_text(text)], init_task, schema, CHUNK_BYTES)


def count_pairs(aligned: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Aggregate the ``pairs`` column into (pair, a_id, b_id, n_documents, is_best). Duplicate rows each count.

    ``is_best`` flags the pairs with the highest document frequency for their A id, including ties. These pairs form
    the mapping from A's vocabulary to B's.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = [np.empty(0, np.int64)]
        for batch in batches:
            if sum(map(len, buffer)) >= _MAX_BUFFERED_PAIRS:
                yield pa.record_batch(
                    list(count_unique(np.concatenate(buffer))), ["pair", "n"]
                )
                buffer = []
            buffer.append(batch["pairs"].flatten().to_numpy())
        yield pa.record_batch(list(count_unique(np.concatenate(buffer))), ["pair", "n"])

    partial_counts = aligned.select("pairs").mapInArrow(
        count_partition, "pair long, n long"
    )
    counts = partial_counts.groupBy("pair").agg(F.sum("n").alias("n_documents"))
    size = len(tokenizers.b_bytes)
    decoded = counts.selectExpr(
        "pair",
        f"int(pair DIV {size}) AS a_id",
        f"int(pair % {size}) AS b_id",
        "n_documents",
    )
    max_count = F.max("n_documents").over(Window.partitionBy("a_id"))
    return materialize(decoded.withColumn("is_best", F.col("n_documents") == max_count))


def score_links(
    aligned: DataFrame, counts: DataFrame, broadcast_pairs: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Add ``n_best``, the number of links with an ``is_best`` pair, and ``count_sum``, all links' total ``n_documents``.

    Requires ``pairs`` and ``pair_links``. ``counts`` may come from another corpus; missing pairs contribute zero.
    """
    if counts.count() > broadcast_pairs:
        return _score_by_join(aligned, counts)
    table = counts.select("pair", "n_documents", "is_best").toArrow()
    order = (hashes := mix64(table["pair"].to_numpy())).argsort()
    n_docs, is_best = (
        np.append(table[name].to_numpy()[order], False)
        for name in ("n_documents", "is_best")
    )
    lookup_bc = aligned.sparkSession.sparkContext.broadcast(
        (hashes[order], {"n_best": is_best, "count_sum": n_docs})
    )

    def init_task():
        index = HashIndex(lookup_bc.value[0])
        metrics = lookup_bc.value[1]

        def score(pairs: pa.Array, pair_links: pa.Array) -> dict[str, np.ndarray]:
            indices = index.find(mix64(pairs.flatten().to_numpy()))
            n_links = pair_links.flatten().to_numpy()
            offsets = lengths_to_offsets(pairs.value_lengths().to_numpy())
            return {
                name: row_sums(values[indices] * n_links, offsets, np.int64)
                for name, values in metrics.items()
            }

        return score

    return annotate(
        aligned,
        [F.col("pairs"), F.col("pair_links")],
        init_task,
        "n_best long, count_sum long",
    )


def _score_by_join(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    id_col = temp_column_name("row")
    indexed = materialize(
        aligned.drop("n_best", "count_sum").withColumn(
            id_col, F.monotonically_increasing_id()
        )
    )
    exploded = indexed.select(
        id_col, F.inline(F.arrays_zip("pairs", "pair_links"))
    ).toDF(id_col, "pair", "times")
    sums = (
        salted_join(exploded, counts, ["pair"])
        .groupBy(id_col)
        .agg(
            F.sum(F.when(F.col("is_best"), F.col("times"))).alias("n_best"),
            F.sum(F.col("n_documents") * F.col("times")).alias("count_sum"),
        )
    )
    return (
        indexed.join(sums, id_col, "left")
        .fillna(0, ["n_best", "count_sum"])
        .drop(id_col)
    )
