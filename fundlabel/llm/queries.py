"""Predefined jobs that run each corpus operator on the tables in a data directory.

The jobs read ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text)
and ``embeddings`` (vec_id, embedding, label). Jobs that train a model exclude one fold of the documents and flag it as
``held_out``, so the model can be evaluated on unseen text. Long outputs are reported as SHA-256 digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlabel.llm.alignment.corpus import align_tokens, count_pairs, score_links
from fundlabel.llm.alignment.spans import TokenizerPair
from fundlabel.llm.block_search import BlockIndex, quantize
from fundlabel.llm.decontamination import find_overlap
from fundlabel.llm.embedding_dedup import find_near_duplicate_vectors
from fundlabel.llm.language import LanguageModel
from fundlabel.llm.pieces import PieceModel
from fundlabel.llm.pii.detector import PiiModel
from fundlabel.llm.quality import QualityModel
from fundlabel.llm.simhash import near_duplicate_groups
from fundlabel.llm.suffix_scoring import score_texts
from fundlabel.llm.suffix_tree import SuffixTreeModel
from fundlabel.llm.token_counts import count_by_boundary
from fundlabel.llm.toxicity import ToxicityModel
from fundlabel.runtime import (
    limit_arrow_batch_size,
    materialize,
    new_work_dir,
    ensure_min_partitions,
)
from fundlabel.sources.tables import write_and_reload_table, table_path

MIN_TOXICITY = 0.5
MIN_QUALITY = 0.7


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from ``data_dir``. Rows can be large, so set an Arrow batch byte limit if the session has none."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(table_path(data_dir, table_name))


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document is in ``fold``. Folds use the CRC32 of ``doc_id``, so they match across engines."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and report the matching benchmark items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_overlap(ensure_min_partitions(docs), benchmark).select(
        "doc_id",
        "n_words",
        _size_as_long("hit_words").alias("n_hit"),
        _size_as_long("item_ids").alias("n_items"),
        _sha256_digest(F.col("item_ids")).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with its cosine similarity and a flag for low-confidence predictions."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    predictions_df = LanguageModel.fit(
        ensure_min_partitions(docs).filter(~held_out)
    ).identify(ensure_min_partitions(docs))
    return predictions_df.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("nearest_language").alias("lang_pred"),
        F.col("similarity").alias("score"),
        "rejected",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is toxic, as defined by the training labels."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = in_fold(0, 5)
    model = ToxicityModel.fit(docs, labels.filter(~held_out))
    return _select_predictions(
        model.score(ensure_min_partitions(docs), output="score"), held_out, MIN_TOXICITY
    )


def fit_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return QualityModel.fit(docs, labels.filter(~in_fold(2, 4)))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is high quality."""
    docs = ensure_min_partitions(read_corpus_table(spark, data_dir, "documents"))
    return _select_predictions(
        fit_quality_model(spark, data_dir).score(docs, output="score"),
        in_fold(2, 4),
        MIN_QUALITY,
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    round_trip_df = PieceModel.load(model_path).round_trip(
        ensure_min_partitions(read_corpus_table(spark, data_dir, "documents"))
    )
    return round_trip_df.select(
        "doc_id",
        _size_as_long("token_ids").alias("n_tokens"),
        _sha256_digest(F.col("token_ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def sentence_token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return one row per sentence with its token count. A token belongs to the sentence with its last character."""
    counts_df = count_by_boundary(
        ensure_min_partitions(read_corpus_table(spark, data_dir, "documents")),
        PieceModel.load(model_path),
    )
    sentences = F.posexplode("section_tokens").alias("sentence_no", "sentence")
    sentences_df = counts_df.select(
        "doc_id", F.col("n_tokens").alias("doc_tokens"), sentences
    )
    return sentences_df.select("doc_id", "sentence_no", "sentence.*", "doc_tokens")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree language model and under a unigram baseline."""
    docs = ensure_min_partitions(
        read_corpus_table(spark, data_dir, "documents")
    ).withColumn("held_out", in_fold(1, 5))
    model = SuffixTreeModel.fit(docs.filter("NOT held_out"))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    scored_df = score_texts(model, docs, keep=["doc_id", "held_out"])
    return scored_df.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component of near duplicates."""
    groups_df = near_duplicate_groups(
        ensure_min_partitions(read_corpus_table(spark, data_dir, "documents"))
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII spans in each document. The four per-kind counts and the digest cover pattern matches only."""
    docs = read_corpus_table(spark, data_dir, "documents")

    def count_spans(kind: str) -> Column:
        return _size_as_long(
            F.filter("pattern_spans", lambda span: span["kind"] == kind)
        ).alias(f"n_{kind}")

    def format_spans(spans_col: str) -> Column:
        return F.transform(
            spans_col,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )

    return (
        PiiModel.bootstrap(docs)
        .find(ensure_min_partitions(docs))
        .select(
            "doc_id",
            *map(count_spans, ["email", "ip", "card", "phone"]),
            _sha256_digest(format_spans("pattern_spans")).alias("base_sha256"),
            F.array_join(format_spans("spans"), ",").alias("spans"),
            (_size_as_long("spans") - _size_as_long("pattern_spans")).alias("n_added"),
        )
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by quantized inner product for each vector whose id is a multiple of 100."""
    vectors_df = materialize(
        quantize(
            read_corpus_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
        )
    )
    neighbours_df = BlockIndex.build(vectors_df).search(
        vectors_df.filter(F.col("id") % 100 == 0), k=10
    )
    return neighbours_df.withColumnRenamed("candidate_id", "vec_id")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors (same label, cosine similarity >= 0.93) and pick one to keep per group."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def token_alignment(
    spark: SparkSession,
    data_dir: str,
    a_path: str | None = None,
    b_path: str | None = None,
) -> DataFrame:
    """Align each document's tokens across two tokenizers and score the alignment links by corpus frequency."""
    tokenizers = TokenizerPair.load(a_path, b_path)
    count_cols = ["n_a", "n_b", "n_groups", "n_links"]
    docs = ensure_min_partitions(read_corpus_table(spark, data_dir, "documents"))
    aligned_df = align_tokens(
        docs, tokenizers, [*count_cols, "groups", "pairs", "pair_links"]
    )
    digest = (
        F.when(F.col("n_groups") > 0, F.sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    summary_df = aligned_df.select("doc_id", *count_cols, digest, "pairs", "pair_links")
    materialized_df = write_and_reload_table(
        summary_df, new_work_dir(spark, "alignment")
    )
    scored_df = score_links(materialized_df, count_pairs(materialized_df, tokenizers))
    return scored_df.select(
        "doc_id", *count_cols, "n_best", "count_sum", "groups_sha256"
    )


def _size_as_long(array_col: str | Column) -> Column:
    return F.size(array_col).cast("long")


def _sha256_digest(strings: Column) -> Column:
    return F.sha2(F.concat_ws(",", strings), 256)


def _select_predictions(
    scored_df: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
