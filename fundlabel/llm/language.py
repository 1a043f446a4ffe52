"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalised TF-IDF vector of hashed character n-grams. Spherical k-means fits several
centroids per language, so different scripts, dialects and genres need not share one mean. A text is assigned to the
centroid with the highest cosine similarity, and rejected if it is much further away than that language's training
texts are.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlabel.functions.matrices import from_matrix, to_matrix, normalize_rows
from fundlabel.llm.arrays import offsets_to_row_indices, row_sums, count_unique
from fundlabel.llm.mapping import annotate, sanitize_text, chunk_slices
from fundlabel.llm.samples import SampleSize, sample_texts_per_label
from fundlabel.llm.texts import (
    SPACE,
    hash_character_ngrams,
    byte_to_char_offsets,
    to_code_points,
    join_texts,
    map_characters,
)

UNDETERMINED = "und"
NGRAM_SIZES = range(1, 4)
BITS = 16
LENGTH_CLASSES = BITS + 2
"""Texts are binned by the bit length of their distinct n-gram count, because short texts are far from any centroid."""

_RESULT_SCHEMA = "nearest_language string, similarity double, length_class int, rejected boolean, language string"
_LETTER_FLAG = 1 << 31


@dataclass(frozen=True)
class LanguageSettings:
    clusters: int = 4
    rounds: int = 8
    sample: SampleSize = SampleSize(rows=1_000, bytes=4 * 2**20)
    """Maximum number of documents and bytes sampled per language for clustering."""
    deviations: float = 4.0
    min_margin: float = 0.1
    """The rejection threshold is the mean distance plus ``deviations`` standard deviations, or this margin if larger."""
    max_languages: int = 256
    """Limits the size of the broadcast centroids (256 KB each). Exceeding it raises an error."""
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    idf: np.ndarray
    centroids: np.ndarray
    """One column per centroid."""
    languages: np.ndarray
    """The language of each centroid, in ascending order."""
    radii: np.ndarray
    """Cosine distance at or above which a text is rejected, indexed by centroid and length class."""

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        label: str = "lang",
        settings: LanguageSettings = LanguageSettings(),
        key: str = "doc_id",
        text: str = "text",
    ) -> "LanguageModel":
        """Fit the model on documents with a non-null label. Texts without letters contribute no features.

        Document frequencies and rejection thresholds use all labelled documents, while centroids use a bounded sample.
        Very long texts are sampled last, but a language that has only such texts is still learned.
        """
        labelled_df = docs.select(
            F.col(key).alias("key"),
            F.col(label).cast("string").alias("label"),
            sanitize_text(text).alias("text"),
        ).filter(F.col("label").isNotNull())
        if labelled_df.select("label").distinct().count() > settings.max_languages:
            raise ValueError(
                f"{label} has more than {settings.max_languages} values; raise max_languages."
            )
        idf = _inverse_document_frequencies(labelled_df)
        sample_df = sample_texts_per_label(
            labelled_df, F.col("label"), settings.sample, "key", "text", settings.seed
        )
        centroid_table = (
            sample_df.groupBy("label")
            .applyInArrow(
                lambda rows: _fit_spherical_kmeans(rows, idf, settings),
                "label string, number int, centroid array<float>",
            )
            .toArrow()
            .sort_by([("label", "ascending"), ("number", "ascending")])
        )
        centroids = np.ascontiguousarray(
            to_matrix(centroid_table["centroid"])
            .reshape(len(centroid_table), 1 << BITS)
            .T
        )
        model = cls(
            idf,
            centroids,
            np.array(centroid_table["label"].to_pylist(), str),
            np.ones((len(centroid_table), LENGTH_CLASSES)),
        )
        return replace(model, radii=model._measure_radii(labelled_df, settings))

    def identify(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``nearest_language``, its cosine ``similarity``, ``length_class``, ``rejected`` and ``language``.

        ``language`` is the nearest language, or ``und`` if the text is rejected. Null texts and texts without letters
        get ``und`` in both columns and similarity 0, as do all texts if the model has no centroids. Ties are broken
        alphabetically by language. Existing columns with the same names are replaced.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(self))
        return annotate(
            docs,
            [sanitize_text(text)],
            lambda: LanguageModel(**broadcast_model.value)._nearest,
            _RESULT_SCHEMA,
        )

    def _nearest(self, texts: pa.Array) -> dict[str, np.ndarray]:
        vectors = _Vectors.count(texts).weighted(self.idf)
        length_class = np.frexp(np.diff(vectors.offsets))[1]
        nearest = np.full(len(texts), UNDETERMINED, object)
        similarity = np.zeros(len(texts))
        rejected = np.ones(len(texts), bool)
        if len(self.languages):
            cosines = vectors.cosines(self.centroids)
            best_centroid = cosines.argmax(axis=1)
            similarity = cosines.max(axis=1).astype(float).round(6).clip(0, 1)
            nearest = np.where(
                length_class > 0, self.languages[best_centroid], UNDETERMINED
            )
            rejected = 1 - similarity >= self.radii[best_centroid, length_class]
        return {
            "nearest_language": nearest,
            "similarity": similarity,
            "length_class": length_class,
            "rejected": rejected,
            "language": np.where(rejected, UNDETERMINED, nearest),
        }

    def _measure_radii(
        self, labelled_df: DataFrame, settings: LanguageSettings
    ) -> np.ndarray:
        """Compute rejection radii. A length class with under five texts uses the next shorter class's radius, or 1 if none."""
        distance = 1 - F.col("similarity")
        margin = F.greatest(
            settings.deviations * F.stddev(distance), F.lit(settings.min_margin)
        )
        radii_df = (
            self.identify(labelled_df)
            .filter(F.col("nearest_language") == F.col("label"))
            .groupBy("length_class", "label")
            .agg(
                F.round(F.avg(distance) + margin, 6).alias("radius"),
                F.count("*").alias("n"),
            )
            .filter("n >= 5")
        )
        radii = np.ones_like(self.radii)
        for length_class, language, radius, _ in sorted(radii_df.collect()):
            radii[self.languages == language, length_class:] = min(radius, 1)
        return radii


@dataclass(frozen=True)
class _Vectors:
    """Sparse vectors in CSR layout, one row per text."""

    buckets: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def count(cls, texts: pa.Array) -> "_Vectors":
        """Count the hashed n-grams in each text. Texts without letters produce empty vectors."""
        joined, byte_offsets = join_texts(texts, b" ")
        offsets = byte_to_char_offsets(np.frombuffer(joined, np.uint8), byte_offsets)
        code_points = map_characters(
            to_code_points(" " + joined.decode()), _normalize_char, np.uint32
        )
        has_letters = np.repeat(
            row_sums(code_points >= _LETTER_FLAG, offsets), np.diff(offsets)
        )
        row_prefixes = np.arange(len(texts) + 1, dtype=np.uint32) << BITS
        char_prefixes = np.repeat(row_prefixes[:-1], np.diff(offsets))
        ngrams = hash_character_ngrams(code_points, NGRAM_SIZES, BITS)
        keys, counts = count_unique(
            np.concatenate(
                [
                    (char_prefixes | hashes[:-1])[is_valid[:-1] & has_letters]
                    for hashes, is_valid in ngrams
                ]
            )
        )
        return cls(
            (keys & ((1 << BITS) - 1)).astype(np.intp),
            counts,
            np.searchsorted(keys, row_prefixes),
        )

    def weighted(self, idf: np.ndarray) -> "_Vectors":
        values = (1 + np.log(self.values, dtype=np.float32)) * idf[self.buckets]
        values /= np.repeat(
            np.sqrt(row_sums(values**2, self.offsets)), np.diff(self.offsets)
        )
        return replace(self, values=values)

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        row_bounds = pairwise(self.offsets.tolist())
        return np.array(
            [
                self.values[start:end] @ centroids.take(self.buckets[start:end], axis=0)
                for start, end in row_bounds
            ]
        )

    def sums(self, groups: np.ndarray, n_groups: int) -> np.ndarray:
        """Sum the vectors by group into a dense matrix with ``n_groups`` rows."""
        flat_indices = (
            groups[offsets_to_row_indices(self.offsets)] << BITS | self.buckets
        )
        return np.bincount(flat_indices, self.values, n_groups << BITS).reshape(
            n_groups, 1 << BITS
        )


def _normalize_char(character: str) -> int:
    """Lowercase and flag letters, keep combining marks unchanged, and map everything else to a space."""
    category = unicodedata.category(character)[0]
    return (
        ord(character.lower()[0]) | _LETTER_FLAG
        if category == "L"
        else ord(character) if category == "M" else SPACE
    )


def _inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    doc_count_index = 1 << BITS

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(doc_count_index + 1, np.int64)
        for batch in batches:
            counts[doc_count_index] += len(batch)
            for chunk in chunk_slices(batch["text"]):
                counts += np.bincount(
                    _Vectors.count(batch["text"][chunk]).buckets, minlength=len(counts)
                )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts_df = docs.select("text").mapInArrow(
        count_partition, "bucket long, n long"
    )
    totals = partial_counts_df.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.bincount(
        totals["bucket"].to_numpy(), totals["n"].to_numpy(), doc_count_index + 1
    )
    return (
        1 + np.log((1 + counts[doc_count_index]) / (1 + counts[:doc_count_index]))
    ).astype(np.float32)


def _fit_spherical_kmeans(
    sample: pa.Table, idf: np.ndarray, settings: LanguageSettings
) -> pa.Table:
    """Run spherical k-means on one language's sample, starting from a random partition. Empty clusters are dropped."""
    texts = sample.sort_by("draw")["text"].combine_chunks()
    chunks = list(chunk_slices(texts))
    chunk_vectors = [_Vectors.count(texts[chunk]).weighted(idf) for chunk in chunks]
    assignments = [
        np.arange(chunk.start, chunk.stop) % settings.clusters for chunk in chunks
    ]
    for _ in range(settings.rounds):
        sums = sum(
            vectors.sums(cluster_ids, settings.clusters)
            for vectors, cluster_ids in zip(chunk_vectors, assignments)
        )
        centroids = normalize_rows(sums[sums.any(axis=1)]).astype(np.float32)
        if not len(centroids):
            break
        centroid_columns = np.ascontiguousarray(centroids.T)
        assignments = [
            vectors.cosines(centroid_columns).argmax(axis=1)
            for vectors in chunk_vectors
        ]
    labels = pa.repeat(sample["label"][0], len(centroids))
    centroid_ids = np.arange(len(centroids), dtype=np.int32)
    return pa.table(
        {"label": labels, "number": centroid_ids, "centroid": from_matrix(centroids)}
    )
