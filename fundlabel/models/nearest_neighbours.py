"""K-nearest-neighbours classification."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlabel.features.featurizer import FEATURE_KEY_COL, FEATURES_COL, FeatureSource
from fundlabel.functions.vectors import string_array_literal
from fundlabel.models.classifier import PROBABILITIES_COL, PREDICTIONS_COL, Classifier
from fundlabel.models.training_set import TrainingSet, index_column
from fundlabel.operators.cells import ProbeSettings
from fundlabel.operators.joins import salted_join
from fundlabel.operators.neighbours import NeighbourIndex
from fundlabel.operators.ranking import top_k_per_group
from fundlabel.runtime import materialize, ensure_min_partitions
from fundlabel.storage.filesystem import Folder

DEFAULT_K = 5


class NearestNeighbours(Classifier):
    """Predicts each target by majority vote of the k nearest training records labelled for it.

    Distance ties are broken by the smaller ``row_id``, and vote ties by the label that appeared first in training.
    The confidence is the winning label's vote share. The fitted state is a DataFrame and is never collected.
    """

    def __init__(self, index: NeighbourIndex):
        self.index = index

    @classmethod
    def fit(cls, training: TrainingSet, k: int = DEFAULT_K) -> Self:
        return cls(
            _build_index(
                training, [F.col(target).isNotNull() for target in training.labels], k
            )
        )

    def classify(self, prepared: DataFrame, featurizer: FeatureSource) -> DataFrame:
        return self._vote(
            prepared,
            featurizer,
            lambda votes, _: _majority_vote(votes),
            PREDICTIONS_COL,
        )

    def weigh_classes(
        self,
        prepared: DataFrame,
        featurizer: FeatureSource,
        n_classes: Mapping[str, int],
    ) -> DataFrame:
        def compute_vote_shares(votes: Column, target: str) -> Column:
            classes = F.sequence(F.lit(0), F.lit(n_classes[target] - 1))
            n_votes = F.size(votes)
            return F.transform(
                classes,
                lambda idx: F.try_divide(
                    n_votes - F.size(F.array_remove(votes, idx)), n_votes
                ),
            )

        return self._vote(prepared, featurizer, compute_vote_shares, PROBABILITIES_COL)

    def _vote(
        self,
        prepared: DataFrame,
        featurizer: FeatureSource,
        agg_votes: Callable[[Column, str], Column],
        output_col: str,
    ) -> DataFrame:
        targets = (
            self.index.points.select(F.inline("members")).select("classes.*").columns
        )
        keyed_df = materialize(featurizer.with_feature_key(prepared))
        votes_df = (
            self.index.search(_get_distinct_vectors(keyed_df, featurizer))
            .groupBy(F.col("key").alias(FEATURE_KEY_COL))
            .agg(
                *(
                    F.collect_list(
                        F.when(F.col("pool") == pool, F.col("member.classes")[target])
                    ).alias(target)
                    for pool, target in enumerate(targets)
                )
            )
        )
        result = F.struct(
            *(agg_votes(F.col(target), target).alias(target) for target in targets)
        )
        return salted_join(
            keyed_df,
            votes_df.select(FEATURE_KEY_COL, result.alias(output_col)),
            [FEATURE_KEY_COL],
            "left",
        )

    def save(self, folder: Folder) -> None:
        self.index.save(folder)

    @classmethod
    def load(cls, folder: Folder) -> Self:
        return cls(NeighbourIndex.load(folder))


def label_by_nearest_neighbours(
    training: TrainingSet,
    records: DataFrame,
    k: int = DEFAULT_K,
    probes: ProbeSettings | None = ProbeSettings(),
) -> DataFrame:
    """Add ``neighbour_ids`` and ``distances`` of the k nearest fully labelled records, and their vote per target.

    The search is approximate unless ``probes`` is None; the reported distances are always exact.
    """
    featurizer = training.featurizer
    index = _build_index(
        training,
        [reduce(and_, (F.col(target).isNotNull() for target in training.labels))],
        k,
    )
    keyed_df = materialize(featurizer.with_feature_key(featurizer.prepare(records)))
    neighbours_df = (
        index.search(_get_distinct_vectors(keyed_df, featurizer), probes)
        .groupBy(F.col("key").alias(FEATURE_KEY_COL))
        .agg(
            F.sort_array(
                F.collect_list(F.struct("distance", "member.row_id", "member.classes"))
            ).alias("_nearest")
        )
    )
    predictions = (
        F.get(
            string_array_literal(labels),
            _majority_vote(F.col("_nearest.classes")[target])["index"],
        ).alias(f"{target}_pred")
        for target, labels in training.labels.items()
    )
    return salted_join(keyed_df, neighbours_df, [FEATURE_KEY_COL], "left").select(
        *records.columns,
        F.coalesce("_nearest.row_id", F.array()).alias("neighbour_ids"),
        F.coalesce("_nearest.distance", F.array()).alias("distances"),
        *predictions,
    )


def _build_index(
    training: TrainingSet, pool_filters: Sequence[Column], k: int
) -> NeighbourIndex:
    """Index the training records, with one candidate pool per filter condition."""
    featurizer = training.featurizer
    input_cols = [FEATURE_KEY_COL, *featurizer.inputs]
    pool = F.explode(
        F.array_compact(
            F.array(*(F.when(condition, i) for i, condition in enumerate(pool_filters)))
        )
    )
    classes = F.struct(
        *(F.col(index_column(target)).alias(target) for target in training.labels)
    )
    candidates_df = (
        featurizer.with_feature_key(
            featurizer.prepare(ensure_min_partitions(training.records))
        )
        .select(*input_cols, "row_id", *training.label_indexes(), pool.alias("pool"))
        .select(*input_cols, "row_id", "pool", classes.alias("classes"))
    )
    # Ties are broken by row id, so only the first k records with identical features can ever be neighbours.
    members_df = (
        top_k_per_group(candidates_df, [FEATURE_KEY_COL, "pool"], ["row_id"], k)
        .groupBy(*input_cols)
        .agg(
            F.sort_array(F.collect_list(F.struct("pool", "row_id", "classes"))).alias(
                "members"
            )
        )
    )
    return NeighbourIndex.build(
        featurizer.with_features(members_df).select("members", *_point_columns()), k
    )


def _get_distinct_vectors(keyed_df: DataFrame, featurizer: FeatureSource) -> DataFrame:
    distinct_df = keyed_df.select(FEATURE_KEY_COL, *featurizer.inputs).distinct()
    return featurizer.with_features(distinct_df).select(
        F.col(FEATURE_KEY_COL).alias("key"), *_point_columns()
    )


def _point_columns() -> list[Column]:
    return [
        F.col(FEATURES_COL)["dense"].alias("vector"),
        F.col(FEATURES_COL)["active"].alias("active"),
    ]


def _majority_vote(votes: Column) -> Column:
    """Return the most frequent class in an array (lowest index on ties) and its vote share; nulls if it is empty."""

    def sort_key(candidate: Column) -> Column:
        n_against = F.size(F.array_remove(votes, candidate))
        return F.struct(n_against.alias("against"), candidate.alias("index"))

    winner = F.array_min(F.transform(votes, sort_key))
    vote_share = F.try_divide(F.size(votes) - winner["against"], F.size(votes))
    return F.struct(winner["index"].alias("index"), vote_share.alias("confidence"))
