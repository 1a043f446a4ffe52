"""One-hot encoding for categorical attributes."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlabel.functions.vectors import position_in, string_array_literal

MAX_CATEGORIES = 20_000


@dataclass(frozen=True)
class Indicators:
    """One-hot encoder with each attribute's categories in code-point order. Null and unseen values encode as zeros."""

    categories: dict[str, list[str]] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        records: DataFrame,
        attributes: Sequence[str],
        max_categories: int = MAX_CATEGORIES,
    ) -> Self:
        """Learn a category for every distinct non-null value, including empty strings and unlisted codes.

        Each category increases the model size, so exceeding ``max_categories`` raises an error. Categories are
        never dropped.
        """
        if not attributes:
            return cls()
        values_df = (
            records.unpivot([], list(attributes), "attribute", "value")
            .dropna()
            .distinct()
        )
        rows = values_df.limit(max_categories + 1).collect()
        if len(rows) > max_categories:
            raise ValueError(
                f"More than {max_categories} distinct values in {attributes}; see max_categories."
            )
        return cls(
            {
                name: sorted(row.value for row in rows if row.attribute == name)
                for name in attributes
            }
        )

    @property
    def attributes(self) -> list[str]:
        return list(self.categories)

    @property
    def names(self) -> list[str]:
        """The indicator names, such as ``maturity_01``."""
        return [
            f"{attribute}_{value}"
            for attribute, values in self.categories.items()
            for value in values
        ]

    def positions(self) -> Column:
        """Return the sorted indices of a row's nonzero indicators, at most one per attribute."""
        offsets = accumulate(map(len, self.categories.values()), initial=0)
        indices = (
            position_in(values, F.col(name)) + next(offsets)
            for name, values in self.categories.items()
        )
        return F.array_compact(F.array(*indices).cast("array<int>"))

    def values(self) -> Column:
        """Return a row's indicators as a dense 0/1 array for export. Models use ``positions`` instead."""

        def encode_attribute(attribute: str) -> Column:
            categories = string_array_literal(self.categories[attribute])
            return F.transform(
                categories,
                lambda category: category.eqNullSafe(F.col(attribute)).cast("int"),
            )

        return F.concat(*map(encode_attribute, self.categories))

    def active_names(self) -> Column:
        """Return the names of a row's nonzero indicators."""
        return F.transform(
            self.positions(),
            lambda position: F.get(string_array_literal(self.names), position),
        )
