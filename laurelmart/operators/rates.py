"""A model that predicts a binary outcome from hierarchically smoothed rates in the training data.

The features are a few categorical columns, most predictive first. They group the rows into increasingly
fine cells, and each cell's rate is shrunk towards that of its parent, so a sparse cell backs off
to a more reliable estimate. Training takes one aggregation, regardless of the row count.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laurelmart import schemas
from laurelmart.functions.literals import collection_literal
from laurelmart.session import create_literal_df
from laurelmart.sources.warehouse import Table, Warehouse

# The model is embedded in the query plan as a literal, which limits the number of cells.
MAX_CELLS = 5_000

# The probability predicted when there is no training data.
DEFAULT_PRIOR = 0.5

MODEL_SCHEMA = schemas.schema(
    features=schemas.STRING, cell=schemas.STRING, rate=schemas.DOUBLE
)


def _feature_labels(features: Sequence[str]) -> list[Column]:
    return [F.coalesce(F.col(name).cast("string"), F.lit("none")) for name in features]


@dataclass(frozen=True)
class RateModel:
    """The positive rate of each cell, keyed by its slash-separated feature values."""

    features: tuple[str, ...]
    rates: Mapping[str, float]

    def probability(self) -> Column:
        """Return the rate of the most specific known cell that each row matches."""
        rates = collection_literal(self.rates, "map<string,double>")
        labels = _feature_labels(self.features)
        backoff_rates = [
            rates[F.concat_ws("/", *labels[:depth])]
            for depth in range(len(labels), 0, -1)
        ]
        return F.coalesce(*backoff_rates, F.lit(self.rates[""]))

    def baseline(self) -> RateModel:
        """Return a baseline model that uses only the first feature."""
        return RateModel(self.features[:1], self.rates)

    def save(self, warehouse: Warehouse, name: str) -> None:
        """Publish the model as the table ``name``."""
        features = "/".join(self.features)
        rows = [
            {"features": features, "cell": cell, "rate": rate}
            for cell, rate in self.rates.items()
        ]
        warehouse.replace(
            Table(name, MODEL_SCHEMA),
            create_literal_df(warehouse.spark, rows, MODEL_SCHEMA).coalesce(1),
        )

    @classmethod
    def load(cls, warehouse: Warehouse, name: str) -> RateModel:
        """Load the model from the table ``name``."""
        rows = warehouse.read(Table(name, MODEL_SCHEMA)).collect()
        if not rows:
            raise LookupError(f"no model has been saved as {name}")
        return cls(
            tuple(rows[0].features.split("/")), {row.cell: row.rate for row in rows}
        )


@dataclass(frozen=True)
class OutcomeCounts:
    """Counts of training rows and positive labels for each cell at each level of the hierarchy."""

    features: tuple[str, ...]
    rows: Counter[tuple[str, ...]]
    positives: Counter[tuple[str, ...]]

    @classmethod
    def of(
        cls, train_df: DataFrame, label_col: str, features: Sequence[str]
    ) -> OutcomeCounts:
        """Count the outcomes in ``train_df``. Raise ValueError if the features have too many combinations."""
        cells = (
            train_df.groupBy(*_feature_labels(features))
            .agg(F.count("*"), F.count_if(label_col))
            .limit(MAX_CELLS + 1)
            .collect()
        )
        if len(cells) > MAX_CELLS:
            raise ValueError(
                f"the features {features} have over {MAX_CELLS} combinations; group their values"
            )
        row_counts, positive_counts = Counter(), Counter()
        for *values, row_count, positive_count in cells:
            for depth in range(len(values) + 1):
                row_counts[tuple(values[:depth])] += row_count
                positive_counts[tuple(values[:depth])] += positive_count
        return cls(tuple(features), row_counts, positive_counts)

    def model(self, pull: float = 20.0, unseen: float | None = None) -> RateModel:
        """Fit a model that smooths each cell's rate towards its parent's, with a pseudocount of ``pull``.

        The cells of the first feature are not smoothed. An unknown value of that feature gets ``unseen``
        if given, otherwise the overall rate.
        """
        rates = {(): DEFAULT_PRIOR}
        for cell in sorted(self.rows, key=len):
            prior_weight = pull if len(cell) > 1 else 0.0
            rates[cell] = (self.positives[cell] + prior_weight * rates[cell[:-1]]) / (
                self.rows[cell] + prior_weight
            )
        if unseen is not None:
            rates[()] = unseen
        return RateModel(
            self.features, {"/".join(cell): rate for cell, rate in rates.items()}
        )


def mean_squared_error(probability: Column, label_col: str) -> Column:
    """Return an aggregate for the mean squared error (Brier score) of ``probability`` against a boolean label."""
    return F.avg(F.pow(probability - F.col(label_col).cast("double"), 2))
