"""Epidemiological features per municipality, with z-score standardization and PCA."""

import math
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit, zeroifnull

from epiledger.functions.labels import (
    died_of_disease,
    in_trimester,
    is_confirmed,
    is_female,
)
from epiledger.functions.rates import (
    rounded_percentage,
    rounded_ratio,
    zero_if_negligible,
)
from epiledger.operators.cases import (
    RESIDENCE_COLUMN,
    join_complete_cases,
    with_residence,
)
from epiledger.operators.distributions import describe, count_frequencies
from epiledger.operators.grids import create_categories_df
from epiledger.operators.indicators import case_fatality_rate
from epiledger.sources.tables import CaseTables

FEATURES = (
    "total_notificacoes",
    "confirmados",
    "obitos",
    "taxa_confirmacao_pct",
    "taxa_letalidade_pct",
    "media_idade",
    "pct_feminino",
    "pct_gestantes",
)

# Rates over fewer notifications than this are mostly noise.
MIN_NOTIFICATIONS = 10

# Features have at most two decimal places, so scaling by this factor makes them all integers.
_UNITS = 100


def build_municipality_features(
    tables: CaseTables, min_notifications: int = MIN_NOTIFICATIONS
) -> DataFrame:
    """Build volume, confirmation, fatality and demographic features by municipality of residence."""
    total = count("*")
    features_df = (
        join_complete_cases(tables)
        .groupBy(RESIDENCE_COLUMN)
        .agg(
            total.alias("total_notificacoes"),
            count_if(is_confirmed()).alias("confirmados"),
            count_if(died_of_disease()).alias("obitos"),
            rounded_percentage(count_if(is_confirmed()), total).alias(
                "taxa_confirmacao_pct"
            ),
            case_fatality_rate().alias("taxa_letalidade_pct"),
            rounded_ratio(F.sum("idade_anos"), count("idade_anos"), 1).alias(
                "media_idade"
            ),
            rounded_percentage(count_if(is_female()), total).alias("pct_feminino"),
            rounded_percentage(count_if(in_trimester()), total).alias("pct_gestantes"),
        )
        .filter(col("total_notificacoes") >= min_notifications)
    )
    return with_residence(features_df, tables).select(
        col(RESIDENCE_COLUMN).alias("id_municipio"), "nm_municipio", "sg_uf", *FEATURES
    )


def summarize_features(features_df: DataFrame) -> DataFrame:
    """Compute summary statistics for each feature across municipalities, ignoring nulls."""
    unpivoted_df = features_df.select(
        *(col(name).cast("double") for name in FEATURES)
    ).unpivot([], list(FEATURES), "feature", "value")
    stats_df = describe(
        count_frequencies(unpivoted_df, col("value"), "feature"), "feature"
    )
    feature_names_df = create_categories_df(
        features_df.sparkSession, "feature", FEATURES
    )
    return feature_names_df.join(stats_df, "feature", "left").fillna(0, ["value_count"])


@dataclass(frozen=True)
class FeatureSpace:
    """Feature means, population standard deviations and correlations, with nulls treated as 0."""

    size: int
    means: np.ndarray
    deviations: np.ndarray
    correlations: np.ndarray

    @classmethod
    def of(cls, features_df: DataFrame) -> "FeatureSpace":
        """Compute the feature statistics in a single pass.

        Decimal sums are exact and independent of addition order, so reruns cluster identical
        points and a constant feature has a standard deviation of exactly zero.
        """
        num_features = len(FEATURES)
        pairs = list(combinations_with_replacement(range(num_features), 2))
        scaled_df = features_df.selectExpr(
            *(
                f"CAST(nvl({name}, 0) * {_UNITS} AS decimal(18, 0)) AS {name}"
                for name in FEATURES
            )
        )
        totals_df = scaled_df.selectExpr(
            "count(*)",
            *(f"sum({name})" for name in FEATURES),
            *(f"sum({FEATURES[i]} * {FEATURES[j]})" for i, j in pairs),
        )
        row_count, *totals = (int(total or 0) for total in totals_df.first())
        sums = totals[:num_features]
        product_sums = totals[num_features:]
        divisor = max(row_count, 1) * _UNITS
        covariance = np.zeros((num_features, num_features))
        for (i, j), product_sum in zip(pairs, product_sums):
            covariance[i, j] = covariance[j, i] = (
                row_count * product_sum - sums[i] * sums[j]
            ) / divisor**2
        stddevs = np.sqrt(np.diag(covariance))
        safe_stddevs = np.where(stddevs > 0, stddevs, math.inf)
        means = np.array([total / divisor for total in sums])
        return cls(
            row_count, means, stddevs, covariance / np.outer(safe_stddevs, safe_stddevs)
        )

    def standard_scores(self) -> list[Column]:
        """Return a ``z_`` column per feature with mean 0 and variance 1, or 0 if it is constant."""
        scores = []
        for name, mean, stddev in zip(
            FEATURES, self.means.tolist(), self.deviations.tolist()
        ):
            score = (zeroifnull(name) - mean) / stddev if stddev else lit(0.0)
            scores.append(zero_if_negligible(score).alias(f"z_{name}"))
        return scores

    def with_points(self, features_df: DataFrame) -> DataFrame:
        """Add each municipality's ``id`` and its z-score vector ``point``."""
        point = array(*self.standard_scores())
        return features_df.withColumns({"id": col("id_municipio"), "point": point})

    def components(self, num_components: int = 2) -> list[tuple[np.ndarray, float]]:
        """Return the leading principal components and their explained variance ratios.

        Eigenvector signs are arbitrary, so each is oriented with its largest-magnitude entry
        positive.
        """
        variances, eigenvectors = np.linalg.eigh(self.correlations)
        total_variance = variances.sum() or math.inf
        top_components = []
        for variance, eigenvector in zip(
            variances[::-1][:num_components], eigenvectors.T[::-1]
        ):
            magnitudes = np.abs(eigenvector)
            max_index = np.argmax(magnitudes > magnitudes.max() - 1e-12)
            top_components.append(
                (
                    eigenvector * np.sign(eigenvector[max_index]),
                    max(variance, 0.0) / total_variance,
                )
            )
        return top_components

    def with_component_scores(
        self, features_df: DataFrame, num_components: int = 2
    ) -> DataFrame:
        """Add ``pc1``, ``pc2``... and then ``variance_ratio1``, ``variance_ratio2``..."""
        scores, ratios = {}, {}
        for number, (eigenvector, ratio) in enumerate(
            self.components(num_components), start=1
        ):
            terms = (
                col(f"z_{name}") * float(weight)
                for name, weight in zip(FEATURES, eigenvector)
            )
            scores[f"pc{number}"] = zero_if_negligible(sum(terms))
            ratios[f"variance_ratio{number}"] = zero_if_negligible(lit(float(ratio)))
        scored_df = features_df.select("*", *self.standard_scores()).withColumns(
            scores | ratios
        )
        return scored_df.select(*features_df.columns, *scores, *ratios)
