"""The modelling table: distinct claims turned into one feature vector per claim.

Shared by the feature, model and scoring jobs. Claims with a null store age
cannot be assembled into a vector; they are set apart (quarantined) rather
than silently imputed. Vocabularies are fitted over the rows that are
modelled, in one aggregation, and the fitted feature pipeline is kept so
that saved models can score raw claims.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.functions.flags import above_flag
from claimrisk.operators.features import (
    CATEGORICAL,
    NUMERIC,
    collect_vocabularies,
    feature_pipeline,
    slot_terms,
    vocabulary_counts,
)
from claimrisk.operators.split import split_label
from claimrisk.sources.tables import distinct_claims, load

FEATURE_INPUTS = ["brand", "region", "claim_type", "store_age_years", "incident_date"]
MODELLING_COLUMNS = ["claim_id", "total_claim_cost", "is_litigated", "features"]


@dataclass
class Modelling:
    """Fitted feature state and the modelling table built from claims."""

    rows: DataFrame  # distinct claims with non-null store age (persisted)
    quarantine: DataFrame  # claim_id, reason for claims that cannot be assembled
    vocab_counts: DataFrame  # column_name, value, category_index, claims
    vocabularies: dict[str, list[str]]
    pipeline: PipelineModel  # raw claim columns -> features vector
    featurized: DataFrame  # rows plus features (vector) and split

    @property
    def table(self) -> DataFrame:
        """claim_id, total_claim_cost, is_litigated, features (vector with slot metadata)."""
        return self.featurized.select(
            "claim_id",
            "total_claim_cost",
            above_flag("total_claim_cost").alias("is_litigated"),
            "features",
        )

    def terms(self) -> list[tuple[int, str]]:
        return slot_terms(self.vocabularies)

    def release(self) -> None:
        """Drop the cached rows; frames built on them recompute from the claims if used."""
        self.rows.unpersist()


def build_modelling(
    claims: DataFrame,
    extra_cols: Sequence[str] = (),
    fit_on_split: str | None = None,
) -> Modelling:
    """Fit vocabularies and the feature pipeline; featurize every assemblable claim.

    ``fit_on_split`` = 'train' fits the vocabularies on the training split
    only (values unseen in training then get all-zero slots).
    """
    cols = ["total_claim_cost", *FEATURE_INPUTS, *[c for c in extra_cols if c not in FEATURE_INPUTS]]
    distinct = distinct_claims(claims, cols)
    rows = (
        distinct.where(F.col("store_age_years").isNotNull())
        .withColumn("split", split_label("claim_id"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    quarantine = distinct.where(F.col("store_age_years").isNull()).select(
        "claim_id", F.lit("age_null").alias("reason")
    )
    fit_rows = rows if fit_on_split is None else rows.where(F.col("split") == fit_on_split)
    counts = vocabulary_counts(fit_rows, CATEGORICAL)
    vocabularies = collect_vocabularies(counts, CATEGORICAL)
    pipeline = feature_pipeline(vocabularies, CATEGORICAL, NUMERIC, "features", sample=rows)
    featurized = pipeline.transform(rows)
    return Modelling(rows, quarantine, counts, vocabularies, pipeline, featurized)


def modelling_from_tables(spark: SparkSession, tables_dir: str, extra_cols: Sequence[str] = (),
                          fit_on_split: str | None = None) -> Modelling:
    """:func:`build_modelling` over the claims table of a folder of tables."""
    return build_modelling(load(spark, tables_dir, "claims"), extra_cols, fit_on_split)


def training_sets(
    m: Modelling, label: str = "total_claim_cost", extra_cols: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """(train, test) rows of the modelling table usable as Gamma labels (cost > 0).

    ``extra_cols`` (claim columns such as store_age_years) ride along for
    reporting; models only read ``features``.
    """
    base = m.featurized.where(F.col(label).isNotNull() & (F.col(label) > 0)).select(
        "claim_id", "features", label, "split", *extra_cols
    )
    return base.where(F.col("split") == "train"), base.where(F.col("split") == "test")
