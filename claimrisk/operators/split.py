"""Reproducible train/test split by a hash draw of the row key.

``randomSplit`` depends on partitioning and row order; a filter on
``uniform(key, 'split')`` does not, so the same claim always lands in the
same split whatever the cluster layout or the other rows present. The split
is a projection: no shuffle, and filters on it push down with the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimrisk.functions.draws import uniform

TRAIN_SHARE = 0.8


def split_label(
    key: str,
    weights: Sequence[float] = (0.8, 0.2),
    names: Sequence[str] = ("train", "test"),
    salt: str = "split",
    seed: int = 42,
) -> Column:
    """Name of the split of each row: cumulative thresholds over one draw."""
    if len(weights) != len(names):
        raise ValueError("one name per weight")
    total = float(sum(weights))
    u = uniform(key, salt, seed)
    expr = None
    cum = 0.0
    for w, name in zip(weights[:-1], names[:-1], strict=True):
        cum += w / total
        expr = F.when(u < F.lit(cum), name) if expr is None else expr.when(u < F.lit(cum), name)
    return F.lit(names[-1]) if expr is None else expr.otherwise(names[-1])


def with_split(df: DataFrame, key: str = "claim_id", out: str = "split", **kw) -> DataFrame:
    """Append the split name as column ``out``."""
    return df.withColumn(out, split_label(key, **kw))


def train_test_split(
    df: DataFrame, key: str = "claim_id", train_share: float = TRAIN_SHARE, seed: int = 42
) -> tuple[DataFrame, DataFrame]:
    """(train, test): disjoint and exhaustive, train when the draw is below ``train_share``."""
    u = uniform(key, "split", seed)
    return df.where(u < F.lit(train_share)), df.where(u >= F.lit(train_share))
