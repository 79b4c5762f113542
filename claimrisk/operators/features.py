"""Feature encoding: category vocabularies, indicator slots and one feature vector.

The vocabularies of all categorical columns are fitted in ONE aggregation
(the columns are stacked into (column_name, value) pairs and counted
together); only the vocabularies - bounded by the number of distinct category
values - reach the driver. They become MLlib stages
(``StringIndexerModel`` + ``OneHotEncoder`` + ``VectorAssembler``) wrapped in
a ``PipelineModel`` that also derives the calendar flags with a
``SQLTransformer``, so one saved model scores raw claim rows.

Vocabulary order: descending count, ties by ascending code point order of the
value. Values are compared as stored: case and blanks matter. Null is not a
vocabulary value; null and unseen values get the index k (vocabulary size),
whose indicator slots are all zero (the encoder drops that last slot).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
    VectorSlicer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CATEGORICAL = ("brand", "region", "claim_type")
NUMERIC = ("store_age_years", "is_weekend", "is_winter")
# Raw claim columns (and Spark types) a feature pipeline needs to score a claim.
RAW_INPUTS = (
    ("brand", "string"),
    ("region", "string"),
    ("claim_type", "string"),
    ("store_age_years", "int"),
    ("incident_date", "date"),
)

CALENDAR_SQL = (
    "SELECT *, "
    "CAST(CASE WHEN dayofweek(incident_date) IN (1, 7) THEN 1 ELSE 0 END AS INT) AS is_weekend, "
    "CAST(CASE WHEN month(incident_date) IN (12, 1, 2, 3) THEN 1 ELSE 0 END AS INT) AS is_winter "
    "FROM __THIS__"
)


def vocabulary_counts(df: DataFrame, cols: Sequence[str] = CATEGORICAL) -> DataFrame:
    """Vocabulary of each column: (column_name, value, claims, category_index).

    One pass: the columns are stacked into pairs and counted by one grouped
    aggregation with map-side combine; the ranking window then runs over the
    small aggregated table only.
    """
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                for c in cols
            ]
        )
    )
    counted = (
        df.select(pairs.alias("p"))
        .select("p.column_name", "p.value")
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("claims"))
    )
    w = Window.partitionBy("column_name").orderBy(F.col("claims").desc(), F.col("value").asc())
    return counted.select(
        "column_name",
        "value",
        (F.row_number().over(w) - 1).cast("int").alias("category_index"),
        "claims",
    )


def collect_vocabularies(vocab: DataFrame, cols: Sequence[str] = CATEGORICAL) -> dict[str, list[str]]:
    """Fitted vocabularies as the label lists that MLlib's stages are made of, ordered by index."""
    rows = vocab.select("column_name", "value", "category_index").collect()
    out: dict[str, list[str]] = {c: [] for c in cols}
    for r in sorted(rows, key=lambda r: (r["column_name"], r["category_index"])):
        out.setdefault(r["column_name"], []).append(r["value"])
    return out


def fit_vocabularies(df: DataFrame, cols: Sequence[str] = CATEGORICAL) -> dict[str, list[str]]:
    """Fit the vocabulary of each categorical column over ``df``."""
    return collect_vocabularies(vocabulary_counts(df, cols), cols)


def _indexers(vocabularies: dict[str, list[str]], cols: Sequence[str]) -> list[StringIndexerModel]:
    # One model per column: a multi-column model built from labels pads
    # shorter vocabularies with nulls, which breaks the encoder metadata.
    return [
        StringIndexerModel.from_labels(
            vocabularies[c], inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep"
        )
        for c in cols
    ]


def feature_pipeline(
    vocabularies: dict[str, list[str]],
    categorical: Sequence[str] = CATEGORICAL,
    numeric: Sequence[str] = NUMERIC,
    out: str = "features",
    sample: DataFrame | None = None,
    drop_base_level: bool = False,
) -> PipelineModel:
    """Fitted feature pipeline: calendar flags, indexers, one-hot encoders, assembler.

    The result is a plain ``PipelineModel`` (saveable, loadable) that turns
    raw claim rows into ``out``: one indicator slot per vocabulary value of
    each categorical column in order, then the numeric columns. A null
    numeric value is an error, as in ``VectorAssembler``.

    ``drop_base_level`` removes each categorical column's first (most
    frequent) slot: with an intercept and no penalty the full set of
    indicators is collinear, and the dropped level becomes the base every
    other level's coefficient is relative to.
    """
    cal = SQLTransformer(statement=CALENDAR_SQL)
    idx = _indexers(vocabularies, categorical)
    enc = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in categorical],
        outputCols=[f"{c}_vec" for c in categorical],
        dropLast=True,
    )
    asm = VectorAssembler(
        inputCols=[f"{c}_vec" for c in categorical] + list(numeric),
        outputCol=f"{out}_all" if drop_base_level else out,
        handleInvalid="error",
    )
    # The encoder learns slot counts from the indexer's column metadata; an
    # empty frame with the raw schema is enough, so no data pass is made.
    if sample is None:
        raise ValueError("feature_pipeline needs a sample frame with the raw schema")
    indexed = cal.transform(sample.limit(0))
    for stage in idx:
        indexed = stage.transform(indexed)
    enc_model = enc.fit(indexed)
    stages = [cal, *idx, enc_model, asm]
    if drop_base_level:
        keep = [slot for slot, _ in slot_terms(vocabularies, categorical, numeric, drop_base_level=True)]
        stages.append(VectorSlicer(inputCol=f"{out}_all", outputCol=out, indices=keep))
    return PipelineModel(stages=stages)


def slot_terms(
    vocabularies: dict[str, list[str]],
    categorical: Sequence[str] = CATEGORICAL,
    numeric: Sequence[str] = NUMERIC,
    drop_base_level: bool = False,
) -> list[tuple[int, str]]:
    """(slot, term) of every feature slot: '<column>=<value>' or the numeric column name.

    With ``drop_base_level`` the slots of each column's first value are left
    out; the slot numbers still refer to the full assembled vector.
    """
    terms = []
    for c in categorical:
        for i, v in enumerate(vocabularies[c]):
            terms.append(None if drop_base_level and i == 0 else f"{c}={v}")
    terms.extend(numeric)
    return [(slot, t) for slot, t in enumerate(terms) if t is not None]


def features_as_array(df: DataFrame, col: str = "features") -> DataFrame:
    """Replace the vector column by an array of doubles (output boundary only)."""
    return df.withColumn(col, vector_to_array(F.col(col)))


def assembled_slots(rows: DataFrame, key: str = "claim_id") -> DataFrame:
    """The non-zero slots of the feature vectors of ``rows``, without building the vectors.

    Joins each category value with its vocabulary entry, so a vocabulary of any
    size stays on the cluster. Slots are numbered as by :func:`feature_pipeline`
    with vocabularies fitted on the same rows.
    """
    vocab = vocabulary_counts(rows)
    sizes = {r["column_name"]: r["count"] for r in vocab.groupBy("column_name").count().collect()}
    first = [sum(sizes.get(c, 0) for c in CATEGORICAL[:i]) for i in range(len(CATEGORICAL) + 1)]
    pairs = F.array(
        *(F.struct(F.lit(c).alias("column_name"), F.lit(n).alias("first"), F.col(c).alias("value")) for c, n in zip(CATEGORICAL, first, strict=False))
    )
    values = rows.select(key, F.explode(pairs).alias("p")).select(key, "p.*")
    indicators = values.join(vocab, ["column_name", "value"]).select(
        key, (F.col("first") + F.col("category_index")).cast("int").alias("slot"), F.lit(1.0).alias("value")
    )
    day, month = F.dayofweek("incident_date"), F.month("incident_date")
    numeric = {
        "store_age_years": F.col("store_age_years"),
        "is_weekend": F.coalesce(day.isin(1, 7), F.lit(False)),
        "is_winter": F.coalesce(month.isin(12, 1, 2, 3), F.lit(False)),
    }
    numbers = F.array(*(F.struct(F.lit(first[-1] + i).alias("slot"), numeric[c].cast("double").alias("value")) for i, c in enumerate(NUMERIC)))
    return indicators.union(rows.select(key, F.inline(numbers)).where("value != 0"))


def nonzero_slots(df: DataFrame, key: str = "claim_id", col: str = "features") -> DataFrame:
    """One row per (key, slot) with a non-zero value of the feature vector."""
    arr = vector_to_array(F.col(col))
    return (
        df.select(key, F.posexplode(arr).alias("slot", "value"))
        .where(F.col("value") != 0.0)
        .select(key, F.col("slot").cast("int"), "value")
    )
