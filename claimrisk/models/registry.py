"""File-based model registry and run records on shared storage.

A registry root holds:

* ``models/<name>/v<version>/model``    - a saved MLlib model (``MLWriter``);
* ``models/<name>/v<version>/features`` - optionally, the fitted feature
  pipeline the model's ``features`` column comes from;
* ``versions/`` - a Parquet table with one row per registered version
  (name, version, run, time, stage, input and output signature, path);
* ``runs/``     - a Parquet table of tracked runs (params and metrics).

A version row is appended only after its model is fully saved, so a reader
never sees a version it cannot load. Version numbers are one above the last
registered under the name, which assumes a single writer per name.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.util import MLReadable
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimrisk.sources.schemas import MODEL_RUNS_SCHEMA, MODEL_VERSIONS_SCHEMA
from claimrisk.sources.tables import SchemaMismatchError, path_exists

REGISTRY_VERSIONS_SCHEMA = T.StructType(
    MODEL_VERSIONS_SCHEMA.fields
    + [
        T.StructField("model_class", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("has_features", T.BooleanType()),
    ]
)

Signature = Sequence[tuple[str, str]]


def signature_of(schema: T.StructType, cols: Sequence[str] | None = None) -> list[tuple[str, str]]:
    """(name, Spark simple type name) of ``cols`` (all columns by default).

    ML vectors are named 'vector'; other types use ``simpleString``
    ('bigint', 'int', 'double', 'timestamp_ntz', ...).
    """
    names = cols if cols is not None else [f.name for f in schema.fields]
    out = []
    for n in names:
        t = schema[n].dataType
        tname = "vector" if t.typeName() == "vector" or "Vector" in type(t).__name__ else t.simpleString()
        out.append((n, tname))
    return out


def signature_rows(spark: SparkSession, inputs: Signature, outputs: Signature) -> DataFrame:
    """The signature as rows: role, position, column_name, column_type."""
    rows = [("input", i + 1, n, t) for i, (n, t) in enumerate(inputs)]
    rows += [("output", i + 1, n, t) for i, (n, t) in enumerate(outputs)]
    return spark.createDataFrame(
        rows, "role string, position int, column_name string, column_type string"
    )


def check_signature(df: DataFrame, inputs: Signature, what: str = "scoring input") -> None:
    """Reject ``df`` when it lacks a signature column or stores it with another type."""
    have = dict(signature_of(df.schema))
    problems = []
    for name, typ in inputs:
        if name not in have:
            problems.append(f"missing column {name} ({typ})")
        elif have[name] != typ:
            problems.append(f"column {name} is {have[name]}, model expects {typ}")
    if problems:
        raise SchemaMismatchError(f"{what}: " + "; ".join(problems))


class Registry:
    """Registered models and tracked runs under one shared root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def versions_path(self) -> str:
        return f"{self.root}/versions"

    @property
    def runs_path(self) -> str:
        return f"{self.root}/runs"

    def versions(self) -> DataFrame:
        """All registered versions (empty when nothing is registered yet).

        A version registered for production takes the place of the one before,
        which then counts as archived.
        """
        if not path_exists(self.spark, self.versions_path):
            return self.spark.createDataFrame([], REGISTRY_VERSIONS_SCHEMA)
        stored = self.spark.read.schema(REGISTRY_VERSIONS_SCHEMA).parquet(self.versions_path)
        productive = F.col("stage") == "Production"
        newest = F.max(F.when(productive, F.col("version"))).over(Window.partitionBy("model_name"))
        replaced = productive & (F.col("version") < newest)
        return stored.withColumn("stage", F.when(replaced, "Archived").otherwise(F.col("stage")))

    def runs(self) -> DataFrame:
        """All tracked runs (empty when none)."""
        if not path_exists(self.spark, self.runs_path):
            return self.spark.createDataFrame([], MODEL_RUNS_SCHEMA)
        return self.spark.read.schema(MODEL_RUNS_SCHEMA).parquet(self.runs_path)

    def append_runs(self, runs: DataFrame) -> DataFrame:
        """Append run records (columns of ``model_runs``); existing rows stay."""
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) if f.name in runs.columns
                else F.lit(None).cast(f.dataType).alias(f.name) for f in MODEL_RUNS_SCHEMA.fields]
        runs.select(*cols).write.mode("append").parquet(self.runs_path)
        return runs

    def latest(self, name: str, model_class: str | None = None):
        """Row of the highest version registered under ``name`` (optionally of a class)."""
        v = self.versions().where(F.col("model_name") == name)
        if model_class is not None:
            v = v.where(F.col("model_class") == model_class)
        return v.orderBy(F.col("version").desc()).first()

    def production(self, name: str):
        """Row of the version of ``name`` that is in production, or None."""
        return self.versions().where((F.col("model_name") == name) & (F.col("stage") == "Production")).first()

    def publish(
        self,
        model,
        name: str,
        inputs: Signature,
        outputs: Signature = (("prediction", "double"),),
        run_id: str | None = None,
        stage: str = "Staging",
        features: PipelineModel | None = None,
    ) -> int:
        """Save ``model`` as the next version of ``name``; register it after the save."""
        last = self.versions().where(F.col("model_name") == name).agg(F.max("version")).first()[0]
        version = (last or 0) + 1
        path = f"{self.root}/models/{name}/v{version}"
        model.write().overwrite().save(f"{path}/model")
        if features is not None:
            features.write().overwrite().save(f"{path}/features")
        row = (
            name,
            version,
            run_id or uuid.uuid4().hex,
            dt.datetime.now(),
            stage,
            [{"name": n, "type": t} for n, t in inputs],
            [{"name": n, "type": t} for n, t in outputs],
            f"{type(model).__module__}.{type(model).__name__}",
            path,
            features is not None,
        )
        self.spark.createDataFrame([row], REGISTRY_VERSIONS_SCHEMA).write.mode("append").parquet(
            self.versions_path
        )
        return version

    def load(self, name: str, version: int | None = None, model_class: str | None = None):
        """(model, features pipeline or None, version row) of a registered version."""
        if version is None:
            row = self.latest(name, model_class)
        else:
            row = (
                self.versions()
                .where((F.col("model_name") == name) & (F.col("version") == version))
                .first()
            )
        if row is None:
            raise LookupError(f"no registered version of {name}")
        module, cls = row["model_class"].rsplit(".", 1)
        klass: MLReadable = getattr(__import__(module, fromlist=[cls]), cls)
        model = klass.load(f"{row['path']}/model")
        feats = PipelineModel.load(f"{row['path']}/features") if row["has_features"] else None
        return model, feats, row

    def score(
        self,
        df: DataFrame,
        name: str,
        version: int | None = None,
        model_class: str | None = None,
        raw_inputs: Signature | None = None,
    ) -> DataFrame:
        """Score ``df`` with a registered version, checking its input signature first.

        When the version carries its feature pipeline, ``df`` holds raw claim
        columns and ``raw_inputs`` (or the version's own signature) is checked;
        otherwise ``df`` must match the version's signature.
        """
        model, feats, row = self.load(name, version, model_class)
        if feats is not None:
            needed = raw_inputs if raw_inputs is not None else [
                (c["name"], c["type"]) for c in row["input_columns"]
            ]
            check_signature(df, needed)
            return model.transform(feats.transform(df))
        check_signature(df, [(c["name"], c["type"]) for c in row["input_columns"]])
        return model.transform(df)
