"""Keyed column derivations: seeded category, integer, date and amount draws.

These re-express a claims generator as operators over any keyed table, useful
for cohort assignment, stand-in reserves and stress-testing amounts. Every
draw is :func:`claimrisk.functions.uniform` of the row key with its own salt,
so results do not depend on row order or partitioning, and all expressions
are built-in SQL functions that stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimrisk.functions.calendar import WINTER_MONTHS
from claimrisk.functions.draws import uniform
from claimrisk.functions.flags import above_flag

DEFAULT_SEED = 42
DEFAULT_AS_OF = dt.date(2025, 1, 1)

# Stand-in brand mix: final shares 40 % / 42 % / 18 %, taken cumulatively with one draw.
BRAND_WEIGHTS = (("coffee", 0.40), ("burger", 0.42), ("chicken", 0.18))
# Stand-in region mix: final shares 50 % / 40 % / 10 %.
REGION_WEIGHTS = (("Ontario", 0.50), ("Florida", 0.40), ("Alberta", 0.10))
# Reserve bands by the first case-sensitive pattern the claim type contains:
# (pattern, band low, band width); anything else takes DEFAULT_RESERVE_BAND.
RESERVE_BANDS = (("Fryer", 5000.0, 45000.0), ("Ice", 2000.0, 20000.0))
DEFAULT_RESERVE_BAND = (500.0, 5000.0)
# Final cost = reserve times a factor uniform on [0.8, 1.8).
COST_FACTOR_RANGE = (0.8, 1.8)
STORE_AGE_YEARS = 20  # store ages are drawn from 0 to 19
LOOKBACK_DAYS = 1800  # incident dates cover the 1,800 days ending on the as-of date


@dataclass(frozen=True)
class Rule:
    """One classification rule: when ``condition`` holds and its draw succeeds, emit ``label``.

    ``probability`` is the chance the rule fires when its condition holds
    (``None`` = always). A rule whose draw fails falls through to later rules.
    Each rule draws with its own ``salt``.
    """

    condition: Column
    label: str
    probability: float | None = None
    salt: str | None = None


def _key(key: str | Column) -> Column:
    return F.col(key) if isinstance(key, str) else key


def weighted_category(
    key: str | Column, weights: Sequence[tuple[str, float]], salt: str, seed: int = DEFAULT_SEED
) -> Column:
    """Category drawn with final probabilities ``weights``, one draw, cumulative thresholds."""
    u = uniform(_key(key), salt, seed)
    expr = None
    cum = 0.0
    for label, w in weights[:-1]:
        cum = round(cum + w, 12)
        expr = F.when(u < cum, label) if expr is None else expr.when(u < cum, label)
    last = weights[-1][0]
    return F.lit(last) if expr is None else expr.otherwise(last)


def assign_category(
    df: DataFrame,
    key: str,
    weights: Sequence[tuple[str, float]],
    out: str,
    salt: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Give each row one of ``weights``' categories with the stated probabilities."""
    return df.withColumn(out, weighted_category(key, weights, salt or out, seed))


def assign_int(
    df: DataFrame, key: str, n: int, out: str, salt: str | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Integer uniform on 0..n-1: ``floor(n * u)``."""
    return df.withColumn(out, F.floor(F.lit(n) * uniform(key, salt or out, seed)).cast("int"))


def assign_date(
    df: DataFrame,
    key: str,
    out: str,
    as_of: dt.date = DEFAULT_AS_OF,
    days: int = LOOKBACK_DAYS,
    salt: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Date uniform over the ``days`` days ending on ``as_of`` (included)."""
    back = F.floor(F.lit(days) * uniform(key, salt or out, seed)).cast("int")
    return df.withColumn(out, F.date_sub(F.lit(as_of), back))


def classify(
    df: DataFrame,
    key: str,
    rules: Sequence[Rule],
    default: str,
    out: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Label rows by ordered rules; the first rule whose condition and draw hold wins."""
    expr = None
    for i, r in enumerate(rules):
        cond = r.condition
        if r.probability is not None:
            cond = cond & (uniform(key, r.salt or f"rule{i + 1}", seed) < F.lit(r.probability))
        expr = F.when(cond, r.label) if expr is None else expr.when(cond, r.label)
    return df.withColumn(out, F.lit(default) if expr is None else expr.otherwise(default))


def reserve_by_pattern(
    df: DataFrame,
    key: str,
    col: str,
    out: str = "simulated_reserve",
    bands: Sequence[tuple[str, float, float]] = RESERVE_BANDS,
    default: tuple[float, float] = DEFAULT_RESERVE_BAND,
    low_out: str | None = None,
    salt: str = "reserve",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Amount ``low + width * u`` from the band of the first pattern ``col`` contains.

    Matching is case-sensitive substring matching (SQL ``LIKE '%pattern%'``);
    a null value or no match takes the ``default`` band.
    """
    low = None
    width = None
    for pattern, lo, wd in bands:
        m = F.col(col).contains(pattern)
        low = F.when(m, F.lit(lo)) if low is None else low.when(m, F.lit(lo))
        width = F.when(m, F.lit(wd)) if width is None else width.when(m, F.lit(wd))
    low = F.lit(default[0]) if low is None else low.otherwise(F.lit(default[0]))
    width = F.lit(default[1]) if width is None else width.otherwise(F.lit(default[1]))
    cols = {out: low + width * uniform(key, salt, seed)}
    if low_out:
        cols = {low_out: low, **cols}
    return df.withColumns(cols)


def perturb(
    df: DataFrame,
    key: str,
    col: str,
    out: str,
    low: float = COST_FACTOR_RANGE[0],
    high: float = COST_FACTOR_RANGE[1],
    salt: str = "cost",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Multiply ``col`` by a factor uniform on [low, high); null stays null."""
    factor = F.lit(low) + F.lit(high - low) * uniform(key, salt, seed)
    return df.withColumn(out, F.col(col) * factor)


def stand_in_claim_type_rules() -> list[Rule]:
    """Hazard rules of the stand-in claims, in priority order.

    Coffee brands risk hot-liquid burns, burger and chicken brands fryer
    burns, and the cold provinces icy slips in the winter months.
    """
    return [
        Rule(F.col("brand") == "coffee", "Hot Liquid Burn", 0.3, "rule1"),
        Rule(F.col("brand").isin("burger", "chicken"), "Fryer/Grease Burn", 0.4, "rule2"),
        Rule(
            F.col("region").isin("Ontario", "Alberta")
            & F.month("incident_date").isin(*WINTER_MONTHS),
            "Slip and Fall (Ice)",
            0.5,
            "rule3",
        ),
    ]


STAND_IN_DEFAULT_TYPE = "General Liability/Other"


def stand_in_attributes(keys: DataFrame, key: str = "claim_id", seed: int = DEFAULT_SEED, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Brand, region and incident date for every key (inputs of the hazard rules)."""
    df = assign_category(keys, key, BRAND_WEIGHTS, "brand", "brand", seed)
    df = assign_category(df, key, REGION_WEIGHTS, "region", "region", seed)
    return assign_date(df, key, "incident_date", as_of, LOOKBACK_DAYS, "date", seed)


def planted_claims(
    keys: DataFrame, key: str = "claim_id", seed: int = DEFAULT_SEED, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Planted-signal claims: stand-in attributes for every key by the generating rules.

    Cost depends on the claim type only, through its reserve band, which
    makes the expected decile lift computable in closed form.
    """
    df = keys.select(key)
    df = assign_category(df, key, BRAND_WEIGHTS, "brand", "brand", seed)
    df = assign_category(df, key, REGION_WEIGHTS, "region", "region", seed)
    df = assign_int(df, key, STORE_AGE_YEARS, "store_age_years", "age", seed)
    df = assign_date(df, key, "incident_date", as_of, LOOKBACK_DAYS, "date", seed)
    df = classify(df, key, stand_in_claim_type_rules(), STAND_IN_DEFAULT_TYPE, "claim_type", seed)
    df = reserve_by_pattern(df, key, "claim_type", "initial_reserve", seed=seed)
    df = perturb(df, key, "initial_reserve", "total_claim_cost", seed=seed)
    return df.withColumn("is_litigated", F.coalesce(above_flag("total_claim_cost"), F.lit(0)))
