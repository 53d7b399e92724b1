"""Recipe documents and targets: flattening, current versions, upserts,
optimisation over a candidate grid and comparisons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.functions.numeric import round_half
from canopy.operators.common import DEFAULT_AS_OF, latest_by, lookup_join, ts_lit
from canopy.operators.measures import current_recipes

# Stage synonyms (lower-case, trimmed) → the four stored growth stages.
STAGE_SYNONYMS = {
    "germination": "Semis", "seedling": "Semis", "semis": "Semis",
    "vegetative": "Végétatif", "végétatif": "Végétatif", "croissance": "Végétatif",
    "flowering": "Bouton", "bouton": "Bouton",
    "harvest": "Récolte", "récolte": "Récolte", "maturation": "Récolte",
}
DEFAULT_STAGE = "Végétatif"
BAND_PARAMETERS = ["temperature", "humidity", "ec", "ph", "dli"]
NUTRIENTS = ["n_ppm", "p_ppm", "k_ppm"]
NUTRIENT_TOLERANCE = 0.2


def canonical_stage(name: Column) -> Column:
    key = F.lower(F.trim(name))
    out = F.lit(DEFAULT_STAGE)
    for syn, stage in STAGE_SYNONYMS.items():
        out = F.when(key == syn, F.lit(stage)).otherwise(out)
    return out


def load_recipe_bands(documents: DataFrame) -> DataFrame:
    """One row per recipe, stage and band parameter with a band, plus nutrient
    rows (target ± 20 %, stage null)."""
    staged = documents.select("recipe_id", "variety", "version",
                              F.posexplode("stages").alias("stage_index", "s"))
    bands = F.array(*[F.struct(F.lit(p).alias("parameter"), F.col(f"s.{p}").alias("b"))
                      for p in BAND_PARAMETERS])
    per_stage = staged.select(
        "recipe_id", "variety", "version", F.col("stage_index").cast("int").alias("stage_index"),
        canonical_stage(F.col("s.stage")).alias("stage"), F.inline(bands)
    ).where(F.col("b").isNotNull()).select(
        "recipe_id", "variety", "version", "stage_index", "stage", "parameter",
        F.col("b.min").alias("min"), F.col("b.max").alias("max"), F.col("b.optimal").alias("optimal"))
    nut = F.array(*[F.struct(F.lit(n).alias("parameter"), F.col(f"nutrients.{n}").alias("v"))
                    for n in NUTRIENTS])
    nutrients = documents.select("recipe_id", "variety", "version", F.inline(nut)).where(
        F.col("v").isNotNull()).select(
        "recipe_id", "variety", "version", F.lit(None).cast("int").alias("stage_index"),
        F.lit(None).cast("string").alias("stage"), "parameter",
        (F.col("v") * (1 - NUTRIENT_TOLERANCE)).alias("min"),
        (F.col("v") * (1 + NUTRIENT_TOLERANCE)).alias("max"), F.col("v").alias("optimal"))
    return per_stage.unionByName(nutrients)


def current_recipe_targets(targets: DataFrame) -> DataFrame:
    """The highest version per (recipe, variety, stage), whatever its flag."""
    keys = ["recipe_id", "species_variety", "growth_stage"]
    cols = [c for c in targets.columns if c not in keys]
    return latest_by(targets, keys, ["version"], cols)


def upsert(current: DataFrame, changes: DataFrame, keys: list[str], as_of=DEFAULT_AS_OF) -> DataFrame:
    """Insert new keys and patch only the supplied (non-null) fields of
    existing ones; patched and new rows get ``version + 1`` (1 when new) and
    ``last_optimized = as_of``; untouched rows keep theirs."""
    patch_cols = [c for c in changes.columns if c not in keys]
    ch = changes.select(*keys, *[F.col(c).alias(f"__new_{c}") for c in patch_cols],
                        F.lit(True).alias("__changed"))
    merged = current.join(ch, keys, "full_outer")
    changed = F.coalesce(F.col("__changed"), F.lit(False))
    out = []
    for c in current.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in patch_cols:
            out.append(F.coalesce(F.col(f"__new_{c}"), F.col(c)).alias(c))
        elif c == "version":
            out.append(F.when(changed, F.coalesce(F.col("version") + 1, F.lit(1)))
                       .otherwise(F.col("version")).cast("int").alias("version"))
        elif c != "last_optimized":
            out.append(F.col(c))
    for c in patch_cols:
        if c not in current.columns:
            out.append(F.col(f"__new_{c}").alias(c))
    prior = F.col("last_optimized") if "last_optimized" in current.columns else F.lit(None).cast("timestamp")
    out.append(F.when(changed, ts_lit(as_of)).otherwise(prior).alias("last_optimized"))
    return merged.select(*out)


# --- optimisation over a grid ------------------------------------------------------------

# Candidate grid: (name, low, high, step).
RECIPE_GRID = [("temp", 18.0, 28.0, 0.1), ("ec", 1.2, 2.5, 0.1), ("dli", 10.0, 20.0, 0.1)]
# Default score: 0.6·(100 − 1.5(T−24)²) + 0.4·(100 − 5(EC−1.8)²) − 2.5·DLI.
DEFAULT_COEFFICIENTS = {"w_t": 0.6, "k_t": 1.5, "c_t": 24.0, "w_e": 0.4, "k_e": 5.0, "c_e": 1.8,
                        "p_dli": 2.5}


def _nearest_grid(centre: Column, lo: float, hi: float, step: float) -> Column:
    """Grid point nearest to ``centre`` within [lo, hi]; ties take the lower.

    The two grid points around the centre are compared by their squared
    distance, so a tie (up to rounding) resolves to the lower point.
    """
    n = int(round((hi - lo) / step))
    below = F.least(F.lit(n), F.greatest(F.lit(0), F.floor((centre - lo) / step)))
    above = F.least(F.lit(n), below + 1)
    a = round_half(F.lit(lo) + below * step, 1)
    b = round_half(F.lit(lo) + above * step, 1)
    closer = F.pow(b - centre, 2) < F.pow(a - centre, 2) - F.lit(1e-12)
    return F.when(closer, b).otherwise(a)


def best_recipe(groups: DataFrame, coefficients: dict | None = None) -> DataFrame:
    """Per group, the grid candidate maximising the recipe score.

    The score is a sum of one concave parabola in T, one in EC and a linear
    light cost, so each term is maximised on its own axis: the nearest grid
    point to the parabola's centre (ties to the lower value), and the lowest
    (or highest) light integral.  This gives the exact grid optimum without
    enumerating the candidate grid.  Coefficients may be columns of
    ``groups`` (per-group) or constants.
    """
    coef = {**DEFAULT_COEFFICIENTS, **(coefficients or {})}

    def c(name):
        v = coef[name]
        return F.col(v) if isinstance(v, str) else F.lit(float(v))
    (_, t_lo, t_hi, t_st), (_, e_lo, e_hi, e_st), (_, d_lo, d_hi, d_st) = RECIPE_GRID
    t = _nearest_grid(c("c_t"), t_lo, t_hi, t_st)
    e = _nearest_grid(c("c_e"), e_lo, e_hi, e_st)
    d = F.when(c("p_dli") < 0, F.lit(d_hi)).otherwise(F.lit(d_lo))
    score = (c("w_t") * (F.lit(100.0) - c("k_t") * F.pow(t - c("c_t"), 2))
             + c("w_e") * (F.lit(100.0) - c("k_e") * F.pow(e - c("c_e"), 2)) - c("p_dli") * d)
    return groups.select("species_variety", t.alias("opt_temp"), e.alias("opt_ec"),
                         d.alias("opt_dli"), round_half(score, 6).alias("score"))


def optimised_targets(targets: DataFrame, best: DataFrame, stage: str = "Végétatif",
                      new_keys: list[str] | None = None) -> DataFrame:
    """Changes for :func:`upsert`: each current key of ``stage`` gets its
    variety's optimum; ``new_keys`` add recipes with only the optimum."""
    cur = latest_by(targets, ["recipe_id", "growth_stage"], ["version"],
                    ["species_variety"]).where(F.col("growth_stage") == stage)
    ch = lookup_join(cur, best, on="species_variety", how="left").select(
        "recipe_id", "growth_stage", F.col("opt_temp").alias("target_temp_day"),
        F.col("opt_ec").alias("target_ec"), F.col("opt_dli").alias("target_dli"))
    return ch


def recipe_score(temp: Column, ec: Column, dli: Column, coefficients: dict | None = None) -> Column:
    """Score of a temperature, EC and light integral: the quantity that ``best_recipe`` maximises."""
    k = {**DEFAULT_COEFFICIENTS, **(coefficients or {})}
    return (k["w_t"] * (100 - k["k_t"] * F.pow(temp - k["c_t"], 2)) + k["w_e"] * (100 - k["k_e"] * F.pow(ec - k["c_e"], 2))
            - k["p_dli"] * dli)


def recipe_comparison(documents: DataFrame) -> DataFrame:
    """Initial and optimised recipes of each plant, labelled ``plant (type)``.

    A recipe that was optimised at some time is of type "optimised".  Per label:
    the number of recipes, the mean optimal values and score over all stages that
    state them, the gain over the plant's initial recipes, and the rank by score.
    """
    stage = F.explode("stages")
    kind = F.when(F.col("last_optimized").isNotNull(), "optimised").otherwise("initial")
    rows = documents.select("recipe_id", F.initcap(F.trim("plant_type")).alias("plant"), kind.alias("type"), stage.alias("s")).select(
        "recipe_id", "plant", "type", *[F.col(f"s.{c}.optimal").alias(c) for c in ("temperature", "ec", "dli")])
    rows = rows.withColumn("score", recipe_score(F.col("temperature"), F.col("ec"), F.col("dli")))
    means = rows.groupBy("plant", "type").agg(F.countDistinct("recipe_id").alias("recipes"),
                                              *[F.avg(c).alias(f"mean_{c}") for c in ("temperature", "ec", "dli", "score")])
    # One row per plant and type.
    plant, by_score = Window.partitionBy("plant"), Window.orderBy(F.desc_nulls_last("mean_score"), "label")
    initial = F.max(F.when(F.col("type") == "initial", F.col("mean_score"))).over(plant)
    return (means.withColumns({"label": F.concat("plant", F.lit(" ("), "type", F.lit(")")), "score_gain": F.col("mean_score") - initial})
            .select("label", "recipes", "mean_temperature", "mean_ec", "mean_dli", "mean_score", "score_gain",
                    F.row_number().over(by_score).alias("rank")))


def farm_efficiency(wide: DataFrame, targets: DataFrame) -> DataFrame:
    """Per farm: mean measured temperature over the recipe's optimal day
    temperature, for records matching an active recipe."""
    rec = current_recipes(targets).select("species_variety", "growth_stage", "target_temp_day")
    df = lookup_join(wide, rec, on=["species_variety", "growth_stage"], how="inner")
    t_ok = F.col("air_temp_internal").isNotNull()
    g = df.groupBy("farm_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("air_temp_internal").alias("mean_value"),
        F.avg(F.when(t_ok, F.col("target_temp_day"))).alias("mean_optimal"))
    return g.withColumn("efficiency", F.try_divide(F.col("mean_value"), F.col("mean_optimal")))
