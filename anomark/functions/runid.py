"""Run identifiers: ``<dataset>_<model>_<scenario>_seed<n>_fold<n or NA>[_wbce]``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MODELS = ("lstm", "gru", "cnn1d")
SCENARIOS = ("original", "noise", "unseen")
# Other names seen for the scenarios, mapped to the names runs are saved under.
SCENARIO_ALIASES = {"gaussian_noise": "noise", "drift": "unseen"}

RUN_ID = (r"^(.+)_(" + "|".join(MODELS) + r")_(" + "|".join(SCENARIOS)
          + r")_seed([0-9]+)_fold([0-9]+|NA)(_wbce)?$")


def run_id_parts(run_id: Column) -> dict[str, Column]:
    """Column expressions for every part of a run id; all null when it does not parse."""
    ok = run_id.rlike(RUN_ID)

    def part(i: int) -> Column:
        return F.when(ok, F.regexp_extract(run_id, RUN_ID, i))

    fold_text = part(5)
    return {
        "valid": F.coalesce(ok, F.lit(False)),
        "dataset": part(1),
        "model": part(2),
        "scenario": part(3),
        "seed": part(4).try_cast("int"),
        "fold": F.when(fold_text != "NA", fold_text.try_cast("int")),
        "weighted": F.when(ok, part(6) == "_wbce"),
    }


def with_run_parts(df, run_col: str = "run_id", keep_invalid: bool = False):
    parts = run_id_parts(F.col(run_col))
    out = df.withColumns(parts)
    return out if keep_invalid else out.where(F.col("valid"))


def build_run_id(dataset: Column, model: Column, scenario: Column, seed: Column,
                 fold: Column, weighted: Column) -> Column:
    fold_text = F.coalesce(fold.cast("string"), F.lit("NA"))
    suffix = F.when(weighted, F.lit("_wbce")).otherwise(F.lit(""))
    return F.concat(dataset, F.lit("_"), model, F.lit("_"), scenario, F.lit("_seed"),
                    seed.cast("string"), F.lit("_fold"), fold_text, suffix)


def loss_name(weighted: Column) -> Column:
    return F.when(weighted, F.lit("weighted")).otherwise(F.lit("plain"))


def canonical_scenario(name: Column) -> Column:
    """Lower-case, trimmed scenario name with aliases resolved."""
    n = F.lower(F.trim(name))
    expr = n
    for alias, target in SCENARIO_ALIASES.items():
        expr = F.when(n == alias, F.lit(target)).otherwise(expr)
    return expr
