"""Per-plan boosted-tree models as Spark jobs.

Fitting runs in two steps:

1. Spark reduces the training rows of every plan to weighted cells,
   ``groupBy(plan_id, *features).agg(count, sum(label), sum(label^2))``.
   Features are constant per entrant, so a plan has at most as many cells as
   entrants however many history laps it has: the lap table never reaches
   Python.
2. ``applyInPandas`` boosts the cells of some plans of a recipe side by side in
   one task (NumPy) and scores the plans' entrants.  Plans are independent, so
   they fit in parallel and a plan's result does not depend on other plans or
   on partitioning.

The output is one long table with a ``kind`` column: ``prediction`` (per
scored row), ``curve`` (training error per round), ``importance`` (per
feature) and ``node`` (the fitted trees).

A single pooled model over many plans (one large table) uses MLlib's
distributed gradient-boosted trees instead.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from pyspark import cloudpickle

from gridcast.functions import all_not_null
from gridcast.operators import boosting
from gridcast.plans.recipes import Recipe

# The boosting kernel travels with the per-plan function, so Python workers
# need only NumPy and pandas, not this package, on their path.
cloudpickle.register_pickle_by_value(boosting)

DEFAULT_DEPTH = 3
# Candidate thresholds of a feature in the pooled model: qualifying times of all
# tracks share one feature, so it needs far more than MLlib's default of 32.
POOLED_BINS = 1024
# Plans of a recipe that one task fits side by side, about.
PLANS_TOGETHER = 32
# L2 leaf penalty of the constrained ensemble.
CONSTRAINED_L2 = 1.0

MODEL_OUTPUT = StructType(
    [
        StructField("plan_id", LongType()),
        StructField("kind", StringType()),
        StructField("driver", StringType()),
        StructField("round", IntegerType()),
        StructField("feature", StringType()),
        StructField("value", DoubleType()),
        StructField("tree", IntegerType()),
        StructField("node", IntegerType()),
        StructField("threshold", DoubleType()),
        StructField("left", IntegerType()),
        StructField("right", IntegerType()),
        StructField("gain", DoubleType()),
    ]
)


def model_features(rows: DataFrame, recipe: Recipe) -> list[F.Column]:
    return [F.col(f).cast("double").alias(f) for f in recipe.features]


def training_cells(train_rows: DataFrame, recipe: Recipe) -> DataFrame:
    """Weighted cells of the training rows: rows with a label and every
    feature present, grouped by plan and feature values."""
    feats = list(recipe.features)
    usable = train_rows.where(F.col("label").isNotNull())
    for f in feats:
        usable = usable.where(F.col(f).isNotNull())
    return (
        usable.select("plan_id", *model_features(usable, recipe), F.col("label").cast("double").alias("label"))
        .groupBy("plan_id", *feats)
        .agg(
            F.count(F.lit(1)).cast("double").alias("_w"),
            F.sum("label").alias("_s"),
            F.sum(F.col("label") * F.col("label")).alias("_q"),
        )
    )


def model_spec(recipe: Recipe) -> tuple[list[str], list[int] | None, float]:
    """Feature names, monotone signs and L2 leaf penalty of a recipe's model."""
    feats = list(recipe.features)
    monotone = [int(recipe.monotone.get(f, 0)) for f in feats] if recipe.constrained else None
    return feats, monotone, CONSTRAINED_L2 if recipe.constrained else 0.0


def _node_rows(problem: boosting.Problem, feats: list[str], monotone: list[int] | None, l2: float) -> pd.DataFrame:
    """The fitted trees of one plan, a row for each node."""
    p = problem
    model = boosting.fit(p.x, p.w, p.s, p.q, p.n_trees, p.learning_rate, p.max_depth, monotone, l2)
    nodes = []
    for t, tree in enumerate(model.trees):
        for i, j in enumerate(tree.feature):
            nodes.append(
                {
                    "kind": "node",
                    "tree": t,
                    "node": i,
                    "feature": feats[j] if j >= 0 else None,
                    "threshold": tree.threshold[i] if j >= 0 else np.nan,
                    "left": tree.left[i],
                    "right": tree.right[i],
                    "value": tree.value[i],
                    "gain": tree.gain[i],
                }
            )
    return pd.DataFrame(nodes)


def _fit_plans(specs: dict[str, tuple[list[str], list[int] | None, float]], with_nodes: bool):
    """Fit some plans of one recipe side by side."""
    out_cols = [f.name for f in MODEL_OUTPUT.fields]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        feats, monotone, l2 = specs[pdf["_recipe"].iloc[0]]
        found = []
        for plan_id, rows in pdf.groupby("plan_id"):
            cells, score = rows[rows["_role"] == "train"], rows[rows["_role"] == "score"]
            if cells.empty:
                continue
            first = rows.iloc[0]
            asked = np.stack(score["_x"].to_numpy()).astype(np.float64) if len(score) else np.zeros((0, len(feats)))
            problem = boosting.Problem(
                np.stack(cells["_x"].to_numpy()).astype(np.float64),
                *(cells[name].to_numpy(dtype=np.float64) for name in ("_w", "_s", "_q")),
                np.nan_to_num(asked),
                n_trees=int(first["_trees"]),
                learning_rate=float(first["_rate"]),
                max_depth=int(first["_depth"]) if pd.notna(first["_depth"]) else DEFAULT_DEPTH,
            )
            found.append((plan_id, problem, score["driver"].to_numpy(), np.isnan(asked).any(axis=1)))
        parts = [pd.DataFrame(columns=out_cols)] if not found else []
        answers = boosting.fit_together([problem for _, problem, _, _ in found], monotone, l2)
        for (plan_id, problem, drivers, missing), answer in zip(found, answers, strict=True):
            of_plan = [
                pd.DataFrame({"kind": "prediction", "driver": drivers, "value": np.where(missing, np.nan, answer.guesses[0])}),
                pd.DataFrame({"kind": "curve", "round": np.arange(len(answer.curve)), "value": answer.curve}),
                pd.DataFrame({"kind": "importance", "feature": feats, "value": answer.importances}),
            ]
            if with_nodes:
                of_plan.append(_node_rows(problem, feats, monotone, l2))
            parts += [part.assign(plan_id=plan_id) for part in of_plan if len(part)]
        out = pd.concat(parts, ignore_index=True).reindex(columns=out_cols)
        for c in ("round", "tree", "node", "left", "right"):
            out[c] = out[c].astype("Int32")
        for c in ("value", "threshold", "gain"):
            out[c] = out[c].astype("float64")
        return out.astype({"driver": object, "feature": object})

    return run


def _model_rows(recipe: Recipe, train_rows: DataFrame, score_rows: DataFrame) -> DataFrame:
    """Training cells and scoring rows of one recipe in a recipe-independent
    layout: the feature vector as one array column ``_x``."""
    feats = list(recipe.features)
    cells = training_cells(train_rows, recipe)
    train_part = cells.select(
        "plan_id",
        F.lit("train").alias("_role"),
        F.lit(None).cast("string").alias("driver"),
        F.array(*feats).alias("_x"),
        "_w",
        "_s",
        "_q",
    )
    score_part = score_rows.select(
        "plan_id",
        F.lit("score").alias("_role"),
        "driver",
        F.array(*model_features(score_rows, recipe)).alias("_x"),
        F.lit(None).cast("double").alias("_w"),
        F.lit(None).cast("double").alias("_s"),
        F.lit(None).cast("double").alias("_q"),
    )
    return train_part.unionByName(score_part).withColumn("_recipe", F.lit(recipe.name))


def fit_and_score_recipes(
    parts: list[tuple[Recipe, DataFrame, DataFrame]], plans: DataFrame, with_nodes: bool = False
) -> DataFrame:
    """Fit one ensemble per plan for several recipes in a single job.

    ``parts`` holds ``(recipe, train_rows, score_rows)`` per recipe; the plans
    of all recipes are fitted in one ``applyInPandas`` stage, so
    task slots stay busy across recipes.  Returns the long model output table;
    the fitted trees themselves are included when ``with_nodes`` is set."""
    rows = [_model_rows(recipe, train, score) for recipe, train, score in parts]
    both = rows[0]
    for r in rows[1:]:
        both = both.unionByName(r)
    settings = plans.select(
        "plan_id",
        F.col("n_trees").alias("_trees"),
        F.col("learning_rate").alias("_rate"),
        F.col("max_depth").alias("_depth"),
    )
    both = both.join(settings, "plan_id")
    # The cells are tiny, so adaptive execution would pack every plan into one
    # or two tasks and fit them one after another.  An explicit partition
    # count (which it leaves alone) spreads them in tasks of some plans, however
    # many executors have started.  The grouping below reuses this partitioning
    # without another shuffle.
    batches = max(1, -(-plans.count() // (PLANS_TOGETHER * len(parts))))
    both = both.withColumn("_batch", F.pmod(F.xxhash64("plan_id"), F.lit(batches)))
    both = both.repartition(batches * len(parts), "_recipe", "_batch")
    specs = {recipe.name: model_spec(recipe) for recipe, _, _ in parts}
    return both.groupBy("_recipe", "_batch").applyInPandas(_fit_plans(specs, with_nodes), MODEL_OUTPUT)


def fit_and_score(
    train_rows: DataFrame, score_rows: DataFrame, plans: DataFrame, recipe: Recipe, with_nodes: bool = False
) -> DataFrame:
    """Fit one ensemble per plan of ``recipe`` on ``train_rows`` and score
    ``score_rows`` (``plan_id, driver`` and the recipe's features)."""
    return fit_and_score_recipes([(recipe, train_rows, score_rows)], plans, with_nodes)


def predictions(model_out: DataFrame) -> DataFrame:
    return model_out.where(F.col("kind") == "prediction").select(
        "plan_id", "driver", F.col("value").alias("predicted_lap_s")
    )


def training_curve(model_out: DataFrame) -> DataFrame:
    return model_out.where(F.col("kind") == "curve").select("plan_id", "round", F.col("value").alias("train_mse"))


def importances(model_out: DataFrame) -> DataFrame:
    return model_out.where(F.col("kind") == "importance").select(
        "plan_id", "feature", F.col("value").alias("importance")
    )


def final_train_mse(model_out: DataFrame) -> DataFrame:
    curve = training_curve(model_out)
    return curve.groupBy("plan_id").agg(F.max_by("train_mse", "round").alias("train_mse"))


# ---------------------------------------------------------------------------
# Best single split, computed entirely in Spark


def best_stump_split(rows: DataFrame, plans: DataFrame, recipe: Recipe) -> DataFrame:
    """Per plan, the depth-one split minimising the summed squared error of
    the labels around each side's mean, and the two values one shrunk boosting
    round gives, starting from the mean of all labels.  Rows that lack a feature
    count in that mean alone, as no threshold can place them.

    Rows are reduced to ``(plan, feature, value)`` cells; a running sum per
    plan and feature (bounded by the plan's distinct values) evaluates every
    midpoint threshold.  Ties go to the earlier feature, then the smaller
    threshold.
    """
    feats = list(recipe.features)
    labelled = rows.where(F.col("label").isNotNull())
    labelled = labelled.select("plan_id", *model_features(labelled, recipe), F.col("label").cast("double").alias("label"))
    placed, label = all_not_null(*feats), F.col("label")
    usable = labelled.where(placed)
    totals = labelled.groupBy("plan_id").agg(
        F.avg("label").alias("mean"),
        (F.var_pop("label") * F.count("label")).alias("spread"),
        F.count_if(placed).cast("double").alias("n_all"),
        F.sum(F.when(placed, label)).alias("s_all"),
        F.sum(F.when(placed, label * label)).alias("q_all"),
    )
    order = F.create_map(*[x for i, f in enumerate(feats) for x in (F.lit(f), F.lit(i))])
    cells = (
        usable.unpivot(["plan_id", "label"], feats, "feature", "x")
        .groupBy("plan_id", "feature", "x")
        .agg(F.count(F.lit(1)).cast("double").alias("n_cell"), F.sum("label").alias("s_cell"))
    )
    win = Window.partitionBy("plan_id", "feature").orderBy("x")
    upto = win.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cand = (
        cells.withColumn("n_left", F.sum("n_cell").over(upto))
        .withColumn("s_left", F.sum("s_cell").over(upto))
        .withColumn("x_next", F.lead("x").over(win))
        .where(F.col("x_next").isNotNull())
        .join(totals, "plan_id")
        .withColumn("n_right", F.col("n_all") - F.col("n_left"))
        .withColumn("s_right", F.col("s_all") - F.col("s_left"))
        .withColumn(
            "sse",
            F.col("q_all")
            - F.col("s_left") * F.col("s_left") / F.col("n_left")
            - F.col("s_right") * F.col("s_right") / F.col("n_right"),
        )
        .withColumn("threshold", (F.col("x") + F.col("x_next")) / 2)
        .withColumn("forder", order[F.col("feature")])
    )
    rank = F.struct(F.round("sse", 6), "forder", "threshold")
    best = cand.groupBy("plan_id").agg(
        F.min_by(F.struct("feature", "threshold", "sse", "n_left", "s_left", "n_right", "s_right"), rank).alias("b")
    )
    rate = plans.select("plan_id", "learning_rate")
    m = F.col("mean")
    split = F.col("b").isNotNull()
    left_mean = F.col("b.s_left") / F.col("b.n_left")
    right_mean = F.col("b.s_right") / F.col("b.n_right")
    return (
        totals.join(best, "plan_id", "left")
        .join(rate, "plan_id")
        .select(
            "plan_id",
            F.col("b.feature").alias("feature"),
            F.col("b.threshold").alias("threshold"),
            F.when(split, m + F.col("learning_rate") * (left_mean - m)).otherwise(m).alias("left_value"),
            F.when(split, m + F.col("learning_rate") * (right_mean - m)).otherwise(m).alias("right_value"),
            F.when(split, F.col("b.sse")).otherwise(F.col("spread")).alias("sse"),
        )
    )


# ---------------------------------------------------------------------------
# One pooled model over a large training table (MLlib)


def fit_pooled(train_rows: DataFrame, recipe: Recipe, n_trees: int, learning_rate: float, max_depth: int, seed: int, bins: int = POOLED_BINS):
    """Fit one MLlib gradient-boosted regressor over the cells of all plans'
    training rows.

    MLlib fits its first tree to the label and every later tree to twice the
    residual (the gradient of squared error), so the step size is half the
    requested shrinkage to take steps of the requested size.  Cells carry the
    row count as instance weight, which gives the same squared-error splits as
    the raw rows while the trees train on far fewer rows.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    feats = list(recipe.features)
    cells = training_cells(train_rows, recipe).select(
        *feats, F.col("_w").alias("weight"), (F.col("_s") / F.col("_w")).alias("label")
    )
    assembler = VectorAssembler(inputCols=feats, outputCol="features")
    gbt = GBTRegressor(
        featuresCol="features",
        labelCol="label",
        weightCol="weight",
        maxIter=int(n_trees),
        stepSize=min(float(learning_rate) / 2.0, 1.0),
        maxDepth=int(max_depth),
        maxBins=bins,
        seed=int(seed),
        lossType="squared",
    )
    model = gbt.fit(assembler.transform(cells))
    return assembler, model


def score_pooled(assembler, model, rows: DataFrame, recipe: Recipe) -> DataFrame:
    feats = list(recipe.features)
    usable = rows
    for f in feats:
        usable = usable.where(F.col(f).isNotNull())
    scored = model.transform(assembler.transform(usable))
    return scored.drop("features").withColumnRenamed("prediction", "predicted_lap_s")
