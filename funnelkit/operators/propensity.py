"""Per-step propensity models: features, training sets, split, fit, scores, diagnostics.

Three funnel steps are modelled per tenant (visit→signup, signup→activation,
activation→purchase) with an L2-regularised logistic regression on one-hot
segment features, intercept included and penalised:

    minimise 0.5 * |w|^2 + sum_i log(1 + exp(-y_i * w.x_i))

Training rows are first reduced by Spark to weighted cells (one per tenant,
step, feature combination and label), so fitting costs grow with the number
of segment combinations, not with users. Two solvers share that input:

- ``fit_step_models`` (default): each (tenant, step) block of cells is solved
  exactly by Newton's method in one grouped pandas task; all blocks run in a
  single Spark job. A cell has one feature for each dimension, so sums over cells stand in
  for the matrix of cells by features, and memory grows with their number only.
- ``fit_step_models_mllib``: all blocks in **one** MLlib run. Each (tenant,
  step) gets its own coordinates; the objective is a sum over blocks with a
  separable penalty, so the joint minimiser is each block's own minimiser.
  With ``fitIntercept=False`` (the intercept is an explicit feature),
  ``standardization=False`` and ``regParam = 1 / total weight``, MLlib's
  averaged objective is the one above divided by the total weight. One
  all-zero row of weight 1 keeps every column non-constant (MLlib zeroes
  constant columns); it adds no gradient. Suited to very many levels, but
  every L-BFGS iteration is a Spark job.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelkit.functions.quantiles import rank_within
from funnelkit.schema import DIMENSIONS, STEPS, UNKNOWN
from funnelkit.session import ship_by_value

BY = ("company_id",)
INTERCEPT = "(intercept)"
MIN_ROWS = 20
MIN_PER_CLASS = 5
TEST_SHARE_DENOMINATOR = 4  # one in four eligible users is held out
SPLIT_SEED = 42


def model_users(users: DataFrame) -> DataFrame:
    """The user table with null dimensions as ``unknown``."""
    return users.withColumns({d: F.coalesce(F.col(d), F.lit(UNKNOWN)) for d in DIMENSIONS})


def feature_levels(users: DataFrame) -> DataFrame:
    """Per tenant, every one-hot feature: ``dimension, value, feature, feature_index``.

    Levels are the distinct values over all the tenant's users, sorted by
    code point within each dimension; indices run over traffic source, then
    device, then country features. The table is tenant × level sized, and ranked in ranges of
    values, so a tenant with very many levels is not sorted in one task.
    """
    m = model_users(users)
    pairs = F.array(
        *[F.struct(F.lit(i).alias("dim_order"), F.lit(d).alias("dimension"), F.col(d).alias("value")) for i, d in enumerate(DIMENSIONS)]
    )
    levels = m.select("company_id", F.inline(pairs)).distinct()
    sizes = levels.groupBy("company_id", "dim_order").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("company_id").orderBy("dim_order").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (
        rank_within(levels, ["company_id", "dimension"], ["value"])
        .join(offsets, ["company_id", "dim_order"])
        .select(
            "company_id",
            "dimension",
            "value",
            F.concat(F.col("dimension"), F.lit("_"), F.col("value")).alias("feature"),
            (F.col("_offset") + F.col("_rank")).cast("int").alias("feature_index"),
        )
    )


def encode_features(users: DataFrame) -> DataFrame:
    """One row per user and dimension: the user's feature (1) and its index; all others are 0."""
    m = model_users(users)
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in DIMENSIONS])
    per_user = m.select("company_id", "user_id", F.inline(pairs))
    return per_user.join(feature_levels(users), ["company_id", "dimension", "value"]).select(
        "company_id", "user_id", "dimension", "feature", "feature_index"
    )


def training_sets(users: DataFrame) -> DataFrame:
    """Per tenant, step and eligible user: ``label``, ``trainable`` and the step's ``base_rate``.

    A step is trainable with at least 20 eligible users and 5 of each label.
    Dimensions (null as ``unknown``) ride along for scoring.
    """
    m = model_users(users)
    steps = F.array(
        *[F.struct(F.lit(s).alias("step"), F.col(elig).alias("_eligible"), F.col(lab).alias("_label")) for s, elig, lab in STEPS]
    )
    rows = (
        m.select("company_id", "user_id", *DIMENSIONS, F.inline(steps))
        .where(F.col("_eligible"))
        .select("company_id", "step", "user_id", F.col("_label").cast("int").alias("label"), *DIMENSIONS)
    )
    counts = rows.groupBy("company_id", "step").agg(
        F.count(F.lit(1)).alias("n_samples"), F.sum("label").cast("bigint").alias("n_positive")
    )
    counts = counts.withColumns(
        {
            "trainable": (F.col("n_samples") >= MIN_ROWS)
            & (F.col("n_positive") >= MIN_PER_CLASS)
            & (F.col("n_samples") - F.col("n_positive") >= MIN_PER_CLASS),
            "base_rate": F.col("n_positive") / F.col("n_samples"),
        }
    )
    return rows.join(counts, ["company_id", "step"])


def step_counts(sets: DataFrame) -> DataFrame:
    """One row per tenant and step with eligible users."""
    return sets.select("company_id", "step", "n_samples", "n_positive", "trainable", "base_rate").distinct()


def stratified_split(sets: DataFrame) -> DataFrame:
    """Hold out a quarter of each trainable step, stratified by label; adds ``in_test``.

    Hold-out size is ``ceil(n / 4)``. Each label gets ``floor(n_label / 4)``
    and the one or two remaining places go to the labels with the larger
    remainders (label 0 first on a tie), so each label's share is within one
    of a quarter. Users are ranked within their tenant, step and label by a
    seeded hash of the user key, so the split depends on neither
    partitioning nor row order. The ranking is distributed (range
    partitions), so a large tenant is not sorted in one task.
    """
    train = sets.where(F.col("trainable"))
    keys = ["company_id", "step", "label"]
    per_label = train.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n_label"))
    d = TEST_SHARE_DENOMINATOR
    w = Window.partitionBy("company_id", "step")
    alloc = (
        per_label.withColumns({"_floor": F.floor(F.col("_n_label") / d), "_rem": F.col("_n_label") % d})
        .withColumn("_total", F.floor((F.sum("_n_label").over(w) + (d - 1)) / d))
        .withColumn("_extra", F.col("_total") - F.sum("_floor").over(w))
        .withColumn("_pick", F.row_number().over(w.orderBy(F.col("_rem").desc(), F.col("label").asc())))
        .withColumn(
            "_quota",
            F.col("_floor") + F.when((F.col("_rem") > 0) & (F.col("_pick") <= F.col("_extra")), 1).otherwise(0),
        )
        .select(*keys, "_quota")
    )
    hashed = train.withColumn("_h", F.xxhash64(F.lit(SPLIT_SEED), "company_id", "step", "user_id"))
    ranked = rank_within(hashed, keys, ["_h", "user_id"], extra=alloc)
    return ranked.withColumn("in_test", F.col("_rank") < F.col("_quota")).drop("_rank", "_quota", "_h")


def _block_layout(levels: DataFrame, trainable: DataFrame) -> DataFrame:
    """Coordinates of every trainable (tenant, step) block: one per feature plus the intercept.

    The running offset is a window over the block table, one row per tenant
    and step, so its single partition holds a tenant-sized table only.
    """
    per_tenant = levels.groupBy("company_id").agg(F.count(F.lit(1)).alias("_nf"))
    blocks = trainable.join(per_tenant, ["company_id"])
    order = Window.orderBy("company_id", "step").rowsBetween(Window.unboundedPreceding, -1)
    return blocks.withColumn("_block", F.coalesce(F.sum(F.col("_nf") + 1).over(order), F.lit(0)).cast("int"))


def fit_step_models_mllib(split: DataFrame, users: DataFrame, max_iter: int = 1000, tol: float = 1e-12) -> DataFrame:
    """Fit every trainable (tenant, step) in one MLlib run; returns coefficients.

    Suited to tenants with very many feature levels (the solver works on
    sparse vectors and distributes every pass over the cells), at the cost of
    one Spark job per L-BFGS iteration.

    Output: ``company_id, step, feature, coefficient`` with one row per
    tenant feature (never-seen features get 0) plus ``(intercept)``.
    """
    spark = split.sparkSession
    levels = feature_levels(users)
    trainable = split.select("company_id", "step").distinct()
    layout = _block_layout(levels, trainable).select("company_id", "step", "_nf", "_block")
    cells = (
        split.where(~F.col("in_test"))
        .groupBy("company_id", "step", *DIMENSIONS, "label")
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )
    idx = cells.join(layout, ["company_id", "step"])
    for d in DIMENSIONS:
        lv = levels.where(F.col("dimension") == d).select("company_id", F.col("value").alias(d), F.col("feature_index").alias(f"_i_{d}"))
        idx = idx.join(lv, ["company_id", d])
    slots = ["_s0", *[f"_s_{d}" for d in DIMENSIONS]]
    idx = idx.select(
        "label",
        "weight",
        (F.col("_block") + F.col("_nf")).cast("double").alias("_s0"),
        *[(F.col("_block") + F.col(f"_i_{d}")).cast("double").alias(f"_s_{d}") for d in DIMENSIONS],
    )
    width = layout.agg(F.max(F.col("_block") + F.col("_nf") + 1)).first()[0]
    if width is None:
        return spark.createDataFrame([], "company_id bigint, step int, feature string, coefficient double")
    encoder = OneHotEncoder(inputCols=slots, outputCols=[f"{s}_v" for s in slots], dropLast=False)
    # Every slot has the full block width, so coordinate (slot, j) sits at slot * width + j.
    encoder_model = encoder.fit(idx.unionByName(_width_probe(spark, slots, width)))
    assembled = VectorAssembler(inputCols=[f"{s}_v" for s in slots], outputCol="features").transform(encoder_model.transform(idx))
    zero = spark.createDataFrame(
        [(SparseVector(width * len(slots), [], []), 0.0, 1.0)],
        T.StructType([T.StructField("features", VectorUDT()), T.StructField("label", T.DoubleType()), T.StructField("weight", T.DoubleType())]),
    )
    train = assembled.select("features", F.col("label").cast("double").alias("label"), "weight").unionByName(zero)
    train = train.repartition(max(1, spark.sparkContext.defaultParallelism)).persist(StorageLevel.MEMORY_AND_DISK)
    total = train.agg(F.sum("weight")).first()[0]
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        weightCol="weight",
        fitIntercept=False,
        standardization=False,
        regParam=1.0 / total,
        elasticNetParam=0.0,
        maxIter=max_iter,
        tol=tol,
        family="binomial",
    )
    model = lr.fit(train)
    train.unpersist()
    coef = model.coefficients.toArray()
    # Each block coordinate appears in exactly one slot; add the slots back together.
    per_coord = [float(sum(coef[s * width + j] for s in range(len(slots)))) for j in range(width)]
    weights = spark.createDataFrame(list(enumerate(per_coord)), "_coord int, coefficient double")
    named = levels.select("company_id", "feature", "feature_index").unionByName(
        levels.select("company_id").distinct().select("company_id", F.lit(INTERCEPT).alias("feature"), F.lit(-1).alias("feature_index"))
    )
    coords = layout.join(named, "company_id").select(
        "company_id",
        "step",
        "feature",
        F.when(F.col("feature_index") < 0, F.col("_block") + F.col("_nf")).otherwise(F.col("_block") + F.col("feature_index")).cast("int").alias("_coord"),
    )
    return coords.join(weights, "_coord").select("company_id", "step", "feature", "coefficient")


def training_cells(split: DataFrame, levels: DataFrame) -> DataFrame:
    """Training rows reduced to weighted cells with per-tenant feature indices.

    One row per tenant, step, feature combination and label: ``weight`` (the
    number of users), ``_i_<dimension>`` indices and ``_nf`` (the tenant's
    feature count). Its size is bounded by the segment combinations.
    """
    cells = (
        split.where(~F.col("in_test"))
        .groupBy("company_id", "step", *DIMENSIONS, "label")
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )
    for d in DIMENSIONS:
        lv = levels.where(F.col("dimension") == d).select("company_id", F.col("value").alias(d), F.col("feature_index").alias(f"_i_{d}"))
        cells = cells.join(lv, ["company_id", d])
    nf = levels.groupBy("company_id").agg(F.count(F.lit(1)).cast("int").alias("_nf"))
    return cells.join(nf, "company_id").select("company_id", "step", "label", "weight", "_nf", *[f"_i_{d}" for d in DIMENSIONS])


def newton_logistic(cells, tol: float = 1e-10, max_iter: int = 100):
    """Minimise ``0.5|w|^2 + sum_i c_i log(1 + exp(-y_i w.x_i))`` for one block of cells.

    ``cells`` is a pandas frame of one (tenant, step): one-hot indices, label
    and weight. The last coordinate is the intercept. Newton's method with a
    backtracking line search; the objective is strongly convex, so it
    converges to the unique minimiser. Each step solves its equations by conjugate
    gradients, which only need the curvature along one direction at a time. The gradient's limit
    is ``tol`` for each unit of weight, since its rounding errors grow with the weights.
    """
    import numpy as np

    nf = int(cells["_nf"].iloc[0])
    used = [*(cells[f"_i_{d}"].to_numpy() for d in DIMENSIONS), np.full(len(cells), nf)]
    y = np.where(cells["label"].to_numpy() == 1, 1.0, -1.0)
    c = cells["weight"].to_numpy()
    limit = tol * max(1.0, c.sum() * 1e-3)

    def of_cells(w):
        return sum(w[i] for i in used)

    def of_features(values):
        return sum(np.bincount(i, weights=values, minlength=nf + 1) for i in used)

    def objective(w):
        return 0.5 * w @ w + np.sum(c * np.logaddexp(0.0, -y * of_cells(w)))

    def newton_step(grad, curvature):
        scale = 1.0 + of_features(curvature)
        step, left = np.zeros(nf + 1), grad.copy()
        along = scaled = left / scale
        size = start = left @ scaled
        for _ in range(10 * (nf + 1)):
            if size <= 1e-24 * start:
                break
            bent = along + of_features(curvature * of_cells(along))
            length = size / (along @ bent)
            step, left = step + length * along, left - length * bent
            scaled = left / scale
            size, before = left @ scaled, size
            along = scaled + size / before * along
        return step

    w = np.zeros(nf + 1)
    f = objective(w)
    for _ in range(max_iter):
        z = of_cells(w)
        p = 1.0 / (1.0 + np.exp(-z))
        grad = w - of_features(c * y / (1.0 + np.exp(y * z)))
        if np.max(np.abs(grad)) < limit:
            break
        step = newton_step(grad, c * p * (1.0 - p))
        t = 1.0
        while True:
            cand = w - t * step
            fc = objective(cand)
            if fc <= f - 1e-4 * t * (grad @ step) or t < 1e-10:
                break
            t *= 0.5
        w, f = cand, fc
    return w


def fit_step_models(split: DataFrame, users: DataFrame) -> DataFrame:
    """Fit every trainable (tenant, step) on its training rows; returns coefficients.

    Training rows are reduced to weighted cells by Spark; each (tenant, step)
    block of cells is then solved exactly by Newton's method in one grouped
    pandas task. A block holds one row per segment combination and label, so
    a tenant's user count never reaches a task. Output: ``company_id, step,
    feature, coefficient`` with one row per tenant feature (never-seen
    features get 0) plus ``(intercept)``.
    """
    import pandas as pd

    levels = feature_levels(users)
    cells = training_cells(split, levels)

    def solve(block: pd.DataFrame) -> pd.DataFrame:
        w = newton_logistic(block)
        nf = len(w) - 1
        return pd.DataFrame(
            {
                "company_id": block["company_id"].iloc[0],
                "step": block["step"].iloc[0],
                "feature_index": list(range(nf)) + [-1],
                "coefficient": w,
            }
        )

    coef = cells.groupBy("company_id", "step").applyInPandas(
        solve, "company_id long, step int, feature_index int, coefficient double"
    )
    names = levels.select("company_id", "feature", "feature_index").unionByName(
        levels.select("company_id").distinct().select("company_id", F.lit(INTERCEPT).alias("feature"), F.lit(-1).alias("feature_index"))
    )
    return coef.join(names, ["company_id", "feature_index"]).select("company_id", "step", "feature", "coefficient")


def _width_probe(spark, slots, width):
    """One row per slot index ``width - 1`` so every slot encodes to the full block width."""
    row = tuple([0, 0.0] + [float(width - 1)] * len(slots))
    schema = T.StructType(
        [T.StructField("label", T.IntegerType()), T.StructField("weight", T.DoubleType())]
        + [T.StructField(s, T.DoubleType()) for s in slots]
    )
    return spark.createDataFrame([row], schema)


def score_users(sets: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Probability per tenant, step and eligible user: the model's for trainable steps,
    else the step's base rate. Coefficients become one small map per (tenant, step)."""
    maps = coefficients.groupBy("company_id", "step").agg(
        F.map_from_entries(F.collect_list(F.struct("feature", "coefficient"))).alias("_w")
    )
    scored = sets.join(maps, ["company_id", "step"], "left")
    z = F.coalesce(F.element_at("_w", F.lit(INTERCEPT)), F.lit(0.0))
    for d in DIMENSIONS:
        z = z + F.coalesce(F.element_at("_w", F.concat(F.lit(f"{d}_"), F.col(d))), F.lit(0.0))
    logistic = F.col("trainable") & F.col("_w").isNotNull()
    return scored.select(
        "company_id",
        "step",
        "user_id",
        "label",
        F.when(logistic, F.lit("logistic")).otherwise(F.lit("base_rate")).alias("model"),
        F.when(logistic, F.lit(1.0) / (F.lit(1.0) + F.exp(-z))).otherwise(F.col("base_rate")).alias("p"),
    )


def model_diagnostics(sets: DataFrame, split: DataFrame, scores: DataFrame) -> DataFrame:
    """Per tenant and step: trained flag, samples, positives, base rate, hold-out AUC and accuracy.

    AUC is the share of positive-negative pairs ranked correctly, ties half.
    Hold-out rows are first counted per distinct score (few: one per feature
    combination), so the rank sums run over a small table.
    """
    hold = split.where(F.col("in_test")).select("company_id", "step", "user_id").join(
        scores.select("company_id", "step", "user_id", "label", "p"), ["company_id", "step", "user_id"]
    )
    by_score = hold.groupBy("company_id", "step", "p").agg(
        F.count_if(F.col("label") == 1).alias("_pos"),
        F.count_if(F.col("label") == 0).alias("_neg"),
        F.count_if((F.col("p") >= 0.5) == (F.col("label") == 1)).alias("_right"),
    )
    below = Window.partitionBy("company_id", "step").orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    ranked = by_score.withColumn("_neg_below", F.coalesce(F.sum("_neg").over(below), F.lit(0)))
    metrics = ranked.groupBy("company_id", "step").agg(
        (F.sum(F.col("_pos") * (F.col("_neg_below") + F.col("_neg") * F.lit(0.5))) / (F.sum("_pos").cast("double") * F.sum("_neg"))).alias("auc"),
        (F.sum("_right") / (F.sum("_pos") + F.sum("_neg"))).alias("accuracy"),
    )
    return step_counts(sets).join(metrics, ["company_id", "step"], "left").select(
        "company_id",
        "step",
        F.col("trainable").alias("trained"),
        "n_samples",
        "n_positive",
        "base_rate",
        F.when(F.col("trainable"), F.col("auc")).alias("auc"),
        F.when(F.col("trainable"), F.col("accuracy")).alias("accuracy"),
    )


def feature_importance(coefficients: DataFrame, top_n: int = 8) -> DataFrame:
    """Per tenant, the ``top_n`` features by largest absolute coefficient over trained steps,
    as rows for steps 1-3 (0 where a step is untrained)."""
    feats = coefficients.where(F.col("feature") != INTERCEPT)
    strength = feats.groupBy("company_id", "feature").agg(F.max(F.abs("coefficient")).alias("_s"))
    w = Window.partitionBy("company_id").orderBy(F.col("_s").desc(), F.col("feature").asc())
    top = strength.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_n)
    grid = top.select("company_id", "feature", "rank", F.explode(F.array(*[F.lit(s) for s, _, _ in STEPS])).alias("step"))
    return grid.join(feats, ["company_id", "feature", "step"], "left").select(
        "company_id", "feature", "rank", "step", F.coalesce(F.col("coefficient"), F.lit(0.0)).alias("coefficient")
    )


def top_drivers(coefficients: DataFrame) -> DataFrame:
    """Per tenant and trained step, the feature with the largest absolute coefficient."""
    feats = coefficients.where(F.col("feature") != INTERCEPT)
    w = Window.partitionBy("company_id", "step").orderBy(F.abs("coefficient").desc(), F.col("feature").asc())
    best = feats.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    return best.select(
        "company_id",
        "step",
        "feature",
        "coefficient",
        F.when(F.col("coefficient") > 0, F.lit("drives")).otherwise(F.lit("hurts")).alias("effect"),
    )


ship_by_value(__name__)
