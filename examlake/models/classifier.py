"""Binary classification using logistic regression on categorical features."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit

from examlake.models import ConvergenceError
from examlake.operators.joins import join_lookup
from examlake.workspace import checkpoint_with_metrics

_N_FEATURES = 4096


def train_classifier(
    train_df: DataFrame,
    label_col: str,
    feature_exprs: Sequence[str],
    model_path: str,
    shrinkage: float = 8.0,
    max_steps: int = 1000,
) -> None:
    """Train a classifier for ``label_col`` (0 or 1) and save it to ``model_path``, which must not exist.

    ``feature_exprs`` are SQL expressions for categorical features. Features are hashed, so null and
    unseen values need no special handling and no vocabulary is built. The saved pipeline includes
    the expressions, so it can score raw rows. Rows with identical features and label are aggregated
    before fitting, with their counts used as sample weights. ``shrinkage`` sets the L2 regularization
    strength as the precision of each coefficient's prior.

    Raises ``ConvergenceError`` without saving if the solver does not converge within ``max_steps``.
    """
    feature_cols = [f"_category_{i}" for i in range(len(feature_exprs))]
    feature_sql = ", ".join(
        f"coalesce(concat('=', CAST({expr} AS STRING)), 'missing') AS {name}"
        for expr, name in zip(feature_exprs, feature_cols)
    )
    preprocessor = SQLTransformer(statement=f"SELECT *, {feature_sql} FROM __THIS__")
    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="_features", numFeatures=_N_FEATURES
    )
    counts_df = (
        preprocessor.transform(train_df)
        .groupBy(*feature_cols, label_col)
        .agg(count("*").alias("_weight"))
    )
    # A pseudocount of 0.5 per class keeps the fit well-defined when one or both classes are absent.
    prior_df = train_df.sparkSession.range(2, numPartitions=1).select(
        *(lit("prior").alias(name) for name in feature_cols), "id", lit(0.5)
    )
    weighted_samples = checkpoint_with_metrics(
        counts_df.union(prior_df), total=F.sum("_weight")
    )
    regression = LogisticRegression(
        featuresCol="_features",
        labelCol=label_col,
        weightCol="_weight",
        probabilityCol="_probabilities",
        rawPredictionCol="",
        predictionCol="",
        family="binomial",
        regParam=shrinkage / weighted_samples.metrics["total"],
        standardization=False,
        maxIter=max_steps,
    )
    model = regression.fit(hasher.transform(weighted_samples.frame))
    if model.summary.totalIterations >= max_steps:
        raise ConvergenceError(
            f"The classifier had not settled after {max_steps} steps."
        )
    PipelineModel([preprocessor, hasher, model]).save(model_path)


def score(df: DataFrame, model_path: str, output_col: str) -> DataFrame:
    """Append the positive-class probability predicted by the model saved at ``model_path``."""
    scored_df = PipelineModel.load(model_path).transform(df)
    return scored_df.select(
        *df.columns, vector_to_array("_probabilities")[1].alias(output_col)
    )


def evaluate_against_baseline(
    scored_df: DataFrame,
    train_df: DataFrame,
    label_col: str,
    probability_col: str,
    group_cols: Sequence[str],
) -> dict[str, float | None]:
    """Return the ``model`` and ``baseline`` mean squared errors on the labelled rows of ``scored_df``.

    The baseline predicts the positive rate in the training data for each ``group_cols`` group,
    falling back to the overall rate for unseen groups.
    """
    group_rates = checkpoint_with_metrics(
        train_df.groupBy(*group_cols).agg(
            avg(label_col).alias("_rate"), count("*").alias("_n")
        ),
        overall=F.sum(col("_rate") * col("_n")) / F.sum("_n"),
    )
    baseline = coalesce("_rate", lit(group_rates.metrics["overall"]))
    mse_df = join_lookup(
        scored_df.where(col(label_col).isin(0, 1)), group_rates, group_cols
    ).agg(
        avg((col(probability_col) - col(label_col)) ** 2).alias("model"),
        avg((baseline - col(label_col)) ** 2).alias("baseline"),
    )
    return mse_df.first().asDict()
