"""Model jobs: training set, CV folds, the elastic-net baseline, scoring and explanations.

The training frame (complete feature rows, numbered for their CV blocks) is written to the
warehouse once for each state of the landed files: every fit, score and metric
afterwards, also of later jobs, reads it instead of recomputing the panel, and a
lost executor does not re-run the whole chain.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketpanel.operators.explain import linear_shap, shap_importance, shap_importance_by
from marketpanel.operators.folds import blocks_of, last_fold, numbered, training_rows, with_blocks
from marketpanel.operators.linear import LinearModel, elastic_net_cv, fit_elastic_net, solve_elastic_net, total
from marketpanel.operators.metrics import error_aggs, regression_metrics
from marketpanel.operators.quality import expect_has_column
from marketpanel.plans.panel import PricePanel
from marketpanel.schemas import FEATURE_COLUMNS, HORIZON, LABEL_COLUMN
from marketpanel.session import dataset_root
from marketpanel.sources.tables import TableStore, write_summary_csv

N_SPLITS = 5
ALPHAS = (0.01, 0.1, 1.0)
L1_RATIOS = (0.1, 0.5, 0.9)
BASELINE_MODEL = "models.elastic_net_baseline"


class ModelData:
    """Gold panel → complete training rows → expanding-window blocks, for one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, horizon: int = HORIZON,
                 n_splits: int = N_SPLITS, order: tuple[str, str] = ("ticker", "date")):
        self.spark = spark
        self.panel = PricePanel(spark, data_dir)
        self.store = TableStore(spark, dataset_root(spark, data_dir))
        self.horizon = horizon
        self.n_splits = n_splits
        self.order = order

    @cached_property
    def gold(self) -> DataFrame:
        return self.panel.gold_panel(self.horizon, self.horizon)

    @cached_property
    def features(self) -> DataFrame:
        feats = self.gold.select("ticker", "date", *FEATURE_COLUMNS)
        expect_has_column(feats, "date")
        return feats

    @cached_property
    def numbered(self) -> DataFrame:
        """Complete rows with their number within their ticker, stored; the numbers come from the order that gold has anyway."""
        return self.panel.stored(f"training_rows_{self.horizon}", lambda: numbered(training_rows(self.gold)))

    @property
    def training(self) -> DataFrame:
        return self.numbered.drop("row")

    @cached_property
    def blocks(self) -> DataFrame:
        if self.order == ("ticker", "date"):
            return blocks_of(self.numbered, self.n_splits)
        layer = f"blocks_{self.horizon}_{self.n_splits}_{self.order[0]}"
        return self.panel.stored(layer, lambda: with_blocks(self.training, self.n_splits, self.order))

    @cached_property
    def cv(self):
        return elastic_net_cv(self.blocks, ALPHAS, L1_RATIOS, self.n_splits)

    @cached_property
    def chosen(self) -> dict:
        return next(g for g in self.cv[0] if g["chosen"])

    @cached_property
    def refit(self) -> LinearModel:
        moments = self.cv[2]
        b, w = solve_elastic_net(total(moments, range(self.n_splits + 1)), self.chosen["alpha"],
                                 self.chosen["l1_ratio"])
        return LinearModel(list(FEATURE_COLUMNS), b, w,
                           {"alpha": self.chosen["alpha"], "l1_ratio": self.chosen["l1_ratio"]})

    @property
    def model_name(self) -> str:
        """Named after the landed files, so that a model never explains or scores newer data than it was fitted on."""
        return f"{BASELINE_MODEL}_{self.panel.version}"

    def save_model(self, model: LinearModel) -> None:
        self.store.replace(model.terms(self.spark), self.model_name)

    def load_model(self) -> LinearModel:
        """The saved baseline; trained and saved first when these landed files have none yet."""
        if not self.store.exists(self.model_name):
            self.save_model(self.refit)
        return LinearModel.from_terms(self.store.read(self.model_name))


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold features paired with their excess-return label; complete rows only."""
    return ModelData(spark, data_dir).training


def time_series_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expanding-window CV block of every training row, in ticker-major, date-ascending order."""
    return ModelData(spark, data_dir).blocks.select("ticker", "date", "position", "block")


def chronological_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expanding-window CV blocks in date-major order."""
    data = ModelData(spark, data_dir, order=("date", "ticker"))
    return data.blocks.select("ticker", "date", "position", "block")


def elastic_net_fit(spark: SparkSession, data_dir: str, alpha: float = 1.0, l1_ratio: float = 0.5) -> DataFrame:
    """Coefficients of one elastic-net fit on the whole training set."""
    model = fit_elastic_net(ModelData(spark, data_dir).training, alpha, l1_ratio)
    return model.terms(spark)


def elastic_net_cv_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fold error of every penalty candidate, with the chosen one marked."""
    grid = ModelData(spark, data_dir).cv[0]
    rows = [(g["alpha"], g["l1_ratio"], g["mean_mse"], g["chosen"]) for g in grid]
    return spark.createDataFrame(rows, "alpha double, l1_ratio double, mean_mse double, chosen boolean")


def baseline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose penalties by CV, refit on all rows, report errors and save the model."""
    data = ModelData(spark, data_dir)
    expect_has_column(data.features, "date")
    chosen, model = data.chosen, data.refit
    data.save_model(model)
    insample = regression_metrics(last_fold(data.blocks, data.n_splits), LABEL_COLUMN,
                                  model.prediction()).first()
    n = int(total(data.cv[2], range(data.n_splits + 1)).n)
    row = (n, chosen["alpha"], chosen["l1_ratio"], chosen["mean_mse"], chosen["fold_mse"][-1],
           insample["mse"], insample["r2"])
    return spark.createDataFrame([row], "rows bigint, alpha double, l1_ratio double, cv_mse double, "
                                        "last_fold_cv_mse double, insample_mse double, insample_r2 double")


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold MSE, RMSE and R² of the chosen penalties on each fold, in one pass."""
    data = ModelData(spark, data_dir)
    _, fold_models, moments = data.cv
    a, r = data.chosen["alpha"], data.chosen["l1_ratio"]
    pred = None
    for f in range(1, data.n_splits + 1):
        p = fold_models[(a, r, f)][0].prediction()
        pred = F.when(F.col("block") == f, p) if pred is None else pred.when(F.col("block") == f, p)
    tests = data.blocks.filter(F.col("block") >= 1)
    per_fold = tests.groupBy(F.col("block").alias("fold")).agg(*error_aggs(LABEL_COLUMN, pred))
    train_rows = [(f, int(total(moments, range(f)).n)) for f in range(1, data.n_splits + 1)]
    trains = spark.createDataFrame(train_rows, "fold int, train_rows bigint")
    return per_fold.join(trains, "fold").select(
        F.col("fold").cast("int").alias("fold"), "train_rows", F.col("rows").alias("test_rows"),
        "mse", "rmse", "r2")


def score_latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each security's excess return from its latest complete feature row with the saved model."""
    data = ModelData(spark, data_dir)
    model = data.load_model()
    complete = data.features.dropna(subset=FEATURE_COLUMNS)
    latest = (complete.withColumn("_r", F.row_number().over(
                  Window.partitionBy("ticker").orderBy(F.col("date").desc())))
              .filter("_r = 1"))
    return latest.select("ticker", "date", model.prediction().alias("predicted_excess_return"))


def prediction_error_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample error of the baseline model per security."""
    data = ModelData(spark, data_dir)
    model = data.refit
    return regression_metrics(data.blocks, LABEL_COLUMN, model.prediction(), by="ticker")


def _shap(data: ModelData, model: LinearModel) -> DataFrame:
    return linear_shap(model, last_fold(data.blocks, data.n_splits))


def linear_shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature's additive contribution to the baseline prediction on the last fold's rows."""
    data = ModelData(spark, data_dir)
    return _shap(data, data.refit)


def shap_importance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by mean absolute contribution on the last fold and write the CSV summary.

    Uses the saved baseline model. The report lands in
    ``<warehouse>/reports/shap_baseline_summary`` with a header and no index.
    """
    data = ModelData(spark, data_dir)
    model = data.load_model()
    ranked = shap_importance(_shap(data, model), model.features)
    report = data.store.new_part("reports.shap_baseline_summary")
    write_summary_csv(ranked.select("feature", "mean_abs_shap"), report,
                      [F.col("mean_abs_shap").desc(), F.col("feature")])
    data.store.commit("reports.shap_baseline_summary", [report])
    return ranked


def shap_importance_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per security and feature: mean absolute contribution on the last fold (pooled background)."""
    data = ModelData(spark, data_dir)
    model = data.refit
    return shap_importance_by(_shap(data, model), model.features)
