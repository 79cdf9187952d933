"""Reports read stored layers, which follow the landed files."""

import pytest
from pyspark.sql import functions as F

from marketpanel.operators.clean import bronze_prices
from marketpanel.operators.quality import QualityCheckError
from marketpanel.plans import layers, models, reports
from marketpanel.plans.panel import PricePanel


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_second_report_reads_the_stored_layer_until_files_land(spark, small_dir, tmp_path):
    landed = spark.read.parquet(f"{small_dir}/price_responses.parquet")
    half = landed.approxQuantile("response_id", [0.5], 0)[0]
    folder = str(tmp_path)
    spark.read.parquet(f"{small_dir}/universe.parquet").write.parquet(f"{folder}/universe.parquet")
    landed.where(landed.response_id <= half).write.parquet(f"{folder}/price_responses.parquet")

    first = PricePanel(spark, folder)
    bars = first.silver.count()
    assert bars == bronze_prices(first.raw).count()
    again = reports.daily_returns(spark, folder)
    assert "Generate" not in plan(again) and "ExistingRDD" not in plan(again)
    assert PricePanel(spark, folder).silver.inputFiles() == first.silver.inputFiles()

    landed.where(landed.response_id > half).write.mode("append").parquet(f"{folder}/price_responses.parquet")
    second = PricePanel(spark, folder)
    assert second.silver.count() == bronze_prices(second.raw).count() > bars
    assert first.silver.count() == bars


def test_models_checks_and_counts_follow_the_landed_files(spark, small_dir, tmp_path):
    landed = spark.read.parquet(f"{small_dir}/price_responses.parquet")
    half = landed.approxQuantile("response_id", [0.3], 0)[0]
    folder = str(tmp_path)
    spark.read.parquet(f"{small_dir}/universe.parquet").write.parquet(f"{folder}/universe.parquet")
    landed.where(landed.response_id <= half).write.parquet(f"{folder}/price_responses.parquet")
    models.baseline_report(spark, folder)
    counts = {r.stage: r.rows for r in reports.stage_row_counts(spark, folder).collect()}
    landed.where(landed.response_id > half).write.mode("append").parquet(f"{folder}/price_responses.parquet")

    explained = models.linear_shap_values(spark, folder)
    means = explained.agg(*(F.avg(F.abs(F.col(c))).alias(c) for c in explained.columns if c.startswith("phi_"))).first()
    ranked = {r.feature: r.mean_abs_shap for r in models.shap_importance_report(spark, folder).collect()}
    assert ranked == pytest.approx({c.removeprefix("phi_"): v for c, v in means.asDict().items()})
    more = {r.stage: r.rows for r in reports.stage_row_counts(spark, folder).collect()}
    assert more["raw"] > counts["raw"] and more["raw"] == PricePanel(spark, folder).raw.count()

    job = layers.NightlyJob(spark, folder)
    raw = job.stored_raw()
    assert all(r.passed for r in layers.raw_quality_checks(spark, folder).collect())
    job.store.replace(raw.select("date", "high", "open", "low", "close", "adj_close", "volume", "ticker"), f"raw.prices_{job.version}")
    with pytest.raises(QualityCheckError, match="columns"):
        layers.raw_quality_checks(spark, folder)
