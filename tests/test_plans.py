"""Plan shapes that matter at scale, and results that must not depend on partitioning."""

from marketpanel.operators.clean import bronze_prices
from marketpanel.operators.returns import gold_panel
from marketpanel.plans.models import ModelData
from marketpanel.plans.panel import PricePanel


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_window_over_the_whole_panel(spark, small_dir):
    plan = executed(PricePanel(spark, small_dir).gold_panel())
    assert "SinglePartition" not in plan
    assert "BroadcastHashJoin" in plan


def test_dedup_trims_duplicates_before_the_shuffle(spark, small_dir):
    plan = bronze_prices(PricePanel(spark, small_dir).raw)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_bars_and_training_rows_are_stored_once(spark, small_dir):
    panel, data = PricePanel(spark, small_dir), ModelData(spark, small_dir)
    assert set(panel.silver.inputFiles()) == set(panel.bronze.inputFiles())
    assert set(data.blocks.inputFiles()) == set(data.training.inputFiles())


def test_gold_ignores_partitioning(spark, small_dir):
    silver = PricePanel(spark, small_dir).silver
    a = sorted(map(tuple, gold_panel(silver.repartition(3)).collect()), key=repr)
    b = sorted(map(tuple, gold_panel(silver.repartition(11, "date")).collect()), key=repr)
    assert a == b


def test_stored_bars_are_not_sorted_by_the_tasks_that_read_them(spark, small_dir, monkeypatch):
    built = {}
    monkeypatch.setattr(PricePanel, "stored", lambda self, layer, build: built.setdefault(layer, build()))
    plan = PricePanel(spark, small_dir).bronze._jdf.queryExecution().executedPlan().toString()
    sorts = plan.rpartition("Sort [")[2]
    assert "hashpartitioning(response_id" in sorts and "price_responses" in sorts.partition("hashpartitioning(response_id")[2]
