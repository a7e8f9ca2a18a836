"""Check that training and forecasting jobs shuffle, retain and scan only the rows they need."""

import re

import pytest

from gridloom.plans import training
from gridloom.session import setting
from gridloom.sources import catalog
from gridloom.sources.outputs import OutputFolder


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture each published table's physical plan, disabling auto-broadcast to mimic large tables."""
    plans_by_table = {}
    original_publish = OutputFolder.publish

    def record_plan_and_publish(self, table, df):
        plan = df.select("*")._jdf.queryExecution().executedPlan()
        plans_by_table[table] = plan.treeString(False, False, 1000, False, False)
        return original_publish(self, table, df)

    monkeypatch.setattr(OutputFolder, "publish", record_plan_and_publish)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield plans_by_table


def get_shuffle_keys(plan):
    """Return the distinct tuples of columns used as hash partitioning keys in a plan."""
    key_lists = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    return {tuple(re.findall(r"(\w+)#\d+", key_list)) for key_list in key_lists}


def test_model_comparison_joins_forecasts_without_reshuffling(
    spark, small_dir, tmp_path, plans
):
    assert training.model_comparison(spark, small_dir, str(tmp_path)).count() > 0
    assert ("series_id", "obs_date") not in get_shuffle_keys(
        plans[catalog.MODEL_COMPARISON]
    )
    assert spark.conf.get("spark.sql.requireAllClusterKeysForCoPartition") == "true"
