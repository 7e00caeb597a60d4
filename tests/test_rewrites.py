"""Test that corrections rewrite the retained facts without a shuffle."""

from fornada import model
from fornada.mart import maintenance
from fornada.plans import facts
from tests.support import get_query_plan, collect_sorted_rows


def test_small_cascading_delete_does_not_shuffle_facts(spark, own_mart, monkeypatch):
    plans, original_laid_out = [], facts.laid_out

    def capture_plan(df):
        plans.append(get_query_plan(original_laid_out(df), "simple"))
        return original_laid_out(df)

    monkeypatch.setattr(facts, "laid_out", capture_plan)
    updated_mart = maintenance.delete_cascading(
        own_mart, {model.PRODUCTS: spark.range(2, 3)}
    )
    expected_df = own_mart.read(model.SALES).filter("product_id != 2")
    assert collect_sorted_rows(updated_mart.read(model.SALES)) == collect_sorted_rows(
        expected_df
    )
    assert len(plans) == 1 and "partitioning" not in plans[0]
