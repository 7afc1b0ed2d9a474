from gleanery import workspace
from gleanery.stores import KeyedStore
from gleanery.streaming import fuel
from tests.builders import write_data_dir, html
from tests.helpers import assert_same_rows, get_executed_plan


def test_reports_are_shuffled_before_explode_and_merged_in_small_tasks(
    spark, tmp_path, monkeypatch
):
    plans, original_save = [], KeyedStore._save

    def save_and_record_plan(store, df, path):
        original_save(store, df, path)
        plans.append(get_executed_plan(df))

    monkeypatch.setattr(KeyedStore, "_save", save_and_record_plan)
    monkeypatch.setattr(workspace, "ROWS_PER_TASK", 2, raising=False)
    grid = [
        ["Prices"],
        ["in cents"],
        ["City", "1/2"],
        *([f"Town {n}", "1.5"] for n in range(40)),
    ]
    report_params = {
        "report_year": 2010,
        "product": "Diesel",
        "report": "Retail",
        "frequency": "Weekly",
    }
    fetch = {
        **report_params,
        "url": "https://one.example/prices",
        "body": html(grid).encode(),
    }
    data_dir = write_data_dir(tmp_path / "data", fuel_reports=[fetch] * 2)
    prices_df = fuel.stream_fuel_reports(spark, data_dir, tmp_path / "out")
    assert "Exchange" not in plans[0].split("Generate", 1)[0]
    store = fuel.open_observed_price_store(spark, f"{tmp_path}/out/seen_fuel_prices")
    store.merge(prices_df)
    assert_same_rows(store.read().select("price", "n_fetches"), [(1.5, 4)] * 40)
    assert store.read().rdd.getNumPartitions() >= 40
