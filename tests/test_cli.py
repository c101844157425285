"""The command line runs a query and the daily job against a tables folder."""

from __future__ import annotations

import json
import os

from citesnap.__main__ import main


def test_query_and_daily_commands(spark, data_dir, scratch_dir):
    tables = os.path.join(data_dir, "sf0.001")
    out = os.path.join(scratch_dir, "top")
    assert main(["query", "top_counties", "--tables", tables, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    store = os.path.join(scratch_dir, "store")
    assert main(["daily", "--tables", tables, "--store", store, "--date", "2026-04-15"]) == 0
    assert spark.read.parquet(os.path.join(store, "summaries")).count() == 1


def test_pull_command_compares_with_the_stored_run(spark, scratch_dir):
    # Made-up records, served from files instead of the network.
    store = f"{scratch_dir}/store"
    days = {"2026-03-02": ["1", "2", "3"], "2026-03-03": ["2", "4"]}
    for day, keys in days.items():
        os.makedirs(f"{scratch_dir}/{day}")
        records = [{"summons_number": k, "issue_date": "2026-03-01", "amount_due": 5 if k != "3" else 0} for k in keys]
        for offset in range(0, len(records), 2):
            with open(f"{scratch_dir}/{day}/offset_{offset}.json", "w", encoding="utf-8") as file:
                json.dump(records[offset : offset + 2], file)
        assert main(["pull", "--url", f"{scratch_dir}/{day}", "--transport", "citesnap.sources.api:replay_transport", "--page-size", "2",
                     "--store", store, "--date", day, "--open-only"]) == 0
    runs = {str(r["report_date"]): r for r in spark.read.parquet(f"{store}/summaries").collect()}
    assert {d: r["total_records_pulled"] for d, r in runs.items()} == {"2026-03-02": 2, "2026-03-03": 2}
    last = runs["2026-03-03"]
    assert (last["previous_record_count"], last["new_records_pulled"], last["resolved_or_missing_since_yesterday"]) == (2, 1, 1)
    history = {str(r["report_date"]): r["records"] for r in spark.read.parquet(f"{store}/run_history").collect()}
    assert history == {"2026-03-02": 2, "2026-03-03": 2}
