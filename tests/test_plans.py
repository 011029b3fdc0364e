"""Physical plan shapes that matter at scale."""

import contextlib
import io

from tickbars.plans import account_jobs, message_jobs, tick_jobs


def plan_text(df, mode="formatted"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_minute_bars_combine_map_side_with_hash_aggregates(spark, sf001):
    plan = plan_text(tick_jobs.minute_bars(spark, sf001), "simple")
    # Stage one (per bar and source, over every tick) is a hash aggregate with a partial step
    # before its exchange; only stage two, over one row per bar and source, may sort.
    stage_one = [line for line in plan.splitlines() if "partial_min_by(price" in line]
    assert stage_one and all("HashAggregate" in line for line in stage_one)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_line_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_text(tick_jobs.parsed_ticks(spark, sf001))
    assert "ReadSchema: struct<source:string,line_no:bigint,line:string>" in plan
    assert "landed_at" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_code_lists_are_broadcast(spark, sf001):
    plan = plan_text(message_jobs.decoded_messages(spark, sf001), "simple")
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan


def test_request_copies_removed_by_hash_aggregate(spark, sf001):
    plan = plan_text(account_jobs.clean_request_log(spark, sf001), "simple")
    assert "SortAggregate" not in plan


def test_no_python_in_account_documents(spark, sf001):
    plan = plan_text(account_jobs.account_documents(spark, sf001), "simple")
    assert "Python" not in plan


def test_messages_are_parsed_once_for_their_price(spark, sf001):
    plan = plan_text(message_jobs.decoded_messages(spark, sf001), "simple")
    assert plan.count("$.last.value") == 1
