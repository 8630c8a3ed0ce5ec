"""Physical plans: no Python in the token path, no all-pairs join, pruned scans."""

import contextlib
import io

from postlens.plans import jobs


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_lexicon_hits_use_broadcast_equi_join(spark, data_dir):
    p = plan(jobs.lexicon_hits(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastHashJoin" in p
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_corrections_plan_has_no_python(spark, data_dir):
    p = plan(jobs.spelling_corrections(spark, f"{data_dir}/sf0.001"))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
    assert "CartesianProduct" not in p


def test_scan_reads_only_needed_columns(spark, data_dir):
    p = plan(jobs.top_locations(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<message_id:bigint,value:string>" in p


def test_few_splits_are_spread_before_the_parse(spark, data_dir):
    # The sf0.001 feed is one row group, so the scan's parent is the spreading
    # shuffle and the JSON parse (with any filter on parsed fields) runs after it.
    p = plan(jobs.top_locations(spark, f"{data_dir}/sf0.001"))
    tree = p.split("\n\n\n")[0]
    assert "Exchange (2)" in tree and "Scan parquet  (1)" in tree
    assert tree.count("Exchange") == 2
