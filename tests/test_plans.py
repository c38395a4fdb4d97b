"""Physical plan shape of the flagship report and of the hot paths."""

import contextlib
import io
import re

from flowsight.plans import traffic
from flowsight.streaming import scoring
from flowsight.sources.tables import read_flow_messages


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_address_report_scans_once_with_pushed_filters(spark, sf001):
    df = traffic.address_report(spark, sf001)
    text = plan_text(df)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    formatted = buf.getvalue()
    assert len(re.findall(r"^\(\d+\) Scan parquet", formatted, flags=re.M)) == 1
    assert "PushedFilters: [IsNotNull(src_ip), IsNotNull(label2), IsNotNull(ts), EqualTo(src_ip,10.152.152.11)" \
        in formatted
    assert "ReadSchema: struct<src_ip:string,ts:timestamp,total_fwd_packet:float,label2:string>" in formatted
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scoring_parses_each_message_once(spark, sf001):
    df = scoring.message_features(read_flow_messages(spark, sf001))
    text = plan_text(df)
    assert text.count("parseJson") == 1
    assert "Generate" in text


def test_no_python_evaluation_in_jobs(spark, sf001):
    from flowsight.plans import messages, models, quality

    jobs = [traffic.source_packet_stats, traffic.daily_top_sources, traffic.watch_list_report, traffic.sender_fanout,
            quality.duplicate_flow_report, quality.non_finite_feature_counts, quality.cast_rate_features,
            messages.decode_flow_messages, messages.message_field_completeness, messages.dedup_flow_messages,
            models.assemble_features, models.predict_fixed_model, models.daily_accuracy_fixed_model]
    for job in jobs:
        text = plan_text(job(spark, sf001))
        assert "EvalPython" not in text and "PythonUDF" not in text, job.__name__
