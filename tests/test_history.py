"""The flow history: compared with its DuckDB statement, loaded repeatedly and in another order."""

import os

import pytest

from flowsight.plans import history as H
from flowsight.sources.tables import read_flow_messages, read_flow_records
from helpers import assert_same, data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_matches_sql(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} folder under TEST_DATA_DIR")
    assert_same(H.merge_flow_history(spark, data_dir), H.MERGE_FLOW_HISTORY_SQL, data_dir)


def test_loads_in_any_order(spark, tmp_path):
    data_dir = os.path.join(data_root(), "odd")
    if not os.path.isdir(data_dir):
        data_dir = os.path.join(data_root(), "sf0.001")
    landed = H.landed_records(read_flow_records(spark, data_dir))
    live = H.live_records(read_flow_messages(spark, data_dir))
    once, again = H.FlowHistory(f"{tmp_path}/once"), H.FlowHistory(f"{tmp_path}/again")
    for part in (landed, live):
        once.add(part)
    for part in (live, landed.limit(100), landed, live):
        again.add(part)
    again.flows.compact(spark)
    for table in ("flows", "rejected"):
        want, got = getattr(once, table).read(spark), getattr(again, table).read(spark)
        assert want.count() == got.count() and want.exceptAll(got).count() == 0
    assert once.rejected.read(spark).where("flow_id IS NOT NULL AND ts IS NOT NULL").count() == 0
