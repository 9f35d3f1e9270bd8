import pytest

from rivulet.plans import devices
from tests.oracle import assert_same, duck

CASES = [
    (devices.decode_device_events_query, devices.DECODE_DEVICE_EVENTS_SQL),
    (devices.export_device_events, devices.EXPORT_DEVICE_EVENTS_SQL),
    (devices.state_machine_alerts, devices.STATE_MACHINE_ALERTS_SQL),
    (devices.device_alert_summary, devices.DEVICE_ALERT_SUMMARY_SQL),
    (devices.device_state_upsert, devices.DEVICE_STATE_UPSERT_SQL),
    (devices.device_runs, devices.DEVICE_RUNS_SQL),
    (devices.render_alert_lines, devices.RENDER_ALERT_LINES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, query, sql):
    assert_same(query(spark, root), duck(root, sql))
