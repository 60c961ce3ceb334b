"""A refresh of the stored network that stops before its end loses nothing when repeated."""

import pytest

from spark_topology.operators import changes
from spark_topology.plans import feed as plan
from spark_topology.sources import tables
from spark_topology.sources.store import TableStore


def test_stopped_refresh_is_repeated_in_full(spark, odd, tmp_path, monkeypatch):
    ways, points, feed = (tables.read_table(spark, odd, t) for t in ("ways", "points", "way_changes"))

    def refreshed(name, stop):
        store = TableStore(spark, str(tmp_path / name))
        if stop:
            with monkeypatch.context() as m:
                m.setattr(changes, "refresh_nodes", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
                with pytest.raises(RuntimeError):
                    plan.refresh_topology(spark, store, ways, feed, points)
        plan.refresh_topology(spark, store, ways, feed, points)
        return {t: sorted(map(repr, store.read(t).collect())) for t in ("links", "nodes", "applied")}

    assert refreshed("stopped", True) == refreshed("whole", False)
