from ledgerlens import session
from ledgerlens.plans import preparation
from ledgerlens.session import bounded_tasks
from ledgerlens.sources import store
from helpers import lines_folder


def test_tasks_do_not_grow_with_the_table(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    names = ["spark.sql.shuffle.partitions", "spark.sql.files.minPartitionNum"]
    before = [spark.conf.get(n, None) for n in names]
    with bounded_tasks(spark.range(995)):
        assert [spark.conf.get(n) for n in names] == ["100", "100"]
    assert [spark.conf.get(n, None) for n in names] == before
    with bounded_tasks(spark.range(5)):
        assert [spark.conf.get(n, None) for n in names] == before


def test_storing_the_clean_table_bounds_its_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 20)
    seen = []
    write = store.write_clustered
    monkeypatch.setattr(store, "write_clustered", lambda *a, **k: (seen.append(int(spark.conf.get("spark.sql.shuffle.partitions"))), write(*a, **k)))
    rows = preparation.clean_store_lines(spark, lines_folder(spark, tmp_path / "data")).count()
    assert rows == 400 and seen[0] == 40
