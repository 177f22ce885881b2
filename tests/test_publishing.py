"""Readers see the tables of one run or of the next, never of both, whenever a run stops."""

import pytest

from lessonboard.plans.publishing import KEPT, publish, published


def _write(spark, value, tables=("a", "b"), stop=None):
    def write(path):
        for name in tables:
            if name == stop:
                raise RuntimeError("stopped between two tables")
            spark.createDataFrame([(value,)], "value INT").write.mode("overwrite").parquet(f"{path}/{name}")

    return write


def _seen(spark, out):
    return {name: spark.read.parquet(f"{published(spark, out).path}/{name}").first()[0] for name in ("a", "b")}


def test_a_stopped_run_changes_nothing(spark, tmp_path):
    out = str(tmp_path)
    assert published(spark, out) is None
    with pytest.raises(RuntimeError):
        publish(spark, out, _write(spark, 0, stop="b"))
    assert published(spark, out) is None
    for value in range(1, KEPT + 3):
        publish(spark, out, _write(spark, value), snapshot_id=10 * value)
        assert _seen(spark, out) == {"a": value, "b": value}
        with pytest.raises(RuntimeError):
            publish(spark, out, _write(spark, -1, stop="b"))
        assert _seen(spark, out) == {"a": value, "b": value} and published(spark, out).snapshot_id == 10 * value
    assert len(list((tmp_path / "runs").iterdir())) == KEPT


def test_a_stop_while_the_run_is_named(spark, tmp_path):
    out = str(tmp_path)
    for value in range(1, KEPT + 1):
        publish(spark, out, _write(spark, value))
    # An overwrite deletes the old name first; the job ends before the new one is complete.
    named = tmp_path / "_published" / str((KEPT + 1) % KEPT)
    for file in named.iterdir():
        file.unlink()
    (named / "_temporary").mkdir()
    assert _seen(spark, out) == {"a": KEPT, "b": KEPT}
    assert publish(spark, out, _write(spark, 9)).number == KEPT + 1
    assert _seen(spark, out) == {"a": 9, "b": 9}
