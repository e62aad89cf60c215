"""Intermediate results go to the cluster's shared folder, and settings are left as they were."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest

from orderloom import scratch
from orderloom.streaming import hot_keys, ingest, totals
from tests.builders import message, order, session_setting


def session_without_shared_folder(master: str) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=context)


def test_intermediate_results_go_to_the_configured_folder(spark, shared_dir):
    kept = scratch.materialize(spark.range(3))
    with scratch.temporary_folder(spark) as folder:
        scratch.materialize(spark.range(3), folder)
        assert Path(folder).is_relative_to(shared_dir) and Path(folder).exists()

    assert not Path(folder).exists()
    assert all(file.startswith(shared_dir.as_uri()) for file in kept.inputFiles())
    assert kept.count() == 3


def test_only_a_local_session_falls_back_to_a_local_folder():
    local = session_without_shared_folder("local[2]")
    assert scratch.get_shared_folder(local) == scratch.get_shared_folder(local)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(session_without_shared_folder("yarn"))


def test_jobs_that_start_side_by_side_never_change_the_callers_settings(
    spark, log, work
):
    jobs = [
        totals.start_hourly_revenue,
        hot_keys.start_hot_keys,
        ingest.start_deduplicated_ingest,
    ]
    log.send(message(order()))

    def state_partitions(job):
        query = job(
            log.topic, work.table(job.__name__), work.stream_settings(job.__name__)
        )
        query.awaitTermination()
        return query.lastProgress.stateOperators[0].numShufflePartitions

    with session_setting(
        spark, "spark.sql.shuffle.partitions", "3"
    ), ThreadPoolExecutor() as pool:
        before = spark.conf.getAll
        runs = [pool.submit(state_partitions, job) for job in jobs]
        while not all(run.done() for run in runs):
            assert spark.conf.getAll == before
        assert [run.result() for run in runs] == [
            8,
            8,
            3,
        ] and spark.conf.getAll == before
