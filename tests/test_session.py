from __future__ import annotations

from types import SimpleNamespace

import pytest

from shelfcast.session import (
    checkpoint_reliably,
    run_in_parallel,
    new_scratch_folder,
    get_shared_folder,
)


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    assert new_scratch_folder(spark).startswith(
        spark.conf.get("spark.checkpoint.dir") + "/"
    )
    assert new_scratch_folder(spark) != new_scratch_folder(spark)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_checkpoints_are_written_to_shared_folder(spark):
    assert checkpoint_reliably(spark.range(3)).count() == 3
    assert get_shared_folder(spark) in spark.sparkContext.getCheckpointDir()


def test_parallel_actions_all_finish_before_a_failure_is_raised(spark):
    results = []

    def action(divisor: int) -> None:
        results.append(1 // divisor)

    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, action, [0, 1, 1])
    assert results == [1, 1]
