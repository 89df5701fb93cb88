import os

import pytest

from meterline.session import new_run_dir, steps_removed, stored


def folders(spark, name):
    root = os.path.dirname(new_run_dir(spark, name))
    return [f for f in os.listdir(root) if f.startswith(name)] if os.path.isdir(root) else []


def test_steps_go_when_their_block_ends(spark):
    with steps_removed(spark) as made:
        step = stored(spark.range(5), "passing-step")
        kept = new_run_dir(spark, "lasting-result")
        step.write.parquet(kept)
        assert len(made) == len(folders(spark, "passing-step")) == 1
    assert not folders(spark, "passing-step")
    assert spark.read.parquet(kept).count() == 5
    assert stored(spark.range(3), "later-step").count() == 3 and len(folders(spark, "later-step")) == 1


def test_steps_of_a_failed_block_stay(spark):
    with pytest.raises(KeyError), steps_removed(spark):
        stored(spark.range(5), "failed-step")
        raise KeyError
    assert len(folders(spark, "failed-step")) == 1
