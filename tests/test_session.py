"""Work folders for written intermediates come from the session's checkpoint folder."""

from __future__ import annotations

from threading import Barrier

import pytest

from sheetfold.session import checkpoint_root, new_work_dir, together


def test_work_dirs_are_fresh_and_below_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    first, second = new_work_dir(spark, "load"), new_work_dir(spark, "load")
    assert first != second
    assert first.startswith(root + "/load-") and second.startswith(root + "/load-")


def test_steps_together_run_side_by_side_and_pass_on_errors(spark):
    meeting = Barrier(2, timeout=60)
    places = together(spark, meeting.wait, lambda: meeting.wait() + 10, lambda: spark.range(3).count())
    assert places in ([0, 11, 3], [1, 10, 3])
    with pytest.raises(ZeroDivisionError):
        together(spark, lambda: 1 / 0, lambda: spark.range(3).count())
