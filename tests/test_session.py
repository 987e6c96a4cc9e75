"""The shared work folder: taken from the session, one fresh folder per run."""

from __future__ import annotations

import os

from tickgate.session import checkpoint_root, new_run_dir


def test_run_folders_are_fresh_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = new_run_dir(spark, "x"), new_run_dir(spark, "x")
    assert a != b
    assert a.startswith(root) and b.startswith(root)
    assert os.path.isdir(a.removeprefix("file:")) and os.path.isdir(b.removeprefix("file:"))


def test_root_comes_from_the_session_setting(spark):
    assert checkpoint_root(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")
