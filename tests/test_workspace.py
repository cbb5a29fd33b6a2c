from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from martwright.workspace import (
    SHARED_FOLDER_SETTING,
    materialize,
    get_shared_folder,
    temporary_table,
)


def make_session_without_shared_folder(master):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_intermediate_tables_use_configured_shared_folder(spark):
    folder = get_shared_folder(spark)
    assert folder == spark.conf.get(SHARED_FOLDER_SETTING, folder).rstrip("/")
    materialized_df = materialize(spark.range(3), "kept")
    with temporary_table(spark.range(5)) as temporary_df:
        files = [df.inputFiles()[0] for df in (materialized_df, temporary_df)]
    assert all(urlparse(folder).path in file for file in files)
    assert [Path(urlparse(file).path).exists() for file in files] == [True, False]


def test_cluster_requires_configured_shared_folder():
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(make_session_without_shared_folder("yarn"))


def test_local_mode_creates_and_reuses_temporary_folder():
    session = make_session_without_shared_folder("local[2]")
    folder = get_shared_folder(session)
    assert Path(folder).is_dir() and get_shared_folder(session) == folder
