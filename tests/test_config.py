"""Where job state goes: settings first, never a machine-local folder on a cluster."""

from __future__ import annotations

import pytest

from sparkrec import config


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, values):
        self.master = master
        self._conf = _Conf(values)

    def getConf(self):
        return self._conf


class _Session:
    def __init__(self, master, values):
        self.conf = _Conf(values)
        self.sparkContext = _Context(master, values)


def test_workspace_setting_wins():
    session = _Session("yarn", {config.WORKSPACE_CONF: "hdfs://nn/jobs/", config.CHECKPOINT_CONF: "hdfs://nn/ck"})
    assert config._workspace_setting(session) == "hdfs://nn/jobs"


def test_checkpoint_folder_is_used_next():
    session = _Session("yarn", {config.CHECKPOINT_CONF: "hdfs://nn/ck/"})
    assert config._workspace_setting(session) == "hdfs://nn/ck/sparkrec"


def test_cluster_without_shared_folder_is_refused():
    with pytest.raises(RuntimeError, match="shared folder"):
        config._workspace_setting(_Session("yarn", {}))


def test_local_mode_falls_back_to_temp():
    assert config._workspace_setting(_Session("local[4]", {})).endswith("sparkrec-workspace")


def test_state_is_kept_per_version_and_table_folder():
    a = config.tables_key("/data/a")
    assert a == config.tables_key("/data/a/") and a != config.tables_key("/data/b")
