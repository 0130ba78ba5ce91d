"""Choice of the shared folder: configured, context, local-mode fallback, or refusal."""

import pytest

from gridlens.session import scratch_path, shared_dir


class _Conf:
    def __init__(self, values):
        self.values = dict(values)

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self.checkpoint = checkpoint

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = path


class _Session:
    """A stand-in exposing only what the folder choice reads."""

    def __init__(self, master, conf=None, checkpoint=None):
        self.conf = _Conf(conf or {})
        self.sparkContext = _Context(master, checkpoint)


def test_configured_folder_wins():
    s = _Session("spark://cluster:7077", {"spark.checkpoint.dir": "hdfs://nn/shared/"}, "hdfs://nn/other")
    assert shared_dir(s) == "hdfs://nn/shared"
    assert scratch_path(s, "warehouse").startswith("hdfs://nn/shared/gridlens/warehouse-")


def test_context_folder_is_used_when_conf_is_unset():
    assert shared_dir(_Session("yarn", checkpoint="hdfs://nn/ck/abc")) == "hdfs://nn/ck/abc"


def test_cluster_without_shared_folder_is_refused():
    with pytest.raises(RuntimeError):
        shared_dir(_Session("spark://cluster:7077"))


def test_local_mode_gets_a_folder_once():
    s = _Session("local[4]")
    first = shared_dir(s)
    assert first and shared_dir(s) == first
