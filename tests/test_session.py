"""The shared folder comes from the session, with a local fallback only in local mode."""

import pytest

from tickbars.session import new_job_dir, shared_dir


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self.checkpoint = checkpoint

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = path


class _Session:
    def __init__(self, value, master, checkpoint=None):
        self.conf = _Conf(value)
        self.sparkContext = _Context(master, checkpoint)


def test_configured_folder_is_used():
    s = _Session("hdfs:///shared/ckpt/", "yarn")
    assert shared_dir(s) == "hdfs:///shared/ckpt"
    assert s.sparkContext.checkpoint == "hdfs:///shared/ckpt/"


def test_cluster_without_a_folder_refuses():
    with pytest.raises(RuntimeError):
        shared_dir(_Session(None, "yarn"))


def test_local_mode_falls_back_to_a_fresh_folder():
    s = _Session(None, "local[2]")
    path = shared_dir(s)
    assert s.sparkContext.checkpoint == path
    assert new_job_dir(s, "x").startswith(path + "/tickbars-x-")
