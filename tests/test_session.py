"""The work folder: shared when configured, local only for a session on one machine."""

from types import SimpleNamespace

import pytest

from podrisk import session


def fake_session(master, checkpoint_dir=None):
    """A stand-in for a session with the given master and checkpoint folder."""
    state = {"dir": checkpoint_dir}
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: state["dir"],
        setCheckpointDir=lambda path: state.update(dir=path),
    )
    conf = SimpleNamespace(get=lambda key, default=None: default)
    return SimpleNamespace(sparkContext=context, conf=conf)


@pytest.mark.parametrize("master", ["local", "local[*]", "local[8]"])
def test_local_session_gets_a_folder_and_keeps_it(master):
    spark = fake_session(master)
    first = session.work_dir(spark)
    assert first and session.work_dir(spark) == first


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"])
def test_cluster_without_shared_folder_is_an_error(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.work_dir(fake_session(master))


def test_configured_folder_is_used():
    assert session.work_dir(fake_session("yarn", "hdfs://shared/ckpt/")) == "hdfs://shared/ckpt"
