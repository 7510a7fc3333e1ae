import pytest

from cryoledger.llm.storage import TaskFileSystem


def test_writes_are_atomic_for_interrupted_and_concurrent_attempts(tmp_path):
    fs = TaskFileSystem(tmp_path.as_uri())
    with pytest.raises(KeyboardInterrupt), fs.create("part") as file:
        file.write(b"half")
        raise KeyboardInterrupt
    assert not (tmp_path / "part").exists()
    with fs.create("part") as slow_writer, fs.create("part") as fast_writer:
        slow_writer.write(b"whole")
        fast_writer.write(b"whole")
    assert fs.open("part").read() == b"whole"
