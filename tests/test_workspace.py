"""Listings of stage folders."""

from tideline import workspace


def _processes() -> int:
    """How many processes and threads this machine has started."""
    with open("/proc/stat") as f:
        return next(int(line.split()[1]) for line in f if line.startswith("processes "))


def test_a_listing_starts_no_process_per_file(spark, tmp_path):
    (tmp_path / "a/b").mkdir(parents=True)
    for i in range(600):
        (tmp_path / f"a/b/{i}").write_text("x" * (i % 2))
    (tmp_path / "a/_hidden").write_text("")
    before = _processes()
    empty = list(workspace.empty_files(spark, str(tmp_path)))
    found = list(workspace.list_tree(spark, str(tmp_path)))
    assert _processes() - before < 300
    assert {name for name, _ in empty} == {f"a/b/{i}" for i in range(0, 600, 2)}
    assert {(name, size) for name, size, _ in found} == {(f"a/b/{i}", i % 2) for i in range(600)} | {("a/_hidden", 0)}
