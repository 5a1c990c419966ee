"""Job output folders: stable across calls, new once an input table changes."""

from __future__ import annotations

from receiptwise import runs
from receiptwise.session import checkpoint_dir


def test_folder_follows_the_input(spark, tmp_path):
    table = tmp_path / "dim_user.parquet"
    table.write_bytes(b"one")
    first = runs._out(spark, str(tmp_path), "job")
    assert runs._out(spark, str(tmp_path), "job") == first and first.startswith(checkpoint_dir(spark))
    table.write_bytes(b"other")
    assert runs._out(spark, str(tmp_path), "job") != first


def test_merging_users_twice_gives_the_same_table(spark, smallest):
    once, twice = (sorted(map(str, runs.upsert_users(spark, smallest).collect())) for _ in range(2))
    assert once == twice
