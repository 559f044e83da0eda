"""Reading one zip archive from many tasks."""

from __future__ import annotations

import random
import zipfile

import pytest
from pyspark.errors import PySparkException

from tradelens.sources.archives import zip_lines
from tradelens.sources.large_archives import large_archive_lines
from tradelens.sources.lines import read_binary_files

ODD_MEMBERS = {
    "empty.csv": b"", "one.csv": b"no ending", "sub/ends.csv": "﻿a\r\nb\rc\n\né;\U0001f600\n".encode(),
    "broken.csv": b"\xff\xfe;\n", "long.csv": b"x" * 3_000_000 + b"\nlast",
}


def write_archive(path, members, offset=0):
    with open(path, "wb") as file:
        file.seek(offset)
        with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED) as archive:
            for number, (name, content) in enumerate(members.items()):
                archive.writestr(name, content, zipfile.ZIP_STORED if number % 3 == 0 else None)
    return path


@pytest.fixture
def members():
    """Made-up feed files of different sizes, beside odd ones."""
    chosen = random.Random(5)
    many = {
        f"feed-{k}.csv": "".join(f"Land;{k};{chosen.random()}\n" for _ in range(chosen.randrange(9000))).encode()
        for k in range(20)
    }
    return many | ODD_MEMBERS


def rows(df):
    return sorted(map(tuple, df.select("member", "line_no", "value").collect()))


def test_same_lines_as_the_reader_of_whole_archives(spark, scratch_dir, members):
    path = write_archive(f"{scratch_dir}/a.zip", members)
    found = large_archive_lines(spark, path)
    assert found.rdd.getNumPartitions() > 1
    assert rows(found) == rows(zip_lines(read_binary_files(spark, path)))
    assert rows(large_archive_lines(spark, f"file://{path}", split_bytes=1)) == rows(found)


def test_only_line_feeds_end_a_line_if_asked(spark, scratch_dir):
    path = write_archive(f"{scratch_dir}/a.zip", {"m": "﻿a\r\nb\rc\n\n".encode()})
    assert rows(large_archive_lines(spark, path, "lf")) == [("m", 1, "﻿a\r"), ("m", 2, "b\rc"), ("m", 3, "")]


def test_an_archive_beyond_two_gigabytes(spark, scratch_dir, members):
    # The gap before the first member takes no room on the disk.
    far = write_archive(f"{scratch_dir}/far.zip", members, offset=5 << 30)
    near = write_archive(f"{scratch_dir}/near.zip", members)
    assert rows(large_archive_lines(spark, far, split_bytes=50_000)) == rows(large_archive_lines(spark, near))


def test_empty_and_damaged_archives(spark, scratch_dir, members):
    assert rows(large_archive_lines(spark, write_archive(f"{scratch_dir}/none.zip", {}))) == []
    content = open(write_archive(f"{scratch_dir}/a.zip", members), "rb").read()
    cut, changed = f"{scratch_dir}/cut.zip", f"{scratch_dir}/changed.zip"
    with open(cut, "wb") as file:
        file.write(content[: len(content) // 2])
    at = content.index(b"no ending") if b"no ending" in content else len(content) // 3
    with open(changed, "wb") as file:
        file.write(content[:at] + bytes([content[at] ^ 1]) + content[at + 1 :])
    for path in (cut, changed):
        with pytest.raises(PySparkException):
            rows(large_archive_lines(spark, path))
