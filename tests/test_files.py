"""Landed files and archives into lines, and order-preserving compaction.

Archives are built in the tests from invented feed lines, in every layout
the readers accept, plus broken ones.
"""

from __future__ import annotations

import gzip
import io
import os
import tarfile
import zipfile

from tests.test_classic_reports import CLEAN
from tradelens.operators import counts
from tradelens.sources import archives, compaction

TEXT = "\n".join(CLEAN) + "\n"


def _zip(members: dict[str, bytes], directory: str | None = "data/") -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        if directory:
            zf.writestr(directory, b"")
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def _tar(members: dict[str, bytes], gz: bool) -> bytes:
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w:gz" if gz else "w") as tf:
        info = tarfile.TarInfo("data")
        info.type = tarfile.DIRTYPE
        tf.addfile(info)
        for name, data in members.items():
            info = tarfile.TarInfo(name)
            info.size = len(data)
            tf.addfile(info, io.BytesIO(data))
    return buf.getvalue()


def _files(spark, items):
    return spark.createDataFrame(
        [(p, None, len(c), bytearray(c)) for p, c in items],
        "path string, modification_time timestamp, length bigint, content binary",
    )


def test_split_text_lines_endings_and_marks():
    assert _lines_of(b"a\r\nb\rc\nd") == ["a", "b", "c", "d"]
    assert _lines_of(b"a\n") == ["a"]
    assert _lines_of(b"\xef\xbb\xbfa\n\n") == ["a", ""]
    assert _lines_of(b"") == []
    assert _lines_of(b"\xef\xbb\xbf") == []
    assert _lines_of(b"\n") == [""]


def test_every_layout_gives_the_same_counts(spark):
    third = len(CLEAN) // 3
    parts = [CLEAN[:third], [CLEAN[0]] + CLEAN[third:2 * third], [CLEAN[0]] + CLEAN[2 * third:]]
    split_texts = [("\n".join(p) + "\n").encode() for p in parts]
    layouts = {
        "plain.csv": TEXT.encode(),
        "crlf.csv": TEXT.replace("\n", "\r\n").encode(),
        "cr.csv": TEXT.replace("\n", "\r").encode(),
        "bom.csv": b"\xef\xbb\xbf" + TEXT.encode(),
        "no-final-newline.csv": TEXT.rstrip("\n").encode(),
        "gzipped.csv.gz": gzip.compress(TEXT.encode()),
        "members.zip": _zip({f"data/m{i}.csv": t for i, t in enumerate(split_texts)}),
        "members.tar": _tar({f"data/m{i}.csv": t for i, t in enumerate(split_texts)}, gz=False),
        "members.tar.gz": _tar({"m.csv": TEXT.encode()}, gz=True),
        "members.tgz": _tar({f"m{i}.csv": t for i, t in enumerate(split_texts)}, gz=True),
    }
    files = _files(spark, layouts.items())
    lines = archives.all_file_lines(files)
    expected = sorted(tuple(r) for r in counts.transactions_per_year(
        spark.createDataFrame([(v,) for v in CLEAN], "value string")).collect())
    for path in layouts:
        one = lines.where(lines.path == path).select("value")
        assert sorted(tuple(r) for r in counts.transactions_per_year(one).collect()) == expected, path


def test_zip_and_tar_rows_and_broken_archives(spark):
    good_zip = _zip({"data/m00.csv": b"x;1\r\ny;2", "empty.csv": b""})
    good_tar = _tar({"data/m00.csv": b"\xef\xbb\xbfh\nx\n"}, gz=False)
    broken_zip = good_zip[: len(good_zip) // 2]
    broken_tgz = _tar({"m.csv": TEXT.encode() * 50}, gz=True)[:-40]
    files = _files(spark, [
        ("a.zip", good_zip), ("b.tar", good_tar), ("c.zip", broken_zip), ("d.tgz", broken_tgz),
    ])
    zrows = sorted(tuple(r) for r in archives.zip_lines(files).collect())
    assert zrows == [("a.zip", "data/m00.csv", 1, "x;1"), ("a.zip", "data/m00.csv", 2, "y;2")]
    trows = sorted(tuple(r) for r in archives.tar_lines(files).collect())
    assert trows == [("b.tar", "data/m00.csv", 1, "h"), ("b.tar", "data/m00.csv", 2, "x")]
    bad = sorted(r.path for r in archives.unreadable_files(files).collect())
    assert bad == ["c.zip", "d.tgz"]
    inv = {r.path: r for r in archives.archive_inventory(files).collect()}
    assert (inv["a.zip"].kind, inv["a.zip"].readable, inv["a.zip"].members) == ("zip", True, 2)
    assert inv["a.zip"].unpacked_bytes == len(b"x;1\r\ny;2")
    assert (inv["d.tgz"].kind, inv["d.tgz"].readable, inv["d.tgz"].members) == ("tar.gz", False, None)
    assert inv["c.zip"].packed_bytes == len(broken_zip)


def test_compaction_keeps_path_and_line_order(spark, scratch_dir):
    items = [
        ("in/b.csv", b"b1\r\nb2"),
        ("in/a.csv", b"\xef\xbb\xbfa1\na2\n"),
        ("in/c.csv", b""),
        ("in/skip.csv.gz", gzip.compress(b"z\n")),
    ]
    files = _files(spark, items).where("path LIKE '%.csv'")
    dest = os.path.join(scratch_dir, "out")
    rows = compaction.compact_text_files(files, dest, num_files=2, separator="--")
    got = [(r.seq, r.source_path, r.value) for r in rows.orderBy("seq").collect()]
    assert got == [
        (0, "in/a.csv", "a1"), (1, "in/a.csv", "a2"), (2, None, "--"),
        (3, "in/b.csv", "b1"), (4, "in/b.csv", "b2"), (5, None, "--"),
        (6, None, "--"),
    ]
    parts = sorted(p for p in os.listdir(dest) if p.startswith("part-"))
    assert len(parts) == 2
    text = []
    for p in parts:
        with open(os.path.join(dest, p), encoding="utf-8") as f:
            text.extend(line.rstrip("\n") for line in f)
    assert text == [g[2] for g in got]


def test_compact_folder_takes_direct_children_only(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    os.makedirs(os.path.join(src, "sub"))
    for name, body in (("x.csv", "x1\n"), ("y.csv", "y1\ny2\n"), ("part-00000", "p\n"),
                       ("sub/z.csv", "z\n" * 5000), ("_SUCCESS", ""), ("_x", "_x\n"), (".x y%20", ".x")):
        with open(os.path.join(src, name), "w") as f:
            f.write(body)
    rows = compaction.compact_folder(spark, src, os.path.join(scratch_dir, "dst"))
    assert [r.value for r in rows.orderBy("seq").collect()] == [".x", "_x", "p", "x1", "y1", "y2"]
    os.makedirs(os.path.join(scratch_dir, "none"))
    empty = compaction.compact_folder(spark, os.path.join(scratch_dir, "none"), os.path.join(scratch_dir, "no"))
    assert empty.count() == 0


def test_text_files_read_from_a_folder(spark, scratch_dir):
    from tradelens.sources.lines import read_binary_files

    folder = os.path.join(scratch_dir, "drop")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "wb") as f:
        f.write(b"\xef\xbb\xbfh\r\n1\r2")
    with open(os.path.join(folder, "b.csv.gz"), "wb") as f:
        f.write(gzip.compress(b"x\ny\n"))
    rows = archives.text_file_lines(read_binary_files(spark, f"{folder}/*"))
    got = sorted((os.path.basename(r.path), r.line_no, r.value) for r in rows.collect())
    assert got == [("a.csv", 1, "h"), ("a.csv", 2, "1"), ("a.csv", 3, "2"),
                   ("b.csv.gz", 1, "x"), ("b.csv.gz", 2, "y")]


def test_text_reader_handles_marks_endings_and_gzip(spark, scratch_dir):
    from tradelens.sources.lines import read_lines

    folder = os.path.join(scratch_dir, "feeds")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "wb") as f:
        f.write(b"\xef\xbb\xbf" + TEXT.replace("\n", "\r\n").encode())
    with open(os.path.join(folder, "b.csv"), "wb") as f:
        f.write(TEXT.replace("\n", "\r").encode())
    with open(os.path.join(folder, "c.csv.gz"), "wb") as f:
        f.write(gzip.compress(TEXT.rstrip("\n").encode()))
    per_year = counts.transactions_per_year(read_lines(spark, folder))
    # Each file holds the clean feed once; its header must be recognized in all three.
    assert sorted(tuple(r) for r in per_year.collect()) == [("2015", 9), ("2016", 15)]


def _lines_of(data):
    return list(archives.text_lines(io.BytesIO(data)))


def _plain_tar(members):
    packed = io.BytesIO()
    with tarfile.open(fileobj=packed, mode="w") as tf:
        for name, body in members:
            info = tarfile.TarInfo(name)
            info.size = len(body)
            tf.addfile(info, io.BytesIO(body))
    return packed.getvalue()


def test_damaged_tars_give_no_lines(spark):
    # Made-up damage: cuts and changed bytes behind a first, whole member.
    whole = _plain_tar([("a.csv", b"a\n"), ("b.csv", b"b\n")])
    packed = gzip.compress(whole)
    damaged_header = whole[:1024] + b"\xff" * 200 + whole[1224:]
    items = [
        ("good.tar", whole), ("good.tgz", packed),
        ("cut-between.tar", whole[:1024]), ("cut-in-header.tar", whole[:1300]),
        ("bad-header.tar", damaged_header), ("bad-header.tar.gz", gzip.compress(damaged_header)),
        ("bad-sum.tgz", packed[:-8] + b"\x00" * 4 + packed[-4:]), ("cut-trailer.tgz", packed[:-3]),
    ]
    files = _files(spark, items)
    got = sorted((r.archive, r.value) for r in archives.tar_lines(files).collect())
    assert got == [("good.tar", "a"), ("good.tar", "b"), ("good.tgz", "a"), ("good.tgz", "b")]
    bad = {r.path for r in archives.unreadable_files(files).collect()}
    assert bad == {name for name, _ in items[2:]}
    readable = {r.path for r in archives.archive_inventory(files).collect() if r.readable}
    assert readable == {"good.tar", "good.tgz"}
