"""Jobs over raw files against plain Python over the same bytes."""

from __future__ import annotations

import glob
import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from wordtally.plans import landing as L

# The characters that make a token blank.
BLANK = set("\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000") | {chr(c) for c in range(0x2000, 0x200B)}


def _current(tables):
    newest = {}
    for row in pq.read_table(os.path.join(tables, "raw_files.parquet")).to_pylist():
        if not re.search("(^|/)[_.]", row["path"]):
            newest[row["path"]] = max(newest.get(row["path"], row), row, key=lambda r: (r["staged_at"], r["file_id"]))
    return newest


def _report(contents):
    counts = Counter()
    for content in contents:
        text = content.removeprefix(b"\xef\xbb\xbf").decode("utf-8", "replace")
        for token in re.split(" |\r\n|\r|\n", text):
            if set(token) - BLANK:
                counts[token.lower()] += 1
    order = sorted(counts.items(), key=lambda c: (-c[1], c[0].encode()))
    return [(i, f"{word.ljust(30, '.')} {n}") for i, (word, n) in enumerate(order, 1)]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_folder_report_equals_plain_count(spark, which, tables_small, tables_odd):
    tables = tables_small if which == "small" else tables_odd
    found = sorted(tuple(r) for r in L.folder_wordcount_report(spark, tables).collect())
    assert found == _report(r["content"] for r in _current(tables).values())


def _raw(spark, contents):
    import datetime as dt

    rows = [(i, f"/landing/{i}.gz", dt.datetime(2026, 10, 1), c) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, "file_id long, path string, staged_at timestamp, content binary")


def test_line_ends_change_nothing_and_uploads_replace_each_other(spark, scratch):
    # Made-up files: byte-order marks, broken and cut-off characters, blank lines, no last line end.
    mark = b"\xef\xbb\xbf"
    contents = [mark + mark + "Sol İ ΟΣ\n\nsol   x y\n".encode(), b"e\xff\xe2\x82 \xf0\x9f\x98", mark, b"", b"a\tb\nA\tB"]
    source, output = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    for end in (b"\n", b"\r\n", b"\r"):
        changed = [c.replace(b"\n", end) for c in contents]
        assert L.upload(_raw(spark, changed), source) == len(contents)
        stored = {os.path.basename(f): open(f, "rb").read() for f in glob.glob(f"{source}/*")}
        assert stored == {f"part-{i}.txt": c for i, c in enumerate(changed)}
        report = L.report_of_folder(spark, source, output)
        assert sorted(tuple(r) for r in report.collect()) == _report(contents)
        lines = b"".join(open(f, "rb").read() for f in sorted(glob.glob(f"{output}/part-*"))).decode().split("\n")
        assert lines == [line for _, line in _report(contents)] + [""]
    with pytest.raises(ValueError):
        L.report_of_folder(spark, source, scratch)


def _lines(rows):
    for path, row in rows.items():
        content = row["content"]
        try:
            text, encoding = content.decode("utf-8"), "utf-8"
        except UnicodeDecodeError:
            if content.startswith(b"\xef\xbb\xbf") or re.search(b"[\x80-\x9f]", content):
                continue
            text, encoding = content.decode("latin-1"), "latin-1"
        lines = re.split("\r\n|\r|\n", text.removeprefix("\ufeff"))
        for i, line in enumerate(lines[:-1] if lines[-1] == "" else lines, 1):
            yield path, i, line, encoding


@pytest.mark.parametrize("which", ["small", "odd"])
def test_import_keeps_lines_and_sets_damaged_files_aside(spark, which, tables_small, tables_odd):
    tables = tables_small if which == "small" else tables_odd
    current, found = _current(tables), L.landing_import(spark, tables)
    assert Counter(tuple(r) for r in found.collect()) == Counter(_lines(current))
    folder = os.path.dirname(found.inputFiles()[0].removeprefix("file://").removeprefix("file:"))
    damaged = pq.read_table(os.path.join(os.path.dirname(folder), "damaged")).to_pylist()
    readable = {path for path, *_ in _lines({p: {"content": r["content"] + b"x"} for p, r in current.items()})}
    assert {r["path"]: r["content"] for r in damaged} == {p: r["content"] for p, r in current.items() if p not in readable}
