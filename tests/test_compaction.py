"""Packed files: their sizes and number, and every line read back."""

from __future__ import annotations

import glob
import os
import random
from collections import Counter

import pytest

from wordtally.plans import compaction as P


def _packed(folder):
    out = {}
    for path in glob.glob(f"{folder}/*/part-*"):
        name = os.path.basename(os.path.dirname(path))
        assert name not in out, "one file in each folder"
        with open(path, "rb") as fh:
            out[name] = fh.read()
    return out


@pytest.mark.parametrize("block,seed", [(64, 1), (100, 2), (101, 3), (1000, 4), (10**6, 5)])
def test_files_fit_a_block_and_keep_every_line(spark, scratch, block, seed):
    rng = random.Random(seed)
    lengths = lambda: rng.choice([0, 1, 5, 20, rng.randrange(60), block // 2, block - 1, block, 3 * block] if block < 10**4 else [0, 9, 70])
    rows = [(f"/c/{p} é.txt", i, rng.choice([None, "x" * lengths(), "ü\r" * (lengths() // 3)])) for p in range(9) for i in range(1, rng.randrange(2, 60))]
    table = spark.createDataFrame(rows, "path string, line_no long, value string").repartition(6)
    ranges = P.pack_lines(table, f"{scratch}/out", block).collect()
    files = _packed(f"{scratch}/out")
    size = sum(len((v or "").encode()) + 1 for _, _, v in rows)
    assert len(files) <= 2 * -(-size // block)
    assert all(len(c) <= block or c.count(b"\n") == 1 for c in files.values())
    held = {(p, i): (v or "") for p, i, v in rows}
    wanted = {}
    for r in sorted(ranges, key=lambda r: (r.packed_file, r.path)):
        assert r.n_lines == r.last_line - r.first_line + 1
        wanted.setdefault(r.packed_file, []).extend(held.pop((r.path, i)) + "\n" for i in range(r.first_line, r.last_line + 1))
    assert not held  # no line is left and none went to two files
    assert {name: "".join(lines).encode() for name, lines in wanted.items()} == files


def test_nothing_to_pack(spark, scratch):
    none = spark.createDataFrame([], "path string, line_no long, value string")
    assert P.pack_lines(none, f"{scratch}/out").count() == 0


def test_corpus_ranges_cover_the_current_lines(spark, tables_odd):
    from wordtally.sources.corpus import Corpus

    lines = Counter(r.path for r in Corpus.from_tables(spark, tables_odd).rows(carry=("path",)).select("path").collect())
    found = P.corpus_compact(spark, tables_odd).collect()
    assert Counter({r.path: r.n_lines for r in found}) == lines and len(found) == len(lines)
