"""The Merkle manifest against a plain version that builds whole trees."""

import random
import zlib
from hashlib import sha256

import pytest

from feedmill.llm import merkle, queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(doc_id, text, lang, source, n_chars):
    return _digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])


def _tree(leaves):
    """The root, and for each leaf the (left, right) neighbours on the way up."""
    ways, nodes = [[] for _ in leaves], [(leaf, [i]) for i, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        above = []
        for at in range(0, len(nodes), 2):
            run = nodes[at:at + 2]
            for k, (_, below) in enumerate(run):
                for i in below:
                    ways[i].append(("".join(n for n, _ in run[:k]), "".join(n for n, _ in run[k + 1:])))
            above.append((_digest(*[n for n, _ in run]), [i for _, below in run for i in below]))
        nodes = above
    return nodes[0][0], ways


def _plain(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0] is not None, r[0] or 0, _leaf(*r))):
        groups.setdefault(row[2], []).append(row)
    trees = [_tree([_leaf(*r) for r in group]) for group in groups.values()]
    root, tops = _tree([subroot for subroot, _ in trees])
    for group, (subroot, ways), top in zip(groups.values(), trees, tops):
        for row, way in zip(group, ways):
            changed = row[0] is not None and row[4] is not None and zlib.crc32(str(row[0]).encode()) % 7 == 0
            node = _leaf(*row[:4], row[4] + changed) if row[4] is not None else _leaf(*row)
            for left, right in way + top:
                node = _digest(left, node, right)
            yield row[0], _leaf(*row), subroot, root, _digest(*[a + b for a, b in way + top]), node, not changed


# Invented rows: null ids, texts and languages, repeated rows, non-ASCII, groups of one, few and many blocks.
ODD = [(None, None, None, None, None), (None, "x", None, "a", 1), (3, "", "", "b", 0), (3, "", "", "b", 0), (4, "é中" * 9, "zz", None, None), (5, "-", "é", "1:-", 1)]


@pytest.mark.parametrize("levels, copies", [(1, 1), (2, 3), (7, 1024)])
def test_proofs_equal_those_of_whole_trees(spark, tmp_path, monkeypatch, levels, copies):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCKS_PER_COPY", copies)
    random.seed(levels)
    rows = ODD + [(100 + i, f"text {i}", random.choice(["en", "en", "en", "de"]), "s", i) for i in range(300)]
    random.shuffle(rows)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    key = lambda r: tuple(map(str, r))
    found = sorted(map(tuple, queries.dataset_manifest(spark, str(tmp_path)).collect()), key=key)
    assert found == sorted(_plain(rows), key=key)


@pytest.mark.parametrize("rows", [[], [(1, "only", "en", "s", 4)]])
def test_the_smallest_datasets(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert list(map(tuple, queries.dataset_manifest(spark, str(tmp_path)).collect())) == (list(_plain(rows)) if rows else [])
