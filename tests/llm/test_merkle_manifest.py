"""The manifest against a plain hash tree."""

from hashlib import sha256

import pytest

from courtline.llm import merkle_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received string, tree long, at int"


def digest(text):
    return sha256(text.encode()).hexdigest()


def climb(nodes):
    """The root, and for each node what stands left and right of its line."""
    steps, lines = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, merged = [], []
        for start in range(0, len(nodes), 16):
            run = nodes[start:start + 16]
            for k in range(len(run)):
                for leaf in lines[start + k]:
                    steps[leaf].append(("".join(run[:k]), "".join(run[k + 1:])))
            above.append(digest("".join(run)))
            merged.append(sum(lines[start:start + 16], []))
        nodes, lines = above, merged
    return nodes[0], steps


def by_hand(rows):
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r, text: digest("".join(map(field, (*r[:4], text))))
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[4]))) for s in sources]
    built = [climb([leaf(r, r[4]) for r in tree]) for tree in trees]
    root, upper = climb([subroot for subroot, _ in built])
    for tree, (subroot, steps), above in zip(trees, built, upper):
        for r, own in zip(tree, steps):
            folded = leaf(r, r[5])
            for left, right in own + above:
                folded = digest(left + folded + right)
            yield (r[0], leaf(r, r[4]), subroot, root, digest("".join(a + b for a, b in own + above)), folded, folded == root)


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 4100, "b": 17, "é": 1, None: 16}, {str(i): 1 for i in range(18)}])
def test_equals_a_plain_tree(spark, sizes):
    rows = [(i if i % 50 else None, source, None if i % 7 == 0 else "en", i, None if i % 11 == 0 else f"Text {i} ü",
             "text 5 ü" if i == 5 else None if i % 11 == 0 else f"Text {i} ü", 1, 2)
            for source, n in sizes.items() for i in range(n)]
    got = merkle_manifest.manifest(spark.createDataFrame(rows, SCHEMA), received="received").collect()
    assert sorted(map(tuple, got), key=str) == sorted(by_hand(rows), key=str)


def test_empty_table(spark):
    assert merkle_manifest.manifest(spark.createDataFrame([], SCHEMA)).collect() == []
