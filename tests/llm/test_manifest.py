"""The manifest against trees built in plain Python."""

import hashlib
import random

from pyspark.sql import functions as F

from lakegraph.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, size string, root int"


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(doc_id, source, lang, n_chars, text):
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])


def _root_and_proofs(nodes):
    """The root, and for each leaf its siblings with their sides."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            j = i ^ 1
            paths[leaf].append((nodes[j] if j < i else "", nodes[j] if i < j < len(nodes) else ""))
        nodes = [_hash(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
        at = [i // 2 for i in at]
    return nodes[0], paths


def _rows():
    """Languages of one, few and many documents, nulls, a repeated id and repeated rows, made up for the test."""
    rng = random.Random(5)
    rows = [(i, f"s{i % 3}", "en", i, f"text é {rng.random()}") for i in range(0, 1400, 2)]
    rows += [(i, None, "fr", None, None) for i in range(1, 12, 2)] + [(3000, "s", "ça", 1, "one")]
    rows += [(3001, "s", None, 1, "x"), (None, "s", None, 2, ""), (3002, "s", "", 2, ""), (4, "s", "en", 9, "again"), (6, "s", "fr", 9, "b"), (6, "s", "fr", 9, "b")]
    rng.shuffle(rows)
    return rows


def test_versions_match_plain_trees(spark):
    rows = _rows()
    docs = spark.createDataFrame([(*r, "other", 1) for r in rows], SCHEMA).repartition(5)
    hit = F.col("doc_id") % 5 == 0
    leaves = docs.select("doc_id", "lang", manifest.leaf_digest().alias("leaf"),
                         F.when(hit, manifest.leaf_digest(n_chars=F.col("n_chars") + 1)).alias("changed"))
    place = lambda lang, doc, leaf, path: (lang is not None, (lang or "").encode(), doc is not None, doc or 0, leaf, path)
    got = sorted((place(r.lang, r.doc_id, r.leaf, list(zip(r.left, r.right))), r) for r in manifest.tree_versions(leaves).collect())
    by_lang = {}
    for r in rows:
        by_lang.setdefault(r[2], []).append(r)
    langs = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for lang in langs:
        own = sorted(by_lang[lang], key=lambda r: (r[0] is not None, r[0] or 0, _leaf(*r)))
        trees[lang] = own, *_root_and_proofs([_leaf(*r) for r in own])
    root, upper = _root_and_proofs([trees[lang][1] for lang in langs])
    expected = [(lang, r, trees[lang][1], path + upper[i]) for i, lang in enumerate(langs) for r, path in zip(trees[lang][0], trees[lang][2])]
    expected.sort(key=lambda e: place(e[0], e[1][0], _leaf(*e[1]), e[3]))  # repeated rows are alike but for their places
    assert len(got) == len(expected)
    for (_, r), (lang, row, subroot, path) in zip(got, expected):
        assert (r.doc_id, r.lang, r.leaf, r.subroot, r.root) == (row[0], lang, _leaf(*row), subroot, root)
        assert list(zip(r.left, r.right)) == path
        changed = row[0] is not None and row[0] % 5 == 0
        node, copied = _leaf(*row[:3], row[3] + 1 if changed and row[3] is not None else row[3], row[4]), []
        for before, after in path:
            node = _hash(before, node, after)
            copied.append(node)
        assert r.copied == (copied if changed else None)
        assert r.folded_root == node and r.verified == (not changed or row[3] is None)


def test_a_lone_leaf_is_the_root_and_no_rows_give_none(spark):
    docs = spark.createDataFrame([(1, "s", "en", 3, "abc", "", 0)], SCHEMA)
    row = manifest.dataset_manifest(docs).first()
    assert row.root == row.subroot == row.leaf == row.folded_root == _leaf(1, "s", "en", 3, "abc") and row.verified and row.left == []
    assert manifest.dataset_manifest(docs.where("doc_id < 0")).collect() == []
