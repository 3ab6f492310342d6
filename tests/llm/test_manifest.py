"""The dataset manifest against a plain hash tree."""

import hashlib

import pytest
from pyspark.sql import functions as F

from logtally.llm import manifest
from logtally.llm.manifest import FIELDS, dataset_manifest

DOCS = "doc_id long, source string, lang string, n_chars int, text string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves, fanout):
    """The root, and for each leaf the digests next to it and above, level by level."""
    nodes, siblings = [(leaf, [i]) for i, leaf in enumerate(leaves)], [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [nodes[i : i + fanout] for i in range(0, len(nodes), fanout)]
        for run in runs:
            for digest, below in run:
                for leaf in below:
                    siblings[leaf] += [other for other, others in run if others is not below]
        nodes = [(sha("".join(d for d, _ in run)), [leaf for _, below in run for leaf in below]) for run in runs]
    return nodes[0][0], siblings


def plain_manifest(rows, fanout):
    def leaf(row):
        return sha("".join("-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in FIELDS))

    groups = {}
    for row in rows:
        groups.setdefault(row["lang"], []).append((row["doc_id"], leaf(row)))
    trees = {}
    for lang, leaves in groups.items():
        leaves.sort(key=lambda x: (x[0] is not None, x))
        trees[lang] = plain_tree([digest for _, digest in leaves], fanout)
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    root, above = plain_tree([trees[lang][0] for lang in order], fanout)
    return sorted(
        (str(doc_id), digest, trees[lang][0], root, sha("".join(near + further)))
        for lang, further in zip(order, above, strict=True)
        for (doc_id, digest), near in zip(groups[lang], trees[lang][1], strict=True)
    )


@pytest.fixture
def docs(spark):
    rows = [(i, f"s{i % 3}" if i % 5 else None, ["en", "de", "é", "", None][min(i % 11, 4)], i * 7, f"täxt {i}\n") for i in range(200)]
    rows += [(500, None, "zz", None, None), (3, "s", "en", 1, "the same id"), (None, None, None, None, "")]
    return spark.createDataFrame(rows, DOCS).select("*", *[F.lit("clash").alias(c) for c in ("id", "tree", "place", "digest", "total")])


@pytest.mark.parametrize("fanout, height", [(2, 10), (2, 2), (3, 2)])
def test_manifest_equals_a_plain_tree(docs, monkeypatch, fanout, height):
    monkeypatch.setattr(manifest, "FANOUT", fanout)
    monkeypatch.setattr(manifest, "HEIGHT", height)
    monkeypatch.setattr(manifest, "BLOCK", fanout**height)
    rows = dataset_manifest(docs).collect()
    assert all(r.verified and r.folded_root == r.root for r in rows)
    got = sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof_sha256) for r in rows)
    assert got == plain_manifest(docs.collect(), fanout)


def test_changed_and_missing_documents_are_found(docs):
    received = docs.where("doc_id != 7 or doc_id is null").withColumn(
        "text", F.when(F.col("doc_id").isin(8, 500), F.lit("changed")).otherwise(F.col("text"))
    )
    rows = dataset_manifest(docs, received).collect()
    assert len(rows) == docs.count()
    assert sorted(r.doc_id for r in rows if not r.verified) == [7, 8, 500]
    assert {r.doc_id for r in rows if r.folded_root is None} == {7}


def test_manifests_of_one_and_of_no_document(docs):
    only = dataset_manifest(docs.where("doc_id = 500")).first()
    assert only.leaf == only.subroot == only.root and only.proof_sha256 == sha("") and only.verified
    assert dataset_manifest(docs.where("false")).count() == 0
