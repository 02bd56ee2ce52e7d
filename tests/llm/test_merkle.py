"""Tests for manifests, proofs and audits against a pure-Python reference Merkle tree."""

import hashlib
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, translate

from statlens.llm import jobs, merkle
from statlens.llm.merkle import Manifest, build_manifest, compute_root_from_proof
from statlens.sources.tables import read_table
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import assert_rows, physical_plan, records, collect_rows

SCHEMA = "doc_id bigint, source string, text string"
FIELDS = ["doc_id", "source", "text"]
SOURCE_SIZES = {
    "hot": 100,
    None: 9,
    "": 10,
    "Z": 1,
    "é": 2,
    "\U0001f600": 3,
    "\uffee": 4,
}
ROWS = [
    (7 * n - 20, source, f"{source} ü {n}")
    for source, size in SOURCE_SIZES.items()
    for n in range(size)
]
ROWS += [
    (None, "hot", None),
    (None, "hot", ""),
    (1, "hot", "tie"),
    (1, "hot", "tie"),
    (999, "hot", "long " * 200_000),
]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def compute_leaf_hash(values):
    return digest(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def tree(nodes, arity):
    """Return the Merkle root and each leaf's proof, as (left, right) sibling hashes per level."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        for proof, position in zip(proofs, positions):
            start = position - position % arity
            proof.append(
                (
                    "".join(nodes[start:position]),
                    "".join(nodes[position + 1 : start + arity]),
                )
            )
        nodes = [
            digest("".join(nodes[start : start + arity]))
            for start in range(0, len(nodes), arity)
        ]
        positions = [position // arity for position in positions]
    return nodes[0], proofs


def brute_force_proofs(rows, arity):
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is None, row[0], compute_leaf_hash(row))
    ):
        groups[row[1]].append((row[0], compute_leaf_hash(row)))
    sorted_groups = [
        groups[source]
        for source in sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    ]
    subtrees = [tree([leaf for _, leaf in group], arity) for group in sorted_groups]
    root, subroot_proofs = tree([subroot for subroot, _ in subtrees], arity)
    for group, (subroot, proofs), subroot_proof in zip(
        sorted_groups, subtrees, subroot_proofs
    ):
        yield from (
            (key, leaf, subroot, root, proof + subroot_proof)
            for (key, leaf), proof in zip(group, proofs)
        )


def collect_proofs(manifest):
    return [
        (*row[:4], [tuple(step.values()) for step in row[4]])
        for row in collect_rows(manifest.proofs())
    ]


@pytest.mark.parametrize(("arity", "together"), [(3, 1024), (2, 4)])
def test_proofs_match_brute_force(spark, either_size, monkeypatch, arity, together):
    monkeypatch.setattr(merkle, "_NODES_TOGETHER", together)
    manifest = build_manifest(
        with_conflicting_columns(table(spark, ROWS, SCHEMA)).repartition(3),
        FIELDS,
        arity,
    )
    assert_rows(collect_proofs(manifest), brute_force_proofs(ROWS, arity))


@pytest.mark.parametrize("rows", [ROWS[:1], ROWS[:4], [(1, "a", "x"), (1, "b", "x")]])
def test_single_leaf_or_single_group_is_not_rehashed(spark, rows):
    assert_rows(
        collect_proofs(build_manifest(table(spark, rows, SCHEMA))),
        brute_force_proofs(rows, 3),
    )


def test_empty_table_has_no_root(spark):
    docs = table(spark, [], SCHEMA)
    manifest = build_manifest(docs)
    assert manifest.root is None and manifest.audit(docs).collect() == []


def test_saved_manifest_detects_modified_missing_and_added_rows(spark, tmp_path):
    rows = [(n, "ab"[n % 2], f"text {n}") for n in range(6)] + [
        (5, "b", "same key"),
        (None, "a", "no key"),
    ]
    build_manifest(table(spark, rows, SCHEMA)).save(str(tmp_path / "manifest"))
    tampered_rows = [
        (0, "a", "changed"),
        (1, None, "text 1"),
        *rows[3:],
        rows[3],
        (77, "a", "added"),
    ]
    audit_df = Manifest.load(spark, str(tmp_path / "manifest")).audit(
        table(spark, tampered_rows, SCHEMA)
    )
    expected_failures = [
        (0, False, True),
        (1, False, True),
        (2, False, False),
        (77, False, False),
    ]
    result_df = audit_df.selectExpr("doc_id", "verified", "folded_root IS NOT NULL")
    assert_rows(
        result_df, expected_failures + [(key, True, True) for key in (3, 4, 5, 5, None)]
    )
    assert audit_df.where(
        compute_root_from_proof(col("leaf"), col("proof")) == col("root")
    ).count() == len(rows)


def test_incremental_update_matches_full_rebuild(spark, either_size, tmp_path):
    build_manifest(table(spark, ROWS, SCHEMA)).save(str(tmp_path / "manifest"))
    previous = Manifest.load(spark, str(tmp_path / "manifest"))
    null_source_rows = [row for row in ROWS if row[1] is None]
    incoming_rows = [
        (-20, None, "changed"),
        *null_source_rows[2:],
        null_source_rows[2],
        *[(None, "a", "new")] * 2,
    ]
    deleted_sources_df = table(spark, [("Z",), ("Z",), ("unknown",)], "source string")
    updated = previous.updated(
        with_conflicting_columns(table(spark, incoming_rows, SCHEMA)),
        deleted_sources_df,
    )
    assert_rows(
        collect_proofs(updated),
        brute_force_proofs(
            [row for row in ROWS if row[1] not in (None, "Z")] + incoming_rows, 3
        ),
    )
    expected_changes = [
        (None, -20, 1, 1),
        (None, -13, 0, 1),
        (None, -6, 1, 0),
        ("a", None, 2, 0),
        ("Z", -20, 0, 1),
    ]
    assert_rows(updated.changes_since(previous), expected_changes)


def test_updates_with_empty_manifest_input_or_result(spark):
    empty_df = table(spark, [], SCHEMA)
    docs = table(spark, ROWS[:4], SCHEMA)
    populated = build_manifest(empty_df).updated(docs)
    unchanged = populated.updated(empty_df)
    emptied = populated.updated(empty_df, withdrawn=docs)
    assert (
        populated.root == unchanged.root == next(brute_force_proofs(ROWS[:4], 3))[3]
        and emptied.root is None
    )
    assert (
        unchanged.changes_since(populated).isEmpty()
        and populated.changes_since(populated).isEmpty()
    )
    assert_rows(
        emptied.changes_since(populated), [("hot", row[0], 0, 1) for row in ROWS[:4]]
    )
    with pytest.raises(ValueError, match="same key, group and fields"):
        populated.changes_since(replace(populated, fields=["doc_id"]))


def test_audit_job_on_sample_documents(spark, larger_sample_dir):
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    rows_by_id = {
        doc["doc_id"]: [doc[column] for column in columns]
        for doc in records(larger_sample_dir, "documents")
    }
    expected = []
    for key, leaf, subroot, root, proof in brute_force_proofs(rows_by_id.values(), 3):
        node = compute_leaf_hash(
            [*rows_by_id[key][:4], rows_by_id[key][4].replace("\n", "")]
        )
        for left_siblings, right_siblings in proof:
            node = digest(left_siblings + node + right_siblings)
        expected.append(
            (
                key,
                leaf,
                subroot,
                root,
                digest("".join(map("".join, proof))),
                node,
                node == root,
            )
        )
    docs = read_table(spark, larger_sample_dir, "documents")
    # The copy is deliberately corrupted for the test.
    result_df = jobs.copy_audit(
        docs, docs.withColumn("text", translate("text", "\n", ""))
    )
    assert_rows(result_df, expected)
    assert {row[-1] for row in expected} == {
        True,
        False,
    } and "Python" not in physical_plan(result_df)
