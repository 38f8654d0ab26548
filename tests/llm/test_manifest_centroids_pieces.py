"""Proofs, clusters and token ids against plain restatements, on small made-up tables with odd rows."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import string
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgerlake.llm import centroids, manifest, pieces

DOCS = "doc_id long, text string, lang string, source string, n_chars long, tree string, pos string, proof string, pieces string"


def saved(df, folder, name):
    df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(5)
    odd = [None, "", " ", "é️ ▁x\x00", "<s> <0x41>", " " * 3000 + "=" * 3000, "Word " * 5000]
    return odd + ["".join(pick.choices("abC e\n", k=pick.randrange(60))) for _ in range(700)]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    """Documents with nulls, repeated rows, a hot language, one of a single document, and columns with clashing names."""
    langs = ["en"] * 9 + [None, "", "é", "z"]
    rows = [(i, t, "solo" if i == 50 else langs[i % 13], "ab"[i % 2] if i % 5 else None, i if i % 7 else None, "x", "x", "x", "x") for i, t in enumerate(texts)]
    return saved(spark.createDataFrame([*rows, rows[9], rows[9]], DOCS).repartition(5), tmp_path_factory.mktemp("docs"), "documents")


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """Root of a list of nodes and, for each, the siblings before and after it on every level."""
    proofs, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(s, min(s + 8, len(nodes))) for s in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for leaf in under[i]:
                    proofs[leaf].append(("".join(nodes[run[0] : i]), "".join(nodes[i + 1 : run[-1] + 1])))
        nodes, under = [digest(*(nodes[i] for i in run)) for run in runs], [[leaf for i in run for leaf in under[i]] for run in runs]
    return nodes[0], proofs


def test_document_proofs_equal_a_plain_tree(spark, folder):
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r, text: digest(*map(value, (r.doc_id, r.source, r.lang, r.n_chars, text)))
    parts = collections.defaultdict(list)
    for r in spark.read.parquet(f"{folder}/documents.parquet").collect():
        parts[r.lang].append(r)
    names = sorted(parts, key=lambda k: (k is not None, (k or "").encode()))
    for rows in parts.values():
        rows.sort(key=lambda r: (r.doc_id, leaf(r, r.text)))
    trees = {k: tree([leaf(r, r.text) for r in parts[k]]) for k in names}
    root, above = tree([trees[k][0] for k in names])
    want = []
    for k, top in zip(names, above):
        for r, proof in zip(parts[k], trees[k][1]):
            altered = r.text and zlib.crc32(str(r.doc_id).encode()) % 3 == 0
            node = leaf(r, r.text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)) if altered else r.text)
            for before, after in proof + top:
                node = digest(before, node, after)
            want.append((r.doc_id, leaf(r, r.text), trees[k][0], root, digest(*(b + a for b, a in proof + top)), node, node == root))
    got = manifest.document_proofs(spark, folder)
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_a_few_leaves_are_proved_without_the_others(spark):
    """Leaves of two blocks: most siblings have to be fetched."""
    nodes = [digest(str(i)) for i in range(4200)]
    root, proofs = tree(nodes)
    leaves = spark.createDataFrame([("t", i, len(nodes), n) for i, n in enumerate(nodes)], "tree string, pos long, size long, digest string")
    built = manifest.built(leaves).cache()
    assert [r.digest for r in built.where("top").collect()] == [root]
    some = [0, 9, 4095, 4096, 4199]
    found = manifest.proved(leaves.where(F.col("pos").isin(some)), built).withColumn("root", manifest.folded(F.col("digest"), F.col("proof"))).collect()
    assert {r.pos: [tuple(s) for s in r.proof] for r in found} == {i: proofs[i] for i in some}
    assert {r.root for r in found} == {root}


def test_no_documents_have_no_proofs(spark, tmp_path):
    assert manifest.document_proofs(spark, saved(spark.createDataFrame([], DOCS), tmp_path, "documents")).count() == 0


def plain_clusters(vectors, k, rounds):
    order = sorted(range(len(vectors)), key=lambda i: (hashlib.sha256(f"2:{vectors[i][0]}".encode()).hexdigest(), vectors[i][1]))
    points = np.array([v for _, v in vectors])
    centres = points[order[:k]]
    for turn in range(rounds + 1):
        gaps = ((points[:, None] - centres[None]) ** 2).sum(2)
        near = gaps.argmin(1)
        if turn < rounds:
            centres = np.array([points[near == c].sum(0) // (near == c).sum() if (near == c).any() else centres[c] for c in range(len(centres))])
    return near, gaps.min(1), centres


def test_clusters_equal_comparing_every_pair(spark, tmp_path):
    pick = np.random.default_rng(3)
    spots = pick.normal(0, 0.4, (9, 64))
    made = [(i, (spots[i % 9] + pick.normal(0, 0.1, 64)).astype("f4").tolist()) for i in range(400)]
    made += [(1000 + i, made[i][1]) for i in range(30)] + [made[5]]
    # Left out: missing, short, with a null, not finite, too large to measure.
    odd = [None, [], [0.5] * 63, [None] + [0.5] * 63, [math.nan] * 64, [math.inf] + [0.5] * 63, [1e30] * 64]
    rows = [(i, v, "x", "x") for i, v in made + [(2000 + i, v) for i, v in enumerate(odd)]]
    path = saved(spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster string, v string").repartition(3), tmp_path, "embeddings")
    got = centroids.vector_clusters(spark, path)
    assert got.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v in made]
    near, gap, centres = plain_clusters(whole, 40, 5)
    marks = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    want = [(i, int(c), int(g), int(gap[near == c].sum()), int(gap.sum()), marks[c]) for (i, _), c, g in zip(whole, near, gap)]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_few_or_no_vectors(spark, tmp_path):
    schema = "vec_id long, embedding array<float>"
    few, centres = centroids.cluster_vectors(spark.createDataFrame([(1, [0.5] * 64), (None, [0.25] * 64)], schema))
    assert sorted((r.cluster, r.distance) for r in few.collect()) == [(0, 0), (1, 0)] and len(centres) == 2
    assert centroids.vector_clusters(spark, saved(spark.createDataFrame([], schema), tmp_path, "embeddings")).count() == 0


def test_token_ids_equal_the_library(spark, folder, texts, library):
    got = pieces.document_pieces(spark, folder)
    assert got.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "agreed"]
    rows = got.collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        ids = library.encode(texts[r.doc_id] or "", add_bos=True, add_eos=True)
        packed = b"".join(i.to_bytes(4, "little") for i in ids)
        assert tuple(r)[1:] == (len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256(library.decode(ids).encode()).hexdigest(), True)


def test_pairs_merge_in_the_library_s_order(library):
    merger, pick = pieces.PairMerger(library), random.Random(2)
    known = list(merger.ids)
    for _ in range(3000):
        text = "".join(pick.choices(known, k=4) + pick.choices(" \tañ字😀▁01", k=4))
        assert merger.encode(text) == pieces.packed(library.encode(text, add_bos=True, add_eos=True))


def test_words_are_merged_once_whatever_follows_them(library):
    merger = pieces.PairMerger(library)
    merger.encode("house, house. house")
    assert set(merger.known) == {"▁house", ",", "."}


def test_short_and_long_words_merge_alike(library):
    merger, pick = pieces.PairMerger(library), random.Random(3)
    for _ in range(3000):
        word = "▁" + "".join(pick.choices("aaaeinrstlé字1._", k=pick.randint(0, 60)))
        assert merger.merged(word) == merger.merged_long(word)


def test_no_texts_have_no_tokens(spark, library):
    none = pieces.encode_texts(spark.createDataFrame([], DOCS), library.serialized_model_proto())
    assert none.count() == 0 and none.columns == DOCS.replace(" long", "").replace(" string", "").split(", ")
