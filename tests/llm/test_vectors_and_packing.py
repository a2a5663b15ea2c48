"""Whitening, vector codes and packing against brute-force versions, on rows made up for the tests."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cinelytics.llm import packing, queries, vector_codes, whitening

NAN, INF = float("nan"), float("inf")


@pytest.fixture(scope="module")
def embeddings(spark):
    """Random vectors, a third of them copies of one, with repeated rows, unusable vectors and an extra column."""
    rng = random.Random(3)
    vectors = [[rng.gauss(0, 0.2 + 0.1 * (j % 5)) for j in range(10)] for _ in range(120)]
    rows = [(i, vectors[0] if i % 3 == 0 else v, i % 4 or None, "x") for i, v in enumerate(vectors)]
    rows += [rows[5], (None, vectors[7], 1, "x"), (200, None, 1, "x"), (201, [NAN] + vectors[1][1:], 1, "x"), (202, [None] + vectors[1][1:], None, "x"),
             (203, [-INF] + vectors[1][1:], 2, "x"), (204, [], 2, "x"), (205, [0.5], 2, "x")]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, x string")


def _usable(embeddings, scale):
    rows = [r for r in embeddings.collect() if r["embedding"] and len(r["embedding"]) == 10 and None not in r["embedding"] and np.isfinite(r["embedding"]).all()]
    return rows, np.floor(np.array([r["embedding"] for r in rows]) * scale).astype(np.int64)


@pytest.mark.parametrize("matrix", [np.diag([-1.0, 0, 1]), np.eye(4), np.zeros((3, 3)), np.diag([3.0, 3, 1, 0, 0]), np.array([[2.0]]), np.ones((6, 6))])
def test_components_of_matrices_with_equal_eigenvalues(matrix):
    values, vectors = whitening.principal_components(matrix)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1]) and np.allclose(vectors.T @ vectors, np.eye(len(matrix)))
    assert np.allclose(matrix @ vectors, vectors * values)


def test_components_equal_a_plain_eigensolver():
    a = np.random.default_rng(5).standard_normal((200, 40))
    values, vectors = whitening.principal_components(a.T @ a)
    expected, columns = np.linalg.eigh(a.T @ a)
    assert np.allclose(values, expected[::-1]) and np.allclose(np.abs((vectors * columns[:, ::-1]).sum(0)), 1, atol=1e-12)


def test_whitening_equals_numpy(spark, embeddings):
    rows, x = _usable(embeddings, 64)
    x += 1_000_000
    fit = np.unique(x, axis=0)
    sums, centred = fit.sum(0), fit - fit.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(fit))
    values, vectors = values[::-1], vectors[:, ::-1]
    model = whitening.fit_whitening(embeddings, components=4)
    assert model.n == len(fit) and model.sums.tolist() == sums.tolist() and model.identity_error < 1e-9
    assert np.allclose(model.explained, values[:4] / values.sum())
    found = embeddings.select("vec_id", whitening.whitened(spark, embeddings["embedding"], model).alias("w")).collect()
    found = [r["w"] for r in found if r["w"]]
    assert [w["deviation"] for w in found] == ((len(fit) * x - sums) ** 2).sum(1).tolist()
    white = np.array([w["values"] for w in found])
    expected = (x - fit.mean(0)) @ vectors[:, :4] / np.sqrt(values[:4])
    assert np.allclose(white * np.sign((white * expected).sum(0)), expected)


def test_whitening_of_few_or_no_vectors(spark, embeddings):
    for rows in (embeddings.where("vec_id = 200"), embeddings.where("vec_id = 1"), embeddings.limit(0)):
        model = whitening.fit_whitening(rows)
        assert model.explained.tolist() == [] and model.n == rows.where("vec_id = 1").count()
        assert all(not r["w"] or r["w"]["values"] == [] for r in rows.select(whitening.whitened(spark, rows["embedding"], model).alias("w")).collect())
    model = whitening.fit_whitening(embeddings.where("vec_id IN (1, 2)"))
    assert model.explained.tolist() == pytest.approx([1.0]) and model.identity_error < 1e-9


def _plain_lloyd(rows, x, parts, entries, rounds):
    order = sorted(range(len(rows)), key=lambda i: (rows[i]["vec_id"] is None, rows[i]["vec_id"], x[i].tolist()))[:entries]
    cuts = np.array_split(x, parts, axis=1)
    books = [c[order].tolist() for c in cuts]

    def nearest(part, book):
        return min((sum((int(a) - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for c, book in zip(cuts, books):
            members = defaultdict(list)
            for part in c:
                members[nearest(part, book)[1]].append(part)
            for i, found in members.items():
                book[i] = [int(s) // len(found) for s in np.sum(found, 0)]
    best = [[nearest(part, book) for part in c] for c, book in zip(cuts, books)]
    return books, ["".join(f"{i:02x}" for _, i in row) for row in zip(*best)], [sum(d for d, _ in row) for row in zip(*best)]


@pytest.mark.parametrize("parts,entries", [(4, 256), (4, 7), (3, 20)])
def test_codes_equal_plain_rounds(spark, embeddings, parts, entries):
    rows, x = _usable(embeddings, 1024)
    books, codes, errors = _plain_lloyd(rows, x, parts, entries, 4)
    fitted = vector_codes.fit_codebooks(embeddings, parts=parts, entries=entries)
    assert [b.tolist() for b in fitted] == books
    found = [r["c"] for r in embeddings.select(vector_codes.vector_code(spark, embeddings["embedding"], fitted).alias("c")).collect()]
    assert [(c["code"], c["error"]) for c in found if c] == list(zip(codes, errors))
    assert sum(c is None for c in found) == embeddings.count() - len(rows)


def test_codes_without_vectors(spark, embeddings):
    for rows in (embeddings.where("vec_id = 200"), embeddings.limit(0)):
        code = vector_codes.vector_code(spark, rows["embedding"], vector_codes.fit_codebooks(rows)).alias("c")
        assert all(r["c"] is None for r in rows.select(code).collect())


def test_only_members_with_a_new_entry_move(spark):
    members = vector_codes.Members(0, np.array([0, 0, 1], np.int32), np.zeros(3, np.int32), np.array([[0], [9], [9]], np.int32))
    start = spark.sparkContext.parallelize([(0, members)], 1).partitionBy(1, vector_codes._partition)
    after = vector_codes._reassigned(start, spark.sparkContext.broadcast([np.array([[0], [10]])]), 1)
    assert after.getNumPartitions() == 1
    assert sorted((block.entries.tolist(), block.parts.ravel().tolist()) for _, block in after.collect()) == [([0, 1], [0, 9]), ([1], [9])]


def test_large_components_keep_exact_distances():
    parts, book = np.array([[1 << 24, -(1 << 24), 1]]), np.array([[-(1 << 24), 1 << 24, 0], [-(1 << 24), 1 << 24, 1]])
    assert [x.tolist() for x in vector_codes.nearest_entries(parts, book)] == [[1], [2 << 50]]


@pytest.fixture(scope="module")
def texts(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choices(["film", "the", "unforgettable", "scene,", "1999", "ß"], k=int(rng.paretovariate(0.7) * 9) % 900)), "x") for i in range(400)]
    rows += [(400, None, "x"), (401, "", "x"), (402, "long " * 3000, "x"), (403, "long " * (512 * 4 - 1), "x"), (None, "no id", "x"), rows[0], rows[0]]
    return spark.createDataFrame(rows, "doc_id long, text string, tokens string").repartition(5)


def test_packed_documents_hold_all_tokens_without_gaps(texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, size = Tokenizer.from_file(path), 512
    rows = packing.pack_documents(texts, path, size=size, group_tokens=20_000).collect()
    documents = defaultdict(list)
    for r in rows:
        assert len(r["tokens"]) == 4 * r["length"] and r["start"] == size * r["piece"] and 0 < r["length"] <= size
        documents[r["id"]].append((r["piece"], r["tokens"]))
    for text in texts.collect():
        ids = np.array([*tokenizer.encode(text["text"] or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        copies = 3 if text["doc_id"] == 0 else 1
        pieces = [ids[at:at + 4 * size] for at in range(0, len(ids), 4 * size)]
        assert sorted(documents[text["doc_id"]]) == sorted((i, p) for i, p in enumerate(pieces) for _ in range(copies))
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        places.sort()
        assert [offset for offset, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= size
    total = sum(r["length"] for r in rows)
    assert len(sequences) <= 1.05 * total / size + 2


def test_packing_nothing(texts):
    assert packing.pack_documents(texts.limit(0), queries.tokenizer_file("word_bpe_49k.json")).collect() == []


def test_pieces_go_where_squared_counts_become_smallest():
    def squares(packer):
        return sum(int(n) ** 2 for n in packer.counts[1:-1])

    rng, packer, size = random.Random(2), packing.Packer(40), 40
    for i in range(500):
        length = rng.randint(1, size - 1)
        n = packer.counts
        options = [squares(packer) + 2 * int(n[size - length]) + 1]
        for gap in range(length, size):
            if n[gap]:
                after = n.copy()
                after[gap] -= 1
                after[gap - length] += gap > length
                options.append(sum(int(x) ** 2 for x in after[1:-1]))
        packer.place(packing.Piece(i, 0, 0, bytes(4 * length)))
        assert squares(packer) == min(options)


@pytest.mark.parametrize("query,columns", [
    (queries.whitened_embeddings, "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"),
    (queries.packed_documents, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"),
    (queries.embedding_codes, "vec_id long, code string, error long, label_error long, codebooks_sha256 string")])
def test_query_columns(spark, odd, query, columns):
    found = query(spark, odd)
    assert [(f.name, f.dataType) for f in found.schema] == [(f.name, f.dataType) for f in spark.createDataFrame([], columns).schema]
    assert found.count() > 0


def test_label_errors_add_up(spark, odd):
    rows = queries.embedding_codes(spark, odd).collect()
    assert sum({r["label_error"]: r["label_error"] for r in rows}.values()) == sum(r["error"] for r in rows)
