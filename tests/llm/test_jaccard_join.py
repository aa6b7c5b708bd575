from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import documents, words
from tests.support import collect_by_key
from tillmark.llm import jaccard_join as join_module
from tillmark.llm import queries
from tillmark.llm.components import connected_components, label_components
from tillmark.llm.jaccard_join import (
    jaccard_join,
    deduplicate_by_similarity,
    similarity_classes,
)
from tillmark.llm.minhash import SimilarityConfig, prune_candidate_pairs, shingle_sets
from tillmark.runtime import create_local_df


def reference_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_jaccard_join(
    texts: dict[int, str | None], threshold: float = 0.8
) -> dict[int, tuple[int, int, int]]:
    """Return each document's ``(class_id, copy_of, n_links)`` by comparing the shingle sets of all pairs."""

    def extract_shingles(text: str | None) -> set[tuple[str, ...]]:
        tokens = (text or "").lower().split()
        return {
            tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))
        }

    shingles = {doc_id: extract_shingles(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and overlap / (len(shingles[a] | shingles[b])) >= threshold
    ]
    classes = reference_connected_components(shingles, edges)
    copy_of = reference_connected_components(
        shingles, [edge for edge in edges if shingles[edge[0]] == shingles[edge[1]]]
    )
    return {
        doc_id: (
            classes[doc_id],
            copy_of[doc_id],
            sum(doc_id in edge for edge in edges),
        )
        for doc_id in shingles
    }


def collect_join_results(joined_df) -> dict[int, tuple[int, int, int]]:
    return {
        doc_id: (row.class_id, row.copy_of, row.n_links)
        for doc_id, row in collect_by_key(joined_df, "doc_id").items()
    }


def apply_random_edits(original: list[str], n_edits: int, seed: int) -> str:
    edited = list(original)
    for i, word in zip(
        random.Random(seed).sample(range(len(edited)), n_edits),
        words(seed + 10_000, n_edits),
    ):
        edited[i] = word
    return " ".join(edited)


@pytest.fixture(scope="module")
def corpus() -> dict[int, str | None]:
    stream, passage = words(1, 400), words(2, 60)
    texts = [
        *(apply_random_edits(words(3, 120), seed % 4, seed) for seed in range(60)),
        *(" ".join(stream[start : start + 100]) for start in range(0, 300, 8)),
        *(" ".join(passage + words(100 + seed, 30)) for seed in range(25)),
        *(
            apply_random_edits(words(4, 30_000), n_edits, n_edits)
            for n_edits in (0, 100, 3000)
        ),
        *[
            " ".join(words(5, 44)),
            " ".join(words(5, 54)),
            " ".join(words(6, 43)),
            " ".join(words(6, 54)),
        ],
        *["Two words", "two\n WORDS ", "two words more", "", "", " \n", None, None],
    ]
    return dict(zip(random.Random(0).sample(range(-50, 2**40), len(texts)), texts))


@pytest.mark.parametrize("slice_variants", [1024, 7])
def test_classes_and_link_counts_match_brute_force(
    spark, many_partitions, corpus, slice_variants
):
    rows = [
        *corpus.items(),
        *list(corpus.items())[:70],
        (None, next(iter(corpus.values()))),
    ]
    docs = documents(spark, rows).withColumns(
        dict.fromkeys(["size", "count", "bucket", "class_id"], lit("x"))
    )
    assert collect_join_results(
        jaccard_join(docs, slice_variants=slice_variants)
    ) == brute_force_jaccard_join(corpus)


@pytest.mark.parametrize("slice_variants", [7, 1])
def test_similarity_classes_match_brute_force(spark, corpus, slice_variants):
    actual = similarity_classes(
        documents(spark, corpus.items()), slice_variants=slice_variants
    ).collect()
    assert sorted(actual) == sorted(
        (doc_id, result[0])
        for doc_id, result in brute_force_jaccard_join(corpus).items()
    )


def test_large_near_duplicate_cluster_uses_one_tile_per_member_and_band(
    spark, monkeypatch
):
    tile_row_counts = []

    def per_tile_spy(members, *args, per_tile=join_module._per_tile):
        tile_row_counts.append(members.count())
        return per_tile(members, *args)

    monkeypatch.setattr(join_module, "_per_tile", per_tile_spy)
    docs = documents(
        spark,
        ((seed, apply_random_edits(words(3, 200), 1, seed)) for seed in range(1500)),
    )
    assert similarity_classes(docs, slice_variants=50).groupBy(
        "class_id"
    ).count().collect() == [(0, 1500)]
    assert (
        len(tile_row_counts) == 2
        and max(tile_row_counts) <= 1500 * SimilarityConfig().bands
    )


def test_lower_threshold_uses_narrower_bands(spark, corpus):
    assert SimilarityConfig(0.5).band_values < SimilarityConfig(0.8).band_values
    assert collect_join_results(
        jaccard_join(documents(spark, corpus.items()), SimilarityConfig(0.5))
    ) == brute_force_jaccard_join(corpus, 0.5)


def test_query_matches_brute_force_on_sample_documents(spark, small_data):
    texts = dict(
        queries.read_corpus_table(spark, small_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert collect_join_results(
        queries.similar_documents(spark, small_data)
    ) == brute_force_jaccard_join(texts)


def test_deduplication_keeps_one_document_per_class_and_preserves_columns(spark):
    text = " ".join(words(1, 80))
    other = " ".join(words(2, 80))
    rows = [
        (5, text),
        (2, text + " more"),
        (9, other),
        (9, other + " more"),
        (None, text),
        (7, None),
        (8, None),
    ]
    deduped_df = deduplicate_by_similarity(
        documents(spark, rows).withColumn("class_id", lit("mine"))
    )
    assert deduped_df.columns == ["doc_id", "text", "class_id"]
    actual = sorted((row.doc_id or 0, row.class_id) for row in deduped_df.collect())
    assert actual == [(doc_id, "mine") for doc_id in (0, 2, 7, 8, 9, 9)]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).collect() == []


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    config = SimilarityConfig()

    def count_retained_pairs(shared_words: int) -> int:
        texts = [
            " ".join(words(seed, length))
            for seed in range(300)
            for length in (shared_words, 104)
        ]
        signatures = config.signatures(shingle_sets(texts, 5))
        return len(
            prune_candidate_pairs(
                signatures,
                np.arange(0, 600, 2),
                np.arange(1, 600, 2),
                config.pruning_schedule(),
            )[0]
        )

    assert (count_retained_pairs(84), count_retained_pairs(44)) == (300, 0)


def test_posterior_matches_beta_distribution_tail():
    # When all n signature values match, the similarity has posterior density (n + 1) s^n.
    assert SimilarityConfig().posterior(4, 4) == pytest.approx(1 - 0.8**5, abs=0.005)
    assert SimilarityConfig().posterior(0, 4) == pytest.approx(0.2**5, abs=1e-5)


def test_connected_components_on_chain_star_and_random_graphs(spark, many_partitions):
    rng = random.Random(1)
    chain = rng.sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((599, leaf) for leaf in range(200, 599))]
    edges += [tuple(rng.sample(range(600, 900), 2)) for _ in range(200)]
    expected = reference_connected_components(range(900), edges)
    assert label_components(900, *np.array(edges).T).tolist() == list(expected.values())
    edges_df = create_local_df(
        spark, [(max(edge), min(edge)) for edge in edges], "node long, root long"
    )
    assert sorted(connected_components(edges_df).collect()) == [
        pair for pair in expected.items() if pair[0] != pair[1]
    ]
