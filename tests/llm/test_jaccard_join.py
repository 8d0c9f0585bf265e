import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from squallcast.llm import jaccard_join, queries, shingles
from squallcast.llm.components import connected_components
from squallcast.llm.jaccard_join import (
    JaccardJoinSettings,
    min_required_matches,
    find_near_duplicates,
)
from tests.llm.corpus import documents, prose, sort_rows


def shingle_set(text: str | None) -> set[tuple]:
    words = (text or "").lower().split()
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def reference_jaccard_dedup(rows) -> list[tuple]:
    sets = {doc_id: shingle_set(text) for doc_id, text in rows if doc_id is not None}
    clusters = {doc_id: {doc_id} for doc_id in sets}
    degrees = dict.fromkeys(sets, 0)
    for left, right in combinations(sets, 2):
        overlap = len(sets[left] & sets[right])
        if 5 * overlap >= 4 * (len(sets[left]) + len(sets[right]) - overlap):
            degrees[left], degrees[right] = degrees[left] + 1, degrees[right] + 1
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (
            doc_id,
            min(clusters[doc_id]),
            degrees[doc_id],
            doc_id == min(clusters[doc_id]),
        )
        for doc_id in sets
    ]


def numbered_words(start: int, end: int, prefix: str) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, end))


def corpus_with_duplicates() -> list[tuple]:
    rng = random.Random(3)
    base = numbered_words(0, 120, "b").split()
    passage = numbered_words(0, 60, "p")
    long_text = numbered_words(0, 50_000, "l")

    def mutate_base(num_edits: int) -> str:
        edit_indices = rng.sample(range(len(base)), num_edits)
        return " ".join(
            f"x{rng.random()}" if i in edit_indices else word
            for i, word in enumerate(base)
        )

    texts = [
        *(mutate_base(rng.randrange(4)) for _ in range(70)),
        *(numbered_words(start, start + 100, "chain") for start in range(0, 200, 8)),
        *(f"{passage} {prose(rng, rng.randrange(30))}" for _ in range(30)),
        *[long_text, f"{long_text} and more"],
        # One pair exactly at the Jaccard threshold and one just below it.
        *[
            numbered_words(0, 8, "e"),
            numbered_words(0, 9, "e"),
            numbered_words(0, 83, "f"),
            numbered_words(0, 103, "f"),
        ],
        *[None, "", " \n", "a b", "A  b", "a c", "a " * 9, "a " * 5],
        *["many copies of one short text"] * 80,
    ]
    rows = list(enumerate(rng.sample(texts, len(texts)), -20))
    return [*rows, *rows[:30], (None, passage)]


@pytest.mark.parametrize(
    "settings",
    [JaccardJoinSettings(), JaccardJoinSettings(block_texts=16, block_shingles=30_000)],
)
def test_degrees_and_clusters_match_all_pairs_reference(spark, settings):
    rows = corpus_with_duplicates()
    assert sort_rows(
        find_near_duplicates(documents(spark, rows), settings)
    ) == sort_rows(reference_jaccard_dedup(rows))


def test_query_matches_reference_on_sample_documents(spark, small_dir):
    rows = (
        queries.read(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    assert sort_rows(queries.near_duplicate_clusters(spark, small_dir)) == sort_rows(
        reference_jaccard_dedup(rows)
    )


def test_handles_empty_input_and_duplicate_doc_ids(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
    assert find_near_duplicates(
        documents(spark, [(1, "one"), (1, "other")])
    ).collect() == [(1, 1, 0, True)]


@pytest.mark.parametrize("compared", [32, 160])
def test_min_required_matches_is_where_posterior_reaches_tolerance(compared):
    grid = np.linspace(0, 1, 200_001)

    def posterior(matches: int) -> float:
        density = grid**matches * (1 - grid) ** (compared - matches)
        return density[grid >= 0.8].sum() / density.sum()

    min_matches = min_required_matches(compared, 0.8, 1e-7)
    assert posterior(min_matches - 1) < 1e-7 <= posterior(min_matches)


def test_signatures_estimate_similarity_and_prune_only_dissimilar_pairs():
    texts = [numbered_words(start, start + 904, "s") for start in (0, 100, 450)]
    _, sizes, signatures = shingles.sign(pa.array(texts), 5, 640)
    assert sizes.tolist() == [900] * 3
    assert (signatures[0] == signatures[1:]).mean(axis=1).tolist() == pytest.approx(
        [0.8, 1 / 3], abs=0.06
    )
    match_thresholds = {end: min_required_matches(end, 0.8, 1e-7) for end in (32, 160)}
    candidate_mask = jaccard_join._candidate_pair_mask(
        signatures, np.zeros((1, 3)), 3, 0, match_thresholds
    )
    assert np.argwhere(candidate_mask).tolist() == [[0, 1]]


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(4).sample(range(100), 100)
    edges = [*zip(path, path[1:]), *((300, leaf) for leaf in range(200, 301))]
    components_df = connected_components(
        spark.createDataFrame(edges, "node long, parent long")
    )
    assert dict(components_df.collect()) == dict.fromkeys(
        range(1, 100), 0
    ) | dict.fromkeys(range(201, 301), 200)
