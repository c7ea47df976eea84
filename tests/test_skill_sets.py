"""Tests that compare skill set operators against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from hiretide import schemas
from hiretide.learning.skill_communities import detect_skill_communities
from hiretide.operators import similarity, skill_mix
from tests.building import make_df

POSTINGS_SCHEMA = (
    "posting_key STRING, company_token STRING, is_open BOOLEAN, skill_set ARRAY<STRING>"
)


def make_skewed_postings(count, num_skills, max_set_size):
    """Generate postings where one company and one skill set each cover about a third of rows."""
    rng = random.Random(count)
    skills = [f"s{index:02d}" for index in range(num_skills)]
    return [
        (
            f"p{index}",
            "giant" if rng.random() < 1 / 3 else f"c{rng.randrange(8)}",
            rng.random() < 0.6,
            (
                sorted(rng.sample(skills, rng.randint(0, max_set_size)))
                if index % 3
                else skills[:4]
            ),
        )
        for index in range(count)
    ]


def make_postings_with_common_skills(count, num_extra_skills):
    """Generate postings that share 20 skills and each sample extra skills from 80 others."""
    rng = random.Random(count)
    common_skills = [f"b{n}" for n in range(20)]
    extra_skills = [f"s{n}" for n in range(80)]
    return [
        (
            f"p{n}",
            f"c{n % 50}",
            True,
            common_skills + rng.sample(extra_skills, num_extra_skills),
        )
        for n in range(count)
    ]


@pytest.mark.parametrize(
    "postings, least_hits",
    [
        (make_skewed_postings(600, 9, 6), 0.99),
        (make_skewed_postings(500, 24, 16), 0.98),
        (make_skewed_postings(150, 12, 8), 0.99),
        (make_postings_with_common_skills(1500, 3), 0.95),
        (make_postings_with_common_skills(800, 7), 0.9),
    ],
)
def test_similar_postings_have_exact_scores_and_meet_minimum_recall(
    spark, postings, least_hits
):
    rows_by_key = defaultdict(list)
    hits = 0
    expected_count = 0
    for row in sorted(
        similarity.similar_postings(make_df(spark, POSTINGS_SCHEMA, postings)).collect()
    ):
        rows_by_key[row.posting_key].append(row)

    candidates = [
        (key, company, {*skills})
        for key, company, is_open, skills in postings
        if is_open
    ]
    for key, company, _, skills in postings:
        jaccard_scores = {
            other_key: len(other_skills.intersection(skills))
            / len(other_skills.union(skills))
            for other_key, other_company, other_skills in candidates
            if other_company != company and min(len(skills), len(other_skills)) >= 3
        }
        top_scores = sorted(
            (score for score in jaccard_scores.values() if score >= 0.5), reverse=True
        )[:5]
        neighbours = [(-row.similarity, row.similar_key) for row in rows_by_key[key]]
        assert [row.position for row in rows_by_key[key]] == [1, 2, 3, 4, 5][
            : len(neighbours)
        ]
        assert neighbours == sorted(
            {(-jaccard_scores[other_key], other_key) for _, other_key in neighbours}
        )
        assert all(row.similarity >= 0.5 for row in rows_by_key[key])
        hits += sum(row.similarity >= top_scores[-1] for row in rows_by_key[key])
        expected_count += len(top_scores)
    assert hits >= least_hits * expected_count


def make_postings_with_rare_skills(count):
    """Generate postings that sample from 40 overlapping pools with over 600 skills in total."""
    rng = random.Random(count)
    skill_pools = [
        [f"s{16 * pool_index + n}" for n in range(20)] for pool_index in range(40)
    ]
    return [
        (
            f"p{n}",
            f"c{n % 7}",
            n % 3 > 0,
            rng.sample(skill_pools[n % 40], rng.randint(3, 18)),
        )
        for n in range(count)
    ]


@pytest.mark.parametrize(
    "postings, settings",
    [
        (make_postings_with_common_skills(2000, 12), {}),
        (make_postings_with_common_skills(400, 12), {"bucket_offers": 24}),
        (make_postings_with_rare_skills(800), {"bucket_offers": 3}),
        (
            [
                (*row, skills + [*"abcdefghijklmnopqrs"])
                for *row, skills in make_postings_with_rare_skills(800)
            ],
            {},
        ),
    ],
)
def test_top_similarity_scores_match_brute_force(spark, postings, settings):
    candidates = [
        (company, {*skills}) for _, company, is_open, skills in postings if is_open
    ]
    expected = {}
    for key, company, _, skills in postings:
        skill_set = {*skills}
        sizes = (
            (len(skill_set & other), len(other))
            for other_company, other in candidates
            if other_company != company
        )
        scores = sorted(
            (overlap / (len(skill_set) + size - overlap) for overlap, size in sizes),
            reverse=True,
        )
        expected |= {
            (key, rank): score
            for rank, score in enumerate(scores[:5], 1)
            if score >= 0.5
        }

    actual = similarity.similar_postings(
        make_df(spark, POSTINGS_SCHEMA, postings), **settings
    ).collect()
    assert len(actual) == len(expected)
    assert sum(expected.get(row[:2]) != row.similarity for row in actual) == 0


def test_similar_postings_exclude_null_companies(spark):
    posting_specs = [("p", "one", "uv"), ("q", "two", "wx"), ("r", None, "yz")]
    postings = [
        (key, company, True, [*"abcdef", *extra_skills])
        for key, company, extra_skills in posting_specs
    ]
    actual = similarity.similar_postings(
        make_df(spark, POSTINGS_SCHEMA, postings)
    ).collect()
    assert sorted(actual) == [("p", 1, "q", 0.6), ("q", 1, "p", 0.6)]


def test_candidate_pairs_grow_near_linearly_with_common_skills(spark, monkeypatch):
    score_pairs = similarity._scored
    candidate_dfs = []
    monkeypatch.setattr(
        similarity, "_scored", lambda df: candidate_dfs.append(df) or score_pairs(df)
    )
    pair_counts = []
    for count in (500, 5000):
        similarity.similar_postings(
            make_df(spark, POSTINGS_SCHEMA, make_postings_with_common_skills(count, 7))
        )
        pair_counts.append(candidate_dfs[-1].count())
    assert pair_counts[1] < 20 * pair_counts[0]


@pytest.mark.parametrize("shared", ["abcde", "abcdefg"])
def test_nearest_neighbour_is_found_among_many_smaller_skill_sets(spark, shared):
    # The closed postings make a, b and c the rarest skills, so the small sets collide on them.
    postings = [(f"closed{n}", "asking", False, [*"defgwxyz"]) for n in range(30)]
    postings += [(f"crowd{n}", f"c{n}", True, [*"abc"]) for n in range(20)]
    postings.append(("asker", "asking", False, [*shared, *"wx"]))
    postings.append(("near", "other", True, [*shared, *"yz"]))
    nearest_df = similarity.similar_postings(
        make_df(spark, POSTINGS_SCHEMA, postings), 1, bucket_offers=1
    )
    (neighbour,) = nearest_df.filter("posting_key = 'asker'").collect()
    assert neighbour.similarity == len(shared) / (len(shared) + 4)


def test_frequent_stacks_match_brute_force(spark):
    postings = make_skewed_postings(900, 14, 8)
    counts = Counter(
        stack
        for *_, skills in postings
        for n in range(2, 6)
        for stack in combinations(skills, n)
    )
    actual = skill_mix.mine_frequent_stacks(
        make_df(spark, POSTINGS_SCHEMA, postings)
    ).collect()
    expected = {stack: support for stack, support in counts.items() if support >= 5}
    assert {tuple(row.skills): row.roles for row in actual} == expected


def test_no_node_move_or_community_merge_improves_modularity(spark):
    pairs_df = skill_mix.cooccurrence(
        make_df(spark, POSTINGS_SCHEMA, make_skewed_postings(90, 20, 3))
    )
    edges = [(row.skill_a, row.skill_b, row.postings) for row in pairs_df.collect()]
    total_weight = sum(weight for *_, weight in edges)

    def compute_modularity(membership):
        internal_weight = sum(
            weight for a, b, weight in edges if membership[a] == membership[b]
        )
        weighted_degrees = Counter()
        for a, b, weight in edges:
            weighted_degrees[membership[a]] += weight
            weighted_degrees[membership[b]] += weight
        return internal_weight / total_weight - sum(
            (degree / (2 * total_weight)) ** 2 for degree in weighted_degrees.values()
        )

    categories = {f"s{n:02d}": [None, "a", "b"][n % 3] for n in range(20)}
    rules = [(skill, category, None, None) for skill, category in categories.items()]
    taxonomy_df = make_df(spark, schemas.TAXONOMY, rules)
    rows = detect_skill_communities(pairs_df, taxonomy_df).collect()
    membership = {row.skill: row.community for row in rows}
    assert rows[0].modularity == pytest.approx(compute_modularity(membership))
    assert all(
        label <= skill and membership[label] == label
        for skill, label in membership.items()
    )

    labels = set(membership.values())
    moves = [
        membership | {skill: label}
        for skill in membership
        for label in [*labels, "new"]
    ]
    merges = [
        {
            skill: target if label == source else label
            for skill, label in membership.items()
        }
        for target, source in combinations(labels, 2)
    ]
    assert (
        max(map(compute_modularity, [categories, *moves, *merges]))
        <= compute_modularity(membership) + 1e-8
    )
