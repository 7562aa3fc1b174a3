import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from shelfmargin.llm.dedup.simhash import (
    drop_near_duplicates,
    find_near_duplicate_pairs,
    simhash_components,
)
from shelfmargin.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_extra_columns,
    generate_random_text,
    read_sample_rows,
)
from tests.llm.graphs import reference_connected_components
from tests.support import assert_same_rows


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[pos : pos + 3])
        for pos in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def test_components_match_brute_force(spark):
    rng = random.Random(7)
    words = generate_random_text(rng, 700).split()
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows("documents")[:100]]
    rows += [
        (900 - offset, " ".join(words[offset : offset + 600])) for offset in range(100)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 1000),
        (None, "alone"),
        (None, "B"),
        rows[0],
        (0, "other"),
    ]
    fingerprints = [reference_simhash(text) for _, text in rows]
    adjacency = np.array(
        [[(a ^ b).bit_count() <= 2 for a in fingerprints] for b in fingerprints]
    )
    ids = [doc_id for doc_id, _ in rows]
    components = reference_connected_components(ids, adjacency)
    assert len(set(components)) < len(set(fingerprints)) - 10
    expected = zip(ids, [f"{value:016x}" for value in fingerprints], components)
    assert_same_rows(simhash_components(documents(spark, rows)).collect(), expected)


@pytest.mark.parametrize("distance", [0, 1, 2, 5])
def test_finds_all_pairs_within_hamming_distance(spark, distance):
    rng = random.Random(distance)
    values = [0, -1, rng.getrandbits(63)]
    for _ in range(400):
        values.append(
            rng.choice(values) ^ rng.choice([-(2**63), *(2**n for n in range(63))])
        )
    df = create_small_df(spark, [(value,) for value in set(values)], "fingerprint long")
    pairs = combinations(set(values), 2)
    expected = {
        frozenset((a, b)) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance
    }
    assert (
        set(map(frozenset, find_near_duplicate_pairs(df, distance).collect()))
        == expected
    )


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    rng = random.Random(8)
    common_text = generate_random_text(rng, 30)
    long_text = generate_random_text(rng, 300_000)
    null_id_text = generate_random_text(rng, 20)
    expected = [
        (1, common_text),
        (2, long_text),
        (4, None),
        (7, "twice"),
        (8, "own text"),
        (None, null_id_text),
    ]
    duplicates = [
        (3, f"{long_text} more"),
        (5, " "),
        (7, "twice"),
        (8, common_text),
        (None, null_id_text),
    ]
    duplicates += [(doc_id, common_text) for doc_id in [None, *range(100, 300)]]
    df = documents(spark, duplicates + expected)
    deduped_df = drop_near_duplicates(df)
    rows = deduped_df.collect()
    assert deduped_df.dtypes == df.dtypes and preserves_extra_columns(rows)
    assert_same_rows([row[:2] for row in rows], expected)


def test_empty_input(spark):
    assert simhash_components(documents(spark, [])).collect() == []
