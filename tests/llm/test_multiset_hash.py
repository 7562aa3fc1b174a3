import random
from hashlib import shake_128

import pytest
from pyspark.sql import functions as F

from shelfmargin.llm.dedup import multiset_hash as hashes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_extra_columns,
    generate_random_text,
)
from tests.support import assert_same_rows


def plain_fingerprint(text):
    lane_sums = [0] * hashes.NUM_LANES
    for paragraph in filter(None, (text or "").split("\n")):
        for lane, byte in enumerate(
            shake_128(paragraph.encode()).digest(hashes.NUM_LANES)
        ):
            lane_sums[lane] += 2 * (byte - 256 * (byte > 127)) + 1
    return b"".join((total % 2**16).to_bytes(2, "little") for total in lane_sums)


def test_fingerprint_is_sum_of_paragraph_hashes(spark):
    texts = [*EDGE_CASE_TEXTS, "a\nb", "b\n\na\n", "a\na\nb", "again\n" * 9000]
    rows = [*enumerate(texts), (None, "a"), (None, "a")]
    result = hashes.with_fingerprints(documents(spark, rows)).collect()
    expected = [(doc_id, plain_fingerprint(text)) for doc_id, text in rows]
    assert_same_rows([(row.doc_id, row.fingerprint) for row in result], expected)
    fingerprints = {row.text: row.fingerprint for row in result}
    assert fingerprints["a\nb"] == fingerprints["b\n\na\n"] != fingerprints[
        "a\na\nb"
    ] and fingerprints[None] == fingerprints[""] == bytes(256)
    assert preserves_extra_columns(result)


def test_fingerprint_updates_incrementally_without_original_text(spark):
    base_fingerprint = F.lit(plain_fingerprint("a\nb\nb"))
    updated_cols = [
        hashes.add_to_fingerprint(base_fingerprint, F.lit("c\nd")),
        hashes.delete(base_fingerprint, F.lit("b")),
        hashes.update_fingerprint(base_fingerprint, F.lit("a\nb"), F.lit("b\ne")),
        hashes.add_to_fingerprint(F.lit(None), F.lit("a")),
    ]
    expected = ["a\nb\nb\nc\nd", "a\nb", "b\nb\ne", "a"]
    assert spark.range(1).select(updated_cols).first() == tuple(
        map(plain_fingerprint, expected)
    )


def test_similarity_approximates_paragraph_overlap(spark):
    rng = random.Random(5)
    lines = [generate_random_text(rng, 5) for _ in range(600)]
    edited_texts = [
        "\n".join(lines[shift : shift + 300]) for shift in (0, 100, 300)
    ] + [None]
    df = documents(spark, [(doc_id, edited_texts[0]) for doc_id in range(4)])
    df = df.withColumn("new", F.lit(edited_texts)[F.col("doc_id").cast("int")])
    rows = sorted(hashes.with_edited_fingerprints(df, "new").collect())
    assert [row.edited_fingerprint for row in rows] == list(
        map(plain_fingerprint, edited_texts)
    )
    assert [row.near_edited for row in rows] == pytest.approx([1, 0.5, 0, 0], abs=0.15)
    assert rows[0].near_edited == 1 and preserves_extra_columns(rows)


def test_collection_fingerprint_equals_fingerprint_of_concatenated_texts(spark):
    rows = [(1, "a\nb"), (1, None), (None, "b"), *[(1, "c")] * 500]
    result = hashes.collection_fingerprints(
        documents(spark, rows), ["doc_id"]
    ).collect()
    assert dict(result) == {
        1: plain_fingerprint("a\nb" + "\nc" * 500),
        None: plain_fingerprint("b"),
    }


def test_empty_input(spark):
    assert hashes.with_fingerprints(documents(spark, [])).collect() == []
