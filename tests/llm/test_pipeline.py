"""Tests for the corpus pipeline. All documents, including the toxic ones, are synthetic."""

import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shelfmargin.llm.base.steps import store
from shelfmargin.llm.queries import get_tokenizer_path
from shelfmargin.session import create_small_df
from tests.llm.corpus import (
    documents,
    decode_token_ids,
    preserves_extra_columns,
    generate_random_text,
)
from tests.support import assert_same_rows


def write_corpus(spark, data_dir, rows, labels):
    df = documents(spark, rows).selectExpr("*", "CAST(length(text) AS long) AS n_chars")
    df.write.parquet(f"{data_dir}/documents.parquet")
    create_small_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return df


@pytest.fixture
def texts():
    rng = random.Random(11)
    return [generate_random_text(rng, 80) for _ in range(45)]


def test_each_stage_produces_expected_output(spark, tmp_path, texts):
    toxic = [(doc_id, f"{texts[doc_id]} idiot") for doc_id in range(12)]
    clean = [
        *list(enumerate(texts))[12:40],
        (None, texts[40]),
        (50, None),
        (12, texts[41]),
    ]
    duplicates = [(60, texts[20]), clean[3], (61, "")]
    overlapping = [(70, f"one|{texts[42]}|two"), (71, f"three/{texts[42]}/four")]
    labels = [(doc_id, int(doc_id < 12)) for doc_id in range(1, 40)]
    docs_df = input_df = write_corpus(
        spark, tmp_path, toxic + clean + duplicates + overlapping, labels
    )
    final_rows = [*clean, (70, "one||two"), (71, "three//four")]
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for (_, stage), expected in zip(
        filter_stages,
        [clean + duplicates + overlapping, clean + overlapping, final_rows],
    ):
        docs_df = store(stage(spark, docs_df, str(tmp_path)))
        rows = docs_df.collect()
        assert_same_rows([row[:2] for row in rows], expected)
        assert docs_df.dtypes == input_df.dtypes and preserves_extra_columns(rows)
        assert all(row.n_chars == len(row.text) for row in rows if row.text is not None)
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    assert_same_rows(
        [
            (row.doc_id, decode_token_ids(row.ids))
            for row in pack_stage(spark, docs_df, str(tmp_path)).collect()
        ],
        [
            (doc_id, [*tokenizer.encode(text or "").ids, 0])
            for doc_id, text in final_rows
        ],
    )


def test_removes_repeated_passages_over_fifty_words_regardless_of_byte_length(
    spark, tmp_path
):
    passage = " ".join(f"é{n}" for n in range(51))
    short_passage = " ".join(f"w{n}" for n in range(50))
    unchanged_rows = [
        (3, f"five {short_passage} six"),
        (4, f"seven {short_passage} eight"),
    ]
    rows = [
        (1, f"one {passage} two"),
        (2, f"three\n{passage}\nfour"),
        (5, passage),
        *unchanged_rows,
    ]
    deduped_df = corpus_pipeline.without_repeated_strings(
        spark, documents(spark, rows), str(tmp_path)
    )
    expected = [(1, "one  two"), (2, "three\n\nfour"), *unchanged_rows]
    assert_same_rows(deduped_df.select("doc_id", "text").collect(), expected)


def test_empty_input(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
