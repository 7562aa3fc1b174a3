import io
import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shelfmargin.llm.queries import get_tokenizer_path
from shelfmargin.llm.tokens.bit_packing import (
    PackedReader,
    PackedWriter,
    get_bit_width,
    pack_bits,
    unpack_bits,
)
from shelfmargin.llm.tokens.encoding import TokenIds
from shelfmargin.llm.tokens.token_files import (
    read_manifest,
    read_token_files,
    write_token_files,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    decode_token_ids,
    generate_random_text,
    read_sample_rows,
)
from tests.support import assert_same_rows

TOKENIZER = "word_bpe_49k.json"


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_round_trips_at_exact_bit_width(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 150, np.uint32)
    packed_int = sum(value << bits * index for index, value in enumerate(ids.tolist()))
    assert pack_bits(ids, bits) == packed_int.to_bytes(192 * bits // 8, "little")
    assert unpack_bits(pack_bits(ids, bits), bits)[:150].tolist() == ids.tolist()
    assert (get_bit_width(2**bits), get_bit_width(2**bits + 1)) == (bits, bits + 1)


def test_packed_reader_supports_random_access():
    ids = np.random.default_rng(0).integers(0, 2**15, 200_001, np.uint32)
    stream = io.BytesIO()
    writer = PackedWriter(stream, 15)
    writer.write(pa.array([5, None]), TokenIds(ids[:70_000], np.array([0, 3, 70_000])))
    writer.write(pa.array([-7]), TokenIds(ids[70_000:], np.array([0, 130_001])))
    writer.finish()
    assert stream.tell() < len(ids) * 15 / 8 + 300
    reader = PackedReader(stream)
    assert reader.doc_ids.to_pylist() == [5, None, -7]
    assert np.array_equal(reader.documents(1, 2).ids, ids[3:70_000])
    for start, end in [
        (0, 0),
        (63, 65),
        (65_535, 65_537),
        (1, 200_001),
        (200_000, 200_001),
    ]:
        assert np.array_equal(reader.ids(start, end), ids[start:end])
    with pytest.raises(IndexError):
        reader.ids(0, 200_002)
    with pytest.raises(ValueError, match="complete"):
        PackedReader(io.BytesIO(stream.getvalue()[:-1]))
    with pytest.raises(ValueError, match="fit"):
        pack_bits(ids, 14)


def test_token_files_round_trip_in_doc_id_order(spark, tmp_path):
    rows = [
        (row["doc_id"], row["text"][:200])
        for row in read_sample_rows("documents", "sf0.01")
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, -3),
        (None, generate_random_text(random.Random(1), 30_000)),
        rows[0],
    ]
    folder = tmp_path / "ids [1] 100%"
    tokenizer_path = get_tokenizer_path(TOKENIZER)
    write_token_files(
        documents(spark, rows[::-1]),
        str(folder),
        tokenizer_path,
        end_id=1,
        file_ids=5000,
    )
    (folder / "0000000-00000-of-a-lost-executor.ids").write_bytes(b"cut off")
    actual = sorted(
        read_token_files(spark, str(folder)).collect(), key=lambda row: row.start
    )
    tokenizer = Tokenizer.from_file(tokenizer_path)
    assert_same_rows(
        [(row.doc_id, decode_token_ids(row.ids)) for row in actual],
        [(doc_id, [*tokenizer.encode(text or "").ids, 1]) for doc_id, text in rows],
    )
    assert [row.doc_id for row in actual] == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]
    assert read_manifest(spark, str(folder)).count() > 3
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), str(folder), tokenizer_path, end_id=1)


def test_empty_table_round_trips(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), get_tokenizer_path(TOKENIZER), end_id=1
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
