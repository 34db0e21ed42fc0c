from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    documents,
    make_skewed_documents,
    edge_case_rows,
    generate_text,
)
from tests.support.rows import assert_same_rows
from zonetally.llm import simple8b
from zonetally.llm.token_files import TokenFile, read_token_files, write_token_files
from zonetally.llm.tokenizer import CachingEncoder

EOS_TOKEN_ID = 2
FRAGMENTS = (*" \n\t'.,|<>0a", "  ", "'s", "'ll", "é", "×", "÷", "ж", "ŗ")
FRAGMENTS += ("\u00a0", "\u0085", "\u3000", "日本", "😀", "<|endoftext|>")

id_runs = st.lists(st.tuples(st.integers(0, 32), st.integers(1, 700)), max_size=8)


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return CachingEncoder(Tokenizer.from_file(tokenizer_file))


@given(id_runs, st.randoms())
@settings(deadline=None)
def test_simple8b_round_trips_any_slice(runs, rng):
    np_rng = np.random.default_rng(rng.getrandbits(32))
    ids = np.concatenate(
        [[], *(np_rng.integers(0, 2**bits, length) for bits, length in runs)]
    ).astype(np.uint32)
    encoded = simple8b.encode(ids)
    start, stop = sorted(rng.randint(0, len(ids)) for _ in range(2))
    assert simple8b.decode(encoded, 0, len(ids)).tolist() == ids.tolist()
    assert simple8b.decode(encoded, start, stop).tolist() == ids[start:stop].tolist()


@pytest.mark.parametrize("selector", range(13))
def test_simple8b_packs_words_to_capacity(selector):
    max_id = (
        2 ** simple8b.SELECTOR_BIT_WIDTHS[selector] - 2
        if simple8b.SELECTOR_BIT_WIDTHS[selector]
        else 2**32 - 1
    )
    encoded = simple8b.encode(
        np.full(simple8b.COUNTS_BY_SELECTOR[selector], max_id, np.uint32)
    )
    assert (encoded.words >> 60).tolist() == [selector]


def test_simple8b_escapes_large_id_instead_of_increasing_bit_width():
    encoded = simple8b.encode(np.array([0, 1, 50_000, 2, 3], np.uint32))
    assert (encoded.words.tolist(), encoded.escapes.tolist()) == (
        [0xB_004_003_000_002_001],
        [50_000],
    )


@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        max_size=6,
    )
)
@settings(max_examples=400, deadline=None)
def test_caching_encoder_matches_full_text_tokenization(encoder, plain_ids, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [
        ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ] == list(map(plain_ids, texts))


def test_other_tokenizer_types_fall_back_to_full_text_tokenization(tokenizer_file):
    tokenizer = Tokenizer.from_file(
        str(Path(tokenizer_file).with_name("word_bpe_49k.json"))
    )
    text = "It's  a Test, isn't it?"
    ids, _ = CachingEncoder(tokenizer).encode(pa.array([text]))
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_files_contain_all_documents_in_id_order(
    spark, out_dir, tokenizer_file, plain_ids
):
    rows = [
        (number * 37 % 401 - 5, generate_text(number, number % 60))
        for number in range(400)
    ] + edge_case_rows()
    write_token_files(
        documents(spark, rows),
        out_dir,
        tokenizer_file,
        EOS_TOKEN_ID,
        text_bytes_per_file=3_000,
    )

    actual = sorted(
        read_token_files(spark, out_dir).collect(), key=lambda row: row.start
    )
    expected = [
        (doc_id, np.array([*plain_ids(text), EOS_TOKEN_ID], "<u4").tobytes())
        for doc_id, text, *_ in rows
    ]
    assert_same_rows([(row.doc_id, bytes(row.ids)) for row in actual], expected)
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert [row.start for row in actual] == np.cumsum(
        [0, *(row.n_tokens for row in actual[:-1])]
    ).tolist()

    contents = [
        path.read_bytes() for path in sorted(Path(out_dir, "ids").glob("part-*"))
    ]
    files = [TokenFile.parse(content) for content in contents]
    ids_per_doc = [
        file.ids(index).tobytes()
        for file in files
        for index in range(len(file.doc_ids))
    ]
    assert len(files) > 10 and ids_per_doc == [bytes(row.ids) for row in actual]
    assert all(len(content) % 8 == 0 for content in contents)
    # Simulate corruption by truncating a file.
    with pytest.raises(ValueError):
        TokenFile.parse(contents[0][:-16])


def test_skewed_input_is_encoded_by_multiple_tasks(spark, out_dir, tokenizer_file):
    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    write_token_files(
        make_skewed_documents(no_coalesce_session),
        out_dir,
        tokenizer_file,
        EOS_TOKEN_ID,
    )

    actual = sorted(
        read_token_files(spark, out_dir).select("start", "doc_id").collect()
    )
    assert [row.doc_id for row in actual] == [None] * 30_000 + list(range(1, 60_000, 2))
    files = [
        TokenFile.parse(path.read_bytes())
        for path in Path(out_dir, "ids").glob("part-*")
    ]
    assert len({file.part for file in files if file.doc_ids.null_count}) >= 3


def test_empty_input(spark, out_dir, tokenizer_file):
    write_token_files(documents(spark, []), out_dir, tokenizer_file, EOS_TOKEN_ID)
    assert read_token_files(spark, out_dir).collect() == []
