import hashlib
import json
import os
from functools import cache
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marquee.llm import bpe, queries
from marquee.llm.bpe import BytePairTokenizer, Encoder
from tests.llm.corpus import documents, generate_text
from tests.support import values

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
EDGE_CASE_TEXTS = [
    "",
    " \t\n",
    "It's  a\r\ndog's life, isn't it?  ",
    "ΟΔΟΣ İstanbul café ́ straße ǅ 1234½ \x1c\x00 😀👍🏽 日本語",
    "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|><|endoftext|>",
    "a" * 50_001,
    generate_text(1, 5_000).replace(" ", ""),
]


@cache
def encoders(name):
    path = Path(os.environ["TOKENIZER_DIR"], name)
    return Encoder(path.read_text(encoding="utf-8")), Tokenizer.from_file(str(path))


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
@settings(database=None, deadline=None, derandomize=True, max_examples=300)
@given(
    parts=st.lists(
        st.text(max_size=6)
        | st.sampled_from([" ", "  ", "\n", "'s", "the", "qz", "<|endoftext|>"])
    )
)
def test_token_ids_match_tokenizers_library(name, parts):
    encoder, reference = encoders(name)
    text = "".join(parts)
    assert (
        encoder.encode([text.encode()])[0].as_py()
        == reference.encode(text, add_special_tokens=False).ids
    )


def test_splits_words_only_between_unmergeable_bytes():
    encoder, reference = encoders(WORD_BPE)
    assert list(encoder.merges.fragments(["hello", "%%%"])[1]) == [
        0,
        0,
        0,
        0,
        0,
        1,
        2,
        3,
    ]
    assert not any("%%" in token for token in reference.get_vocab())


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(bpe, "MEMO_BYTES", 5)
    encoder, reference = encoders(WORD_BPE)
    for text in (generate_text(2, 200), "the end<|endoftext|>"):
        assert encoder.encode([text.encode()])[0].as_py() == reference.encode(text).ids
    assert len(encoder.known) == 4


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_edge_case_round_trips_match_tokenizers_library(spark, name):
    tokenizer = BytePairTokenizer(spark, name)
    reference = encoders(name)[1]
    docs_df = documents(
        spark, [(None, text) for text in [None, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[:3]]]
    )
    encoded_df = docs_df.withColumns(
        {"ids": tokenizer.encode("text"), "both": tokenizer.round_trip("text")}
    )
    rows = encoded_df.withColumn("back", tokenizer.decode("ids")).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) + 4
    for row in rows:
        assert row.ids == reference.encode(row.text or "", add_special_tokens=False).ids
        assert row.back == reference.decode(row.ids, skip_special_tokens=False)
        assert name == WORD_BPE or row.back == (row.text or "")
        assert row.both == (row.ids, row.back)


def test_readable_decode_handles_valid_null_and_invalid_ids(spark):
    tokenizer = BytePairTokenizer(spark, WORD_BPE)
    ids = encoders(WORD_BPE)[1].encode("Déjà  vu!").ids
    ids_df = spark.createDataFrame(
        [(ids,), (None,), ([5, 10**6],), ([-1],), ([None],)], "ids array<int>"
    ).coalesce(1)
    decoded = ids_df.select(tokenizer.decode("ids", readable=True)).collect()
    assert [text for (text,) in decoded] == ["déjà vu ! ", "", None, None, None]


def test_sample_digests_match_tokenizers_library(spark, sample_dir, sample_texts):
    reference = encoders(WORD_BPE)[1]

    def compute_digests(ids):
        texts = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        return len(ids), *(hashlib.sha256(text.encode()).hexdigest() for text in texts)

    encodings = reference.encode_batch(
        list(sample_texts.values()), add_special_tokens=False
    )
    expected = sorted(
        (doc_id, *compute_digests(encoding.ids))
        for doc_id, encoding in zip(sample_texts, encodings)
    )
    assert values(queries.document_tokens(spark, sample_dir)) == expected


def test_rejects_unsupported_tokenizer_config(spark, tmp_path):
    spec = json.loads(encoders(WORD_BPE)[1].to_str())
    spec["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="dropout"):
        BytePairTokenizer(spark, "dropout.json", str(tmp_path))
