"""Tests for SentencePiece encoding and decoding. Random texts and token IDs are synthetic."""

import random
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from botsieve.llm import queries
from botsieve.llm.piece_model import PieceModel
from botsieve.llm.sentence_pieces import Decoder, Encoder, decode, encode
from tests.llm.support import documents
from tests.support.rows import from_table, collect_sorted_tuples

TEXT_FRAGMENTS = [
    *"aeinrst=-.0\n\r\t\x00▁é梦\ufffd🧿\u0301 ",
    "   ",
    "the",
    "ing",
    "<s>",
    "<0x41>",
]
EDGE_CASE_TEXTS = [None, "", " two  spaces\n", "again", "again", "long " * 500_000]


@pytest.fixture(scope="module")
def model(model_path):
    return PieceModel.parse(Path(model_path).read_bytes())


def test_encoder_matches_sentencepiece(model, library):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(3000)
    ]
    texts += ["".join(rng.choices(model.pieces, k=4)) for _ in range(3000)]
    texts += [
        f"{char * n}{suffix}"
        for char in " =-a"
        for n in range(70)
        for suffix in ("", "the", "梦")
    ]
    texts += ["ab" * 20_000, " " * 5000]
    encoded = pa.concat_arrays(list(Encoder(model).encode_batches([pa.array(texts)])))
    assert encoded.to_pylist() == library.encode(texts)


def test_decoder_matches_sentencepiece_on_random_ids(model, library):
    rng = random.Random(2)
    id_pool = [*range(300), *[0, 1, 2, 28705] * 20, *rng.sample(range(32_000), 100)]
    sequences = [rng.choices(id_pool, k=rng.randint(1, 8)) for _ in range(5000)]
    assert Decoder(model).decode(pa.array(sequences)).to_pylist() == library.decode(
        sequences
    )


def test_decoder_handles_null_and_out_of_range_ids(model, library):
    decoded = (
        Decoder(model).decode(pa.array([None, [], [None], [-1], [32_000]])).to_pylist()
    )
    assert decoded == ["", "", *[library.decode([0])] * 3]


def test_rejects_non_bpe_model():
    with pytest.raises(ValueError, match="not of the merge type"):
        PieceModel.parse(b"")


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_column_encode_decode_round_trip(spark, model, texts):
    encoded_df = documents(spark, enumerate(texts)).withColumn(
        "ids", encode(F.col("text"), model)
    )
    decoded_df = encoded_df.withColumn("text", decode(F.col("ids"), model))
    assert collect_sorted_tuples(decoded_df, "doc_id", "text") == [
        (n, text or "") for n, text in enumerate(texts)
    ]


def test_query_hashes_match_sentencepiece_output(spark, recorded_dir, library):
    expected = []
    for row in from_table(recorded_dir, "documents"):
        ids = library.encode(row["text"] or "")
        texts = (",".join(map(str, ids)), library.decode(ids))
        expected.append(
            (row["doc_id"], len(ids), *(sha256(t.encode()).hexdigest() for t in texts))
        )
    result = queries.piece_round_trip(spark, recorded_dir)
    assert collect_sorted_tuples(result, *result.columns) == sorted(expected)
