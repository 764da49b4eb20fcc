import os

import pytest

from botsieve.llm.queries import PIECE_MODEL_FILE


@pytest.fixture(scope="session")
def model_path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder of the SentencePiece model")
    return f"{os.environ['TOKENIZER_DIR']}/{PIECE_MODEL_FILE}"


@pytest.fixture(scope="session")
def library(model_path):
    return pytest.importorskip("sentencepiece").SentencePieceProcessor(
        model_file=model_path
    )
