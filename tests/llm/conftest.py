import pytest
import tiktoken

from cartcast.llm.tokenizer import Tokenizer, load_tokenizer
from tests.llm import made_up

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_URLS = (
    None,
    "",
    "example.com/en/",
    "http://",
    "HTTP://WWW.Example.COM/en/a",
    "http://x.www.example.com/en/?q=/es/",
    "http://notexample.com/en/",
    "http://example.com/EN/",
    "http://example.com",
    "http://example.com:80/en/",
    "http://a.net#/es/",
    "http://É.net/fr/é\n#x",
    "go?to=a://net/es/b://com/",
)


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return load_tokenizer()


@pytest.fixture(scope="session")
def whole_text_encoder(tokenizer: Tokenizer) -> tiktoken.Encoding:
    """Return a reference tiktoken encoder that does its own pre-tokenization and encoding."""
    return tiktoken.Encoding(
        "whole",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )


@pytest.fixture(scope="session")
def odd_texts_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    texts = [
        *made_up.EDGE_CASE_TEXTS,
        *made_up.EDGE_CASE_TEXTS,
        made_up.generate_text(0, 5000),
    ]
    sources = (None, "a", "B", "é")
    return made_up.write_data_dir(
        tmp_path_factory.mktemp("odd_texts"),
        documents=[
            (2**62 - 7 * i, text, None, sources[i % 4]) for i, text in enumerate(texts)
        ],
        labels=[
            (2**62, None, None),
            (2**62 - 21, 1, 0),
            (2**62 - 42, 1, 1),
            (-1, 1, 1),
        ],
        pages=enumerate(EDGE_CASE_URLS * 2),
        conversations=[
            (i % 2, i // 5 or None, None, text) for i, text in enumerate(texts)
        ],
    )


@pytest.fixture(scope="session")
def no_texts_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_data_dir(tmp_path_factory.mktemp("no_texts"))
