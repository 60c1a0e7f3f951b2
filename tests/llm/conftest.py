"""Fixtures for the public tokenizers in TOKENIZER_DIR and for recording a function's input row counts."""

from collections.abc import Callable

import pytest

from tripdemand.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tripdemand.llm.tokenizing import tokenizer_file


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return tokenizer_file(BYTE_TOKENIZER)


@pytest.fixture(scope="session", params=[BYTE_TOKENIZER, WORD_TOKENIZER])
def any_tokenizer(request: pytest.FixtureRequest) -> str:
    return tokenizer_file(request.param)


@pytest.fixture
def rows_given_to(
    monkeypatch: pytest.MonkeyPatch,
) -> Callable[[object, str], list[int]]:
    """Spy on a function whose last argument is a DataFrame. The returned list records its row count on each call."""

    def spy_on(target: object, name: str) -> list[int]:
        row_counts, original = [], getattr(target, name)

        def wrapper(*args):
            row_counts.append(args[-1].count())
            return original(*args)

        monkeypatch.setattr(target, name, wrapper)
        return row_counts

    return spy_on
