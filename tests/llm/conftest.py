import base64

import pytest
import tiktoken
from pyspark.sql.functions import lit

from martwright.llm.pre_tokens import SPLIT_PATTERN
from martwright.llm.queries import load_default_vocabulary
from martwright.llm.vocabulary import resolve_tokenizer_path
from martwright.sources.local_rows import create_local_df
from tests.llm.made_up import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENTS_SCHEMA,
    make_edge_case_rows,
)


@pytest.fixture(scope="session")
def odd_docs(spark):
    docs = create_local_df(spark, make_edge_case_rows(), DOCUMENTS_SCHEMA).coalesce(2)
    return docs.withColumns({name: lit("mine") for name in CONFLICTING_COLUMN_NAMES})


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_local_df(spark, [], DOCUMENTS_SCHEMA)


@pytest.fixture(scope="session")
def vocabulary(spark):
    return load_default_vocabulary(spark)


@pytest.fixture(scope="session")
def plain_encode():
    """Return a reference encoder that runs tiktoken on the full, unchunked text."""
    lines = resolve_tokenizer_path("byte_bpe_50k.tiktoken").read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")
