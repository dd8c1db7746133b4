import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from heliotel.llm.token_counts import MergeCounter, count_tokens, read_vocabulary

tokenizers = pytest.importorskip("tokenizers")


@pytest.fixture(scope="module")
def vocabulary():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_counts_equal_the_tokenizer(vocabulary):
    library = tokenizers.Tokenizer.from_file(vocabulary)
    counter = MergeCounter(*read_vocabulary(vocabulary)[1:])
    letters = st.sampled_from(list("aeHt's 'll\n\t  \r\x1c\x85\xa0 é漢😀012!?<|>²Ⅷ́")) | st.characters(codec="utf-8")

    @settings(max_examples=400, deadline=None)
    @given(st.lists(letters | st.sampled_from(["<|endoftext|>", " the", "ing", "   "]), max_size=60).map("".join))
    def check(text):
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids)

    check()


def test_rows_of_odd_texts(spark, vocabulary):
    library = tokenizers.Tokenizer.from_file(vocabulary)
    texts = [None, "", " ", "a" * 20_000, "word " * 600, "x<|endoftext|>y", "twice", "twice"]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, n_tokens int, source string")
    rows = {r.doc_id: r for r in count_tokens(docs, vocabulary).collect()}
    for i, text in enumerate(texts):
        n = len(library.encode(text or "").ids)
        assert (rows[i].n_bytes, rows[i].n_tokens, rows[i].over_limit) == (len((text or "").encode()), n, n > 512)
    assert count_tokens(docs.limit(0), vocabulary).count() == 0


def test_texts_without_spaces_are_not_remembered(vocabulary):
    counter = MergeCounter(*read_vocabulary(vocabulary)[1:])
    for i in range(50):
        counter.count("var(a=1);" * 500 + str(i))
    assert not counter.runs and sum(map(len, counter.pieces)) < 1000
    assert counter.count("a few words") == 3 and len(counter.runs) == 3
