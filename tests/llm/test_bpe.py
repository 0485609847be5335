"""Encoding equals the tokenizers library's, id by id, and decoding undoes it. All texts are made up for the tests."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from recondeck.llm import bpe
from tests.llm.fixtures import clashing, odd_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = ["a", "aa", "hah", "'s", "'LL", "É", "é", "́", " ", "\n", "\t", "\xa0", " ", "\r", "Σ", "İ", "ß", "1", "٣",
          "<|endoftext|>", "<|EndOfText|>", "<|", "\U0001f600", "的", "!?", "...", "\0", "\x1c", "\x85", "ﬁ", "Ǆ", "Ab,", "Éa."]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def check(library, texts):
    encoder, table = bpe.encoder(PATH), bpe.offset_table(PATH)
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        raw = encoder.encode(text)
        assert np.frombuffer(raw, "<u4").tolist() == ids, text
        assert table.decode(raw) == library.decode(ids, skip_special_tokens=False), text


def test_random_words_merge_as_in_the_library(library):
    rng = random.Random(5)
    check(library, ["".join(rng.choice("abcdeginorstaaaeehh") for _ in range(rng.randint(1, 40))) for _ in range(5000)])


def test_odd_characters_and_special_tokens(library):
    rng = random.Random(6)
    check(library, ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 30))) for _ in range(2000)])


def test_one_very_long_word(library):
    check(library, ["a" * 20_000, "ha" * 9_999 + "h", "the" * 7_000])


def test_long_texts_decode_in_parts():
    raw = bpe.encoder(PATH).encode("one two three four")
    table = bpe.offset_table(PATH)
    assert table.decode(raw, at_once=3) == table.decode(raw)


def test_files_of_another_kind_are_refused():
    with pytest.raises(ValueError):
        bpe.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_columns_keep_every_row(spark, library):
    docs = clashing(odd_documents(spark))
    coded = docs.withColumn("ids", bpe.encode(F.col("text"), PATH))
    got = coded.select("text", "ids", bpe.decode(F.col("ids"), PATH).alias("back")).collect()
    assert len(got) == docs.count()
    for text, ids, back in got:
        want = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(bytes(ids), "<u4").tolist() == want
        assert back == library.decode(want, skip_special_tokens=False)
    assert coded.where("false").count() == 0


def test_long_chunks_take_no_lasting_memory():
    """Texts without blanks are single chunks, which would fill the memory if they were kept."""
    from recondeck.llm.packing import ChunkTokenizer
    coder, chunks = bpe.Encoder(PATH), ChunkTokenizer(PATH)
    texts = [f"{i}" + "的" * 500 + " of" for i in range(20)]
    assert [coder.encode(t) for t in texts] == list(chunks.encode(texts))
    assert max(map(len, [*coder, *chunks])) < 100 and b"of" in coder and b"of" in chunks


def test_a_batch_is_turned_into_python_objects_in_parts():
    import pyarrow as pa
    values = pa.array([str(i) for i in range(1000)])
    parts = list(bpe.in_parts(values))
    assert max(map(len, parts)) < 300 and pa.concat_arrays(parts) == values
    assert bpe.changed(values, str.encode, pa.binary()).to_pylist() == [str(i).encode() for i in range(1000)]
    assert len(bpe.changed(values[:0], str.encode, pa.binary())) == 0


def test_one_python_step_encodes_and_decodes(spark):
    docs = odd_documents(spark)
    both = docs.select("text", bpe.encode_and_decode(F.col("text"), PATH).alias("c")).select("text", "c.ids", "c.text", F.sha2("c.ids", 256))
    assert both._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    apart = docs.withColumn("ids", bpe.encode(F.col("text"), PATH)).select("text", "ids", bpe.decode(F.col("ids"), PATH))
    assert {tuple(r) for r in apart.collect()} == {tuple(r)[:3] for r in both.collect()}


def test_frequent_words_stay_known_when_rare_ones_are_forgotten(monkeypatch):
    coder, worked_out = bpe.Encoder(PATH, cache=20), []
    encode_word = coder.encode_word
    monkeypatch.setattr(coder, "encode_word", lambda word: worked_out.append(word) or encode_word(word))
    texts = [f"often {'x' * n}" for n in range(1, 60)]
    assert [coder.encode(t) for t in texts] == [bpe.Encoder(PATH).encode(t) for t in texts]
    assert worked_out.count("often") == 1 and len(coder) + len(coder.older) < 50
