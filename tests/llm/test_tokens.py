import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from equitylake.llm.common import tokenizer_file
from equitylake.llm.token_counts import count_tokens
from equitylake.llm.token_files import read_sequence, read_token_files, write_token_files

TEXTS = [
    "The cat, the CAT. isn't it?", None, "", "   ", " lead and trail ", "two  spaces\n\nand\ttabs \n x", "İstanbul ΣΑΣ ſ Ǆ é é ½ ² 12345",
    "special <|endoftext|> inside<|startoftext|>.", "control\x1ccharacters\x1f here", " no break　space\u0085next", "漢字 かな 한국어 emoji 👩‍🚀!",
    "word " * 9000, "x" * 3000, "a.b,c. d., 'll we'll WE'LL", "the cat, the cat.",
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i * 7 % 31, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens int").repartition(4)


def test_counts_equal_the_library(spark, docs):
    path = tokenizer_file("word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    want = {i * 7 % 31: (len((t or "").encode()), len(plain.encode(t or "", add_special_tokens=False))) for i, t in enumerate(TEXTS)}
    got = count_tokens(docs, path, limit=100).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in got} == want
    assert all(r.over_limit == (r.n_tokens > 100) for r in got)
    assert count_tokens(docs.limit(0), path).count() == 0


def test_files_round_trip(spark, docs, tmp_path):
    path = tokenizer_file("byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    manifest = write_token_files(docs, f"file://{tmp_path}/out", path, end_id=2, length=64)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in read_token_files(manifest).collect()}
    start, want, stream = 0, {}, []
    for doc_id, text in sorted((i * 7 % 31, t or "") for i, t in enumerate(TEXTS)):
        ids = np.array([*plain.encode(text, add_special_tokens=False).ids, 2], "<u4")
        want[doc_id] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
        stream.append(ids)
    assert got == want
    shard = manifest.orderBy("shard").first()
    ids, mask = read_sequence(shard, 1)
    assert len(ids) == 64 and mask.all()
    assert (ids == np.concatenate(stream)[64:128]).all()
    assert len(os.listdir(tmp_path / "out")) == 2 * manifest.count()


def test_files_of_an_empty_table(spark, docs, tmp_path):
    manifest = write_token_files(docs.limit(0), f"file://{tmp_path}/none", tokenizer_file("byte_bpe_50k.json"), end_id=2)
    assert manifest.count() == 0 and read_token_files(manifest).count() == 0
