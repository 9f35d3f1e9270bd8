"""Token counts, record files and merge-dropout against the tokenizer libraries."""

import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rivulet.llm import merge_dropout, token_counts, token_records
from rivulet.llm._encode import Encoder, ship_tokenizer

FOLDER = os.environ["TOKENIZER_DIR"]
PIECES = os.path.join(FOLDER, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts with odd white space, special strings, signs and a long one."""
    rng = random.Random(5)
    parts = [*"ab '\n\t.,!é1²-A", "  ", "<|endoftext|>", " the", "́", "日"]
    texts = ["", None, "▁a ▁", "x" * 3000, "word " * 9000, *("".join(rng.choice(parts) for _ in range(rng.randint(1, 60))) for _ in range(200))]
    return spark.createDataFrame([(k, t, "own") for k, t in enumerate(texts)], "doc_id long, text string, ids string")


def test_counts_equal_the_library(docs):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "word_bpe_49k.json"))
    for r in token_counts.count_tokens(docs, os.path.join(FOLDER, "word_bpe_49k.json"), huge=50, overlap=40).collect():
        assert r.n_tokens == len(tokenizer.encode(r.text or "", add_special_tokens=False).ids)
        assert r.n_bytes == len((r.text or "").encode()) and r.over_limit == (r.n_tokens > 2048)


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_blank_lines_are_encoded_as_in_the_whole_text(spark, file):
    encoder = Encoder(ship_tokenizer(spark, os.path.join(FOLDER, file)))
    texts = ["First.\n\nSecond", "One first.\n\nSecond one.\n\n\nThird", "a\n\nb c\nd"]
    assert encoder.batch(texts) == [encoder.whole(text) for text in texts]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_a_batch_asks_the_library_only_for_new_words(spark, monkeypatch, file):
    encoder, rng = Encoder(ship_tokenizer(spark, os.path.join(FOLDER, file))), random.Random(3)
    parts = [*"abß é1²9.,-={}~!?'_\n\0\u00ad×", "the", "Straße", "l'été", "x=1", "\n\n", "日本", "<|endoftext|>"]  # made-up words
    words = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 6))) for _ in range(3000)]
    texts = ["", " ", *(" ".join(rng.choices(words, k=rng.randint(1, 9))) for _ in range(2000))]
    want = [encoder.whole(text) for text in texts]
    assert encoder.batch(texts) == want and encoder.batch([]) == []
    asked = []
    monkeypatch.setattr(encoder, "_learn", lambda pieces: asked.extend(pieces))
    assert encoder.batch(texts) == want and not asked


def test_plain_words_take_less_of_the_library(spark):
    encoder = Encoder(ship_tokenizer(spark, os.path.join(FOLDER, "byte_bpe_50k.json")))
    words = ["Étreonque,", "la.\nEuxre", "x=1;", "2027-01-10", "a", "{b}~", "über12.Straße"]  # made-up words
    assert encoder.plain.ids(" " + " ".join(words)).tobytes() == encoder.whole(" " + " ".join(words))


def test_records_round_trip(spark, docs, tmp_path):
    file, folder = os.path.join(FOLDER, "byte_bpe_50k.json"), f"file://{tmp_path}/records"
    token_records.write_token_records(docs, folder, file, end_id=2)
    index = token_records.read_index(spark, folder)
    tokenizer, start = Tokenizer.from_file(file), 0
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in sorted(token_records.read_token_records(index.orderBy(F.rand(1)), folder).collect(), key=lambda r: r.doc_id):
        want = tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids + [2]
        assert np.frombuffer(r.ids, "<u4").tolist() == want and r.start == start
        start += len(want)
    record = bytearray(token_records.frame(b"\x02ab"))
    record[13] ^= 1
    with pytest.raises(ValueError):
        token_records.unframe(bytes(record))


def test_dropout_is_seeded_and_lossless(docs):
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    plain = merge_dropout.encode_pieces(docs, PIECES, seed=1, dropout=0.0).collect()
    assert all(r.ids == model.encode(r.text or "") for r in plain if "▁" not in (r.text or ""))
    first, again, other = (merge_dropout.encode_pieces(docs, PIECES, seed=s, dropout=0.3) for s in (1, 1, 2))
    ids = [[r.ids for r in x.orderBy("doc_id").collect()] for x in (first, again, other)]
    assert ids[0] == ids[1] != ids[2]
    restored = first.select("text", merge_dropout.decode_pieces(F.col("ids"), first, PIECES).alias("back")).collect()
    assert all(r.back == (r.text or "") for r in restored)
    assert first.filter("restored").count() == docs.count()


def test_dropout_varies_a_word_within_a_run(spark):
    texts = spark.createDataFrame([(k, " ".join(["international"] * 50)) for k in range(20)], "doc_id long, text string")
    rows = merge_dropout.encode_pieces(texts, PIECES, seed=1).collect()
    assert all(r.restored for r in rows) and len({tuple(r.ids) for r in rows}) == len(rows)
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    (normal,) = model.encode("international")
    assert all(0 < r.ids.count(normal) < 50 for r in rows)


def test_agendas_advanced_together_equal_single_ones():
    vocabulary = merge_dropout.Vocabulary(PIECES)
    rng = random.Random(9)  # made-up words, some with characters that no piece holds, some long
    words = ["".join(rng.choice("abcdeinorst日\0") for _ in range(rng.randint(1, 90))) for _ in range(300)]
    texts = ["", " ", "a  ", *(" ".join(rng.choices(words, k=40)) for _ in range(50))]
    documents = np.arange(len(texts), dtype=np.uint64)
    for dropout in (0.0, 0.1, 0.6):
        encoder = merge_dropout.DropoutEncoder(vocabulary, 7, dropout, 4)
        for _ in range(2):  # the second time from the cache
            ids, bounds = encoder.batch(texts, documents)
            for k, text in enumerate(texts):
                units = encoder.cut(f" {text}") if text else []
                chosen = encoder._choose(documents[k : k + 1], np.array([len(units)]))
                hashes = np.array([encoder.hashes[encoder.numbers[unit]] for unit in units], np.uint64)
                keys = merge_dropout.mix(hashes + chosen * np.uint64(merge_dropout._STEP) ^ encoder.seed)
                want = b"".join(vocabulary.segment(unit, int(key), encoder.limit) for unit, key in zip(units, keys))
                assert ids[bounds[k] : bounds[k + 1]].tobytes() == want
